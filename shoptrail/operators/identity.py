"""Identity resolution for user accounts and devices that appear in the same events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.graph import connected_components
from shoptrail.operators.row_checks import column_or_null
from shoptrail.operators.skew import Measure, with_group_totals
from shoptrail.session import materialize


def stitch_identities(events: DataFrame) -> DataFrame:
    """Return one row per user or client id, with its identity and that identity's member counts.

    Two ids are linked when they appear in the same event. ``identity_id`` is the lexicographically
    smallest member, formatted as ``client:<id>`` or ``user:<id>``.
    """
    user = F.concat(F.lit("user:"), column_or_null(events, "user_id"))
    client = F.concat(F.lit("client:"), column_or_null(events, "client_id"))
    # An id that appears alone gets a self-loop so that it is included in the result.
    edges = events.select(F.coalesce(user, client), F.coalesce(client, user)).toDF(
        "one", "other"
    )

    node = F.col("node")
    id_type = F.substring_index("node", ":", 1)
    measures = {
        "identity_id": Measure(F.min, node),
        "user_count": Measure(F.sum, (id_type == "user").cast("int")),
        "client_count": Measure(F.sum, (id_type == "client").cast("int")),
    }
    components = connected_components(edges.dropna())
    return with_group_totals(
        components, ["component"], measures, salt_by="node"
    ).select(
        id_type.alias("id_type"),
        F.substr(node, F.length(id_type) + 2).alias("id_value"),
        *measures,
    )


def infer_missing_users(events: DataFrame) -> DataFrame:
    """Return the events without a ``user_id``, with their device's identity and inferred user.

    ``inferred_user_id`` is null unless the identity contains exactly one user.
    """
    identities = materialize(stitch_identities(events))
    is_user = F.col("id_type") == "user"
    single_user_identities = identities.filter(
        is_user & (F.col("user_count") == 1)
    ).select("identity_id", F.col("id_value").alias("inferred_user_id"))
    devices = identities.filter(~is_user).withColumnRenamed("id_value", "client_id")
    anonymous_events = events.filter(column_or_null(events, "user_id").isNull()).select(
        "row_id", column_or_null(events, "client_id").alias("client_id")
    )
    # Rows with a null client_id bypass the join; otherwise they would all shuffle to one partition.
    return (
        anonymous_events.dropna(subset="client_id")
        .join(
            devices.join(single_user_identities, "identity_id", "left"),
            "client_id",
            "left",
        )
        .unionByName(
            anonymous_events.filter(F.col("client_id").isNull()),
            allowMissingColumns=True,
        )
        .select("row_id", "client_id", "identity_id", "inferred_user_id")
    )
