"""Split an export into clean and quarantined rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.event_names import is_audit_purchase
from shoptrail.functions.text import literal_column
from shoptrail.operators.row_checks import TIME_FIELD, column_or_null, with_row_checks
from shoptrail.operators.skew import Measure, with_group_totals
from shoptrail.session import materialize
from shoptrail.sources.stored_table import VersionedTable

CLEAN = "clean"


class CleanedEvents(NamedTuple):
    """The typed clean rows, and the quarantined rows with their ``outcome``."""

    clean: DataFrame
    quarantine: DataFrame


def with_outcome(events: DataFrame, time_field: str = TIME_FIELD) -> DataFrame:
    """Add the parsed timestamp and amount, and an ``outcome``: ``clean`` or the quarantine reason.

    Among valid rows with the same event id, the first is clean and the rest are marked ``repeat``.
    """
    has_bad_value = is_audit_purchase(column_or_null(events, "event_name")) & (
        F.coalesce("parsed_value", F.lit(0.0)) <= 0
    )
    failure_reason = (
        F.when(F.col("parsed_ts").isNull(), "bad_timestamp")
        .when(F.col("malformed_json"), "malformed_json")
        .when(has_bad_value, "bad_value")
    )
    checked = with_row_checks(events, time_field).withColumns(
        {"_defect": failure_reason, "_id": column_or_null(events, "event_id")}
    )
    # Find duplicates using only the ids, and materialize them so Spark can broadcast a small set.
    valid = checked.filter(F.col("_id").isNotNull() & F.col("_defect").isNull())
    measures = {"_first": Measure(F.min, F.col("row_id"))}
    row_ids = with_group_totals(valid.select("row_id", "_id"), ["_id"], measures)
    duplicates = row_ids.filter("row_id > _first").select(
        "row_id", F.lit("repeat").alias("_repeat")
    )
    outcome = F.coalesce("_defect", "_repeat", F.lit(CLEAN))
    return checked.join(materialize(duplicates), "row_id", "left").select(
        *map(literal_column, events.columns),
        "parsed_ts",
        F.col("parsed_value").alias("amount"),
        outcome.alias("outcome"),
    )


def write_cleaned_events(
    events: DataFrame, target: str, time_field: str = TIME_FIELD
) -> CleanedEvents:
    """Overwrite the clean and quarantined rows at ``target`` and read both back.

    They are the ``output=clean`` and ``output=quarantine`` partitions of one versioned table. Both
    are written in one pass and replaced atomically, so every row is always in exactly one of them.
    """
    output = F.when(F.col("outcome") == CLEAN, CLEAN).otherwise("quarantine")
    table = VersionedTable(events.sparkSession, target, partition_by="output")
    table.replace(with_outcome(events, time_field).withColumn("output", output))
    written = table.read()
    return CleanedEvents(
        clean=written.filter(F.col("output") == CLEAN).drop("output", "outcome"),
        quarantine=written.filter(F.col("output") != CLEAN).drop("output"),
    )
