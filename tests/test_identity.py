from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from shoptrail.operators.identity import infer_missing_users, stitch_identities
from shoptrail.sources.tables import read_table
from tests.helpers import settings, table, values

TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def reference_identities(events) -> list[tuple]:
    """Compute the expected identities by breadth-first search of the user-client graph."""
    adjacency = defaultdict(set)
    for user, client in values(events, "user_id", "client_id"):
        nodes = {
            (id_type, value)
            for id_type, value in (("user", user), ("client", client))
            if value
        }
        for node in nodes:
            adjacency[node] |= nodes
    rows = []
    while adjacency:
        members, frontier = set(), {next(iter(adjacency))}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*(adjacency.pop(node) for node in frontier)) - members
            )
        user_count = sum(id_type == "user" for id_type, _ in members)
        identity = min(map(":".join, members))
        rows += [
            (*member, identity, user_count, len(members) - user_count)
            for member in members
        ]
    return sorted(rows)


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir"])
def test_identities_match_bfs_reference(spark, request, tables):
    events = read_table(spark, request.getfixturevalue(tables), "flat_events")
    assert sorted(values(stitch_identities(events), "*")) == reference_identities(
        events
    )


def test_stitches_long_chains_and_shared_account_across_partitions(spark):
    rng = Random(4)
    pairs = [(f"{n // 2:04d}", f"{(n + 1) // 2:04d}") for n in range(1500)]
    pairs += [("guest", f"kiosk{n}") for n in range(1500)]
    pairs += [(f"u{rng.randrange(900)}", f"d:{rng.randrange(900)}") for _ in range(900)]
    pairs += [("alone", None), ("", "alone"), (None, None)]
    pairs += [("😴", "ｚ"), ("x\0a", "y"), ("x\0b", "z")]
    events = table(
        spark, "flat_events", [{"user_id": u, "client_id": c} for u, c in pairs]
    )
    with settings(spark, TINY_PARTITIONS_CONF):
        assert sorted(values(stitch_identities(events), "*")) == reference_identities(
            events
        )


def test_infers_user_only_for_single_user_identities(spark):
    known = [
        ("ann", "phone"),
        ("ann", "laptop"),
        ("bo", "own"),
        ("bo", "shared"),
        ("cy", "shared"),
    ]
    anonymous = [(None, "laptop"), ("", "own"), (None, "new"), (None, "")]
    rows = [
        {"user_id": user, "client_id": client} for user, client in known + anonymous
    ]
    inferred = infer_missing_users(table(spark, "flat_events", rows))
    assert values(inferred, "*", by="row_id") == [
        (5, "laptop", "client:laptop", "ann"),
        (6, "own", "client:own", None),
        (7, "new", "client:new", None),
        (8, None, None, None),
    ]


def test_inferred_users_match_bfs_reference(spark, shop_dir):
    events = read_table(spark, shop_dir, "flat_events")
    ids = reference_identities(events)
    identity_by_client = {
        value: identity for id_type, value, identity, _, _ in ids if id_type == "client"
    }
    user_by_identity = {
        identity: value
        for id_type, value, identity, n, _ in ids
        if id_type == "user" and n == 1
    }
    assert values(
        infer_missing_users(events), "row_id", "inferred_user_id", by="row_id"
    ) == [
        (row_id, user_by_identity.get(identity_by_client.get(client)))
        for row_id, user, client in values(
            events, "row_id", "user_id", "client_id", by="row_id"
        )
        if not user
    ]
