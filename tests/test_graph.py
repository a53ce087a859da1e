from __future__ import annotations

from collections import defaultdict

from shoptrail.operators.graph import connected_components
from tests.helpers import settings, values


def members_by_component(labels) -> list[list[str]]:
    members = defaultdict(list)
    for node, component in values(labels, "node", "component"):
        members[component].append(node)
    return sorted(map(sorted, members.values()))


def test_finds_chain_and_star_components_across_partitions(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(600)]
    star = [("hub", f"s{n}") for n in range(600)]
    edges = spark.createDataFrame(
        [*chain, *star, *star, ("x", "x")], "one string, other string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        labels = connected_components(edges, piece_links=300)
    assert members_by_component(labels) == [
        sorted(f"c{n}" for n in range(601)),
        sorted(["hub", *(f"s{n}" for n in range(600))]),
        ["x"],
    ]


def test_empty_edge_list_returns_no_nodes(spark):
    assert connected_components(
        spark.createDataFrame([], "one string, other string")
    ).isEmpty()
