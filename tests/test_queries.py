"""Compare named queries with their reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shoptrail.queries.catalog import named_queries
from shoptrail.queries.statements import has_statement, load_statement
from tests.comparison import assert_matches_sql

QUERIES = named_queries()
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def check(spark, name: str, data_dir: str) -> None:
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    result = QUERIES[name](session, data_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in plan]
    if has_statement(name):
        assert_matches_sql(result, load_statement(name), data_dir)
    else:
        result.toArrow()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases in a thread pool, since planning time dominates small queries."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(check, spark, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, tables):
    outcomes[name, tables].result()


def test_query_docs_match_docstrings():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.replace('``', '`')} |" in docs
