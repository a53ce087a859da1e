"""Test that skew-resistant operators match the equivalent plain window or range join."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoptrail.operators import skew, timeline
from shoptrail.operators.skew import Measure
from tests.comparison import assert_tables_equal
from tests.helpers import settings, parse_utc, values

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 3 > 0, row_id % 41)
    amount = F.when(row_id % 7 > 0, F.hash(row_id) % 100)
    with settings(spark, NO_COALESCE_CONF):
        yield spark.range(8000).select(
            row_id.alias("row_id"), key.alias("key"), amount.alias("x")
        )


def largest_partition_share(df) -> float:
    partition_sizes = values(
        df.groupBy(F.spark_partition_id()).agg(F.count("result").alias("n")), "n"
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_group_totals_match_window_without_skew(rows):
    totals_df = skew.with_group_totals(
        rows, ["key"], {"result": Measure(F.sum, F.col("x"))}
    )
    assert_tables_equal(
        totals_df, rows.withColumn("result", F.sum("x").over(Window.partitionBy("key")))
    )
    assert largest_partition_share(totals_df) < 0.2


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_without_skew(rows, include_current):
    running_df = skew.with_running_aggregates(
        rows,
        ["key"],
        block=F.floor(F.col("row_id") / 20),
        order=["row_id"],
        forward={"result": Measure(F.sum, F.col("x"))},
        backward={"least": Measure(F.min, F.col("x"))},
        include_current=include_current,
    )
    window = Window.partitionBy("key").rowsBetween(
        Window.unboundedPreceding, include_current - 1
    )
    expected_cols = {
        "result": F.sum("x").over(window.orderBy("row_id")),
        "least": F.min("x").over(window.orderBy(F.desc("row_id"))),
    }
    assert_tables_equal(running_df, rows.withColumns(expected_cols))
    assert largest_partition_share(running_df) < 0.2


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_number_matches_window(rows, keys):
    order_by = [F.desc_nulls_first("x"), F.col("row_id")]
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    expected_df = rows.select(row_number.alias("position"), "*")
    assert_tables_equal(skew.with_row_number(rows, order_by, keys), expected_df)


def test_null_safe_full_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right_df = spark.createDataFrame([(None, 3), ("", 4)], "key string, y int")
    joined_df = skew.join_null_safe(left_df, right_df, ["key"], "full")
    assert values(joined_df, "*", by="key") == [
        (None, 1, 3),
        ("", None, 4),
        ("a", 2, None),
    ]


def test_aqe_splits_hot_key_when_joining_to_own_aggregate(spark, rows):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    joined_df = skew.join_null_safe(
        rows.repartition(4), rows.groupBy("key").count(), ["key"]
    )
    with settings(spark, skew_join_conf):
        joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_lookback_aggregates_match_brute_force_reference(spark):
    rng, span = Random(5), timedelta(minutes=40)

    def random_timestamp():
        offset = timedelta(
            minutes=10 * rng.randrange(90), microseconds=rng.choice([0, 0, 1])
        )
        return rng.choice([parse_utc("1969-12-31 20:00") + offset] * 20 + [None])

    points = [
        (rng.choice("aaab"), random_timestamp(), rng.choice([1, 2, 3, None]))
        for _ in range(250)
    ]
    anchors = [
        (number, rng.choice([*"aabc", None]), random_timestamp())
        for number in range(200)
    ]
    value_col = F.col("x")
    result_df = timeline.with_lookback_aggregates(
        spark.createDataFrame(anchors, "number int, key string, at timestamp"),
        "at",
        spark.createDataFrame(points, "key string, seen timestamp, x int"),
        "seen",
        keys=["key"],
        span=span,
        earliest={"first": value_col},
        latest={"last": value_col},
        totals={"total": value_col},
        balances={"balance": value_col},
    )

    def compute_expected(key, anchor_ts):
        if key is None or anchor_ts is None:
            return None, None, None, None
        history = sorted(
            (ts, x) for k, ts, x in points if k == key and ts and x and ts <= anchor_ts
        )
        window = [
            {"time": ts, "value": x} for ts, x in history if ts >= anchor_ts - span
        ]
        first_and_last = (window[0], window[-1]) if window else (None, None)
        return (
            *first_and_last,
            sum(point["value"] for point in window),
            sum(x for _, x in history),
        )

    actual = values(result_df, "first", "last", "total", "balance", by="number")
    assert actual == [compute_expected(key, anchor_ts) for _, key, anchor_ts in anchors]
