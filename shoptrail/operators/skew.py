"""Skew-resistant alternatives to window functions.

A standard window function sends all rows for a key to one task, so a hot key (a bot, a shared
guest account or a placeholder order id) creates a straggler. These helpers split each key's rows
across partitions, merge the small partial aggregates and apply the result back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.session import materialize

NUM_SALT_BUCKETS = 1024
ROW_BLOCK_BITS = 20

SortDirection = Callable[[str], Column]


class Measure(NamedTuple):
    """A per-row value and its aggregate function: ``F.sum``, ``F.min`` or ``F.max``."""

    merge: Callable[[Column], Column]
    value: Column


class NumberedRows(NamedTuple):
    """Numbered rows and a small materialized DataFrame of their distinct partition keys."""

    rows: DataFrame
    parts: DataFrame


def row_block(row_id: Column) -> Column:
    """Bucket unique row ids into contiguous blocks of at most about a million rows."""
    return F.shiftright(row_id, ROW_BLOCK_BITS)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of the key columns.

    Spark reshuffles both sides of a null-safe join, even a side already grouped by the same keys.
    Adaptive query execution needs that shuffle to split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    salt_by: str = "row_id",
) -> DataFrame:
    """Add group-level aggregates to every row.

    Groups are salted on ``salt_by``, which should vary within a group. The per-group window sees
    only one partial aggregate per salt bucket, and the totals are joined back on key and salt.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    partials = salted.groupBy(*keys, "_salt").agg(
        *(merge(value).alias(name) for name, (merge, value) in measures.items())
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {
            name: measure.merge(F.col(name)).over(window)
            for name, measure in measures.items()
        }
    )
    return join_null_safe(salted, totals, [*keys, "_salt"]).drop("_salt")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    block: Column,
    order: Sequence[str],
    forward: Mapping[str, Measure] | None = None,
    backward: Mapping[str, Measure] | None = None,
    include_current: bool = True,
    aggregates: Iterable[str] = (),
) -> DataFrame:
    """Add running aggregates per key: ``forward`` over preceding rows, ``backward`` over following.

    ``block`` splits a key's rows into contiguous ranges, each sorted by ``order`` and processed
    independently. A carry row at the start of each block holds the aggregate of all preceding
    (or following) blocks, so the only per-key window runs over one row per block.

    If ``df`` is the result of an aggregation, list its aggregate columns in ``aggregates``. The
    carry rows then include them too, so Spark reuses one scan and shuffle for data and carry rows.
    """
    backward = backward or {}
    measures = {**(forward or {}), **backward}

    def running_columns(
        window_fn: Callable[[SortDirection], WindowSpec],
    ) -> dict[str, Column]:
        return {
            name: measure.merge(F.col(name)).over(
                window_fn(F.desc if name in backward else F.asc)
            )
            for name, measure in measures.items()
        }

    def cross_block_window(direction: SortDirection) -> WindowSpec:
        window = Window.partitionBy(*keys).orderBy(direction("_block"))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def within_block_window(direction: SortDirection) -> WindowSpec:
        carry_first_order = [F.desc("_is_carry"), *map(direction, order)]
        window = Window.partitionBy(*keys, "_block").orderBy(*carry_first_order)
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )

    values = {name: measure.value for name, measure in measures.items()}
    data_rows = df.withColumns({**values, "_block": block, "_is_carry": F.lit(False)})
    carry_rows = (
        data_rows.groupBy(*keys, "_block")
        .agg(
            *(
                measure.merge(F.col(name)).alias(name)
                for name, measure in measures.items()
            ),
            *(F.any_value(name).alias(name) for name in aggregates),
        )
        .withColumns({**running_columns(cross_block_window), "_is_carry": F.lit(True)})
    )
    return (
        data_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(running_columns(within_block_window))
        .filter(~F.col("_is_carry"))
        .drop("_block", "_is_carry")
    )


def number_across_partitions(
    df: DataFrame,
    partition_cols: Sequence[str],
    index_col: str,
    output_col: str,
    keys: Sequence[str] = (),
) -> NumberedRows:
    """Convert the per-partition ``index_col`` into a 1-based row number for each key.

    The input is materialized first to keep a Spark-generated index stable. Each partition is then
    offset by the row count of the preceding ones, so a key's rows never need to be in one task.
    """
    materialized = materialize(df)
    index = F.col(index_col)
    running_count = F.sum("length").over(
        Window.partitionBy(*keys).orderBy(*partition_cols)
    )
    offsets = (
        materialized.groupBy(*keys, *partition_cols)
        .agg(
            (F.max(index) - F.min(index) + 1).alias("length"),
            F.max(index).alias("last"),
        )
        .select(*keys, *partition_cols, (running_count - F.col("last")).alias("_shift"))
    )
    # Materialize the offsets too, so Spark broadcasts them if and only if they are small.
    offsets = materialize(offsets)
    joined = join_null_safe(materialized, offsets, [*keys, *partition_cols], "left")
    numbered = joined.withColumn(output_col, index + F.col("_shift"))
    return NumberedRows(numbered.drop("_shift"), offsets.drop("_shift"))


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based ``position`` column, numbered per key or globally if there are no keys.

    Spark's range-partitioned sort balances the work regardless of key skew.
    """
    sorted_df = df.orderBy(*keys, *order).withColumns(
        {"_range": F.spark_partition_id(), "_index": F.monotonically_increasing_id()}
    )
    numbered = number_across_partitions(
        sorted_df, ["_range"], "_index", "position", keys
    ).rows
    return numbered.select("position", *df.columns)


def top_n_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top N."""
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(n).select(position.alias("position"), "*")
