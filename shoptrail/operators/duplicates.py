"""Audit checks for duplicate ids, and event deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import literal_column
from shoptrail.operators.row_checks import column_or_null, nullify_empty_strings
from shoptrail.operators.skew import Measure, with_group_totals


def find_rows_with_duplicate_id(
    events_df: DataFrame, id_column: str = "transaction_id", by: Sequence[str] = ()
) -> DataFrame:
    """Return all rows with a duplicate id, including the first, with an ``occurrences`` count.

    Ids are compared within the groups defined by ``by``. The aggregation and join are salted to
    handle skewed keys, such as a placeholder id on a large share of the rows.
    """
    non_null_id_df = events_df.withColumn(
        id_column, column_or_null(events_df, id_column)
    ).dropna(subset=[id_column])
    counted_df = with_group_totals(
        non_null_id_df, [*by, id_column], {"occurrences": Measure(F.sum, F.lit(1))}
    )
    return counted_df.filter(F.col("occurrences") > 1)


def duplicate_transactions(
    events_df: DataFrame, id_column: str = "transaction_id"
) -> DataFrame:
    """Return the events that share a transaction id with another event."""
    return find_rows_with_duplicate_id(events_df, id_column).select(
        "row_id", id_column, "occurrences"
    )


def duplicate_event_ids(events_df: DataFrame) -> DataFrame:
    """Find duplicate event ids, distinguishing exact duplicates from conflicting records.

    Rows are compared by a SHA-256 digest of their content to avoid shuffling large payloads.
    """
    content = F.struct(
        *(literal_column(name) for name in events_df.columns if name != "row_id")
    )
    return (
        nullify_empty_strings(events_df)
        .groupBy(
            column_or_null(events_df, "event_id").alias("event_id"),
            F.sha2(F.to_json(content), 256),
        )
        .agg(
            F.count("*").alias("n"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
        .groupBy("event_id")
        .agg(
            F.sum("n").alias("copies"),
            F.min("first").alias("first_row_id"),
            F.max("last").alias("last_row_id"),
            F.count("*").alias("variants"),
        )
        .filter(F.col("event_id").isNotNull() & (F.col("copies") > 1))
        .withColumn("is_conflict", F.col("variants") > 1)
    )


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``row_id`` per event id. Rows with a null id are dropped."""
    row_struct = F.struct(*map(literal_column, events_df.columns))
    return (
        events_df.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min_by(row_struct, "row_id").alias("_first"))
        .select("_first.*")
    )
