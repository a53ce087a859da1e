"""The curated clickstream model: enriched events, sessions, transactions and attribution."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.attribution import LOOKBACK_DAYS, attribute_transactions
from shoptrail.operators.enrichment import enrich_events
from shoptrail.operators.sessions import GAP_MINUTES, build_sessions
from shoptrail.operators.transactions import TRANSACTION_KEY, build_transactions
from shoptrail.session import run_concurrently
from shoptrail.sources.stored_table import VersionedTable

TIME_COLUMNS = ("event_ts", "session_start", "transaction_time")


class ReconciliationError(RuntimeError):
    """Raised when a written table does not reconcile with its source."""


class Model(NamedTuple):
    """The four curated tables. Field names are also the stored and published table names."""

    events_enriched: DataFrame
    sessions: DataFrame
    transactions: DataFrame
    attribution: DataFrame


def derive_model(
    raw: DataFrame, gap_minutes: int = GAP_MINUTES, lookback_days: int = LOOKBACK_DAYS
) -> Model:
    """Return the model as lazy DataFrames that are recomputed from raw events on every action."""
    events = enrich_events(raw)
    transactions = build_transactions(events)
    attribution = attribute_transactions(transactions, events, lookback_days)
    return Model(events, build_sessions(events, gap_minutes), transactions, attribution)


def read_model(spark: SparkSession, target: str) -> Model:
    """Read the model last written by ``build_curated_tables``."""
    return Model(
        *(VersionedTable(spark, f"{target}/{name}").read() for name in Model._fields)
    )


def control_totals(model: Model) -> DataFrame:
    """Return each table's row count, visitor count, time range, and event and revenue totals."""

    def summarize_table(name: str, table: DataFrame) -> DataFrame:
        time_column = next(column for column in TIME_COLUMNS if column in table.columns)
        events_total, revenue_total = (
            F.sum(column) if column in table.columns else F.lit(None)
            for column in ("events_count", "revenue")
        )
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("client_id").alias("client_count"),
            F.min(time_column).alias("first_time"),
            F.max(time_column).alias("last_time"),
            events_total.cast("bigint").alias("events_total"),
            revenue_total.cast("double").alias("revenue_total"),
        )

    return reduce(
        DataFrame.union, (summarize_table(*entry) for entry in model._asdict().items())
    )


def check_sessions(raw: DataFrame, sessions: DataFrame) -> None:
    """Raise unless the sessions' total event count equals the raw row count."""
    actual = sessions.agg(F.coalesce(F.sum("events_count"), F.lit(0))).first()[0]
    if actual != (expected := raw.count()):
        raise ReconciliationError(
            f"Sessions hold {actual} events, but there are {expected}"
        )


def check_attribution(transactions: DataFrame, attribution: DataFrame) -> None:
    """Raise unless attribution has exactly one row per transaction and no extra rows."""
    keys = transactions.select(*TRANSACTION_KEY, F.lit(0).alias("credited")).union(
        attribution.select(*TRANSACTION_KEY, F.lit(1))
    )
    is_matched = (F.count("*") == 2) & (F.sum("credited") == 1)
    mismatches = (
        keys.groupBy(*TRANSACTION_KEY)
        .agg(is_matched.alias("paired"))
        .filter("NOT paired")
    )
    if example := mismatches.select(*TRANSACTION_KEY).first():
        raise ReconciliationError(
            f"Attribution does not have exactly one row for {example}"
        )


def build_curated_tables(
    raw: DataFrame,
    target: str,
    gap_minutes: int = GAP_MINUTES,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Overwrite the four tables under ``target``, validate them and return their control totals.

    Raw events are parsed once: the other tables are built from the stored enriched events. A table
    that fails validation is not published, so readers still see its previous version.
    """
    spark = raw.sparkSession

    def write_table(
        name: str, df: DataFrame, verify: Callable | None = None
    ) -> DataFrame:
        table = VersionedTable(spark, f"{target}/{name}")
        table.replace(df, verify=verify)
        return table.read()

    def write_sessions() -> None:
        write_table(
            "sessions",
            build_sessions(events, gap_minutes),
            partial(check_sessions, raw),
        )

    def write_transactions_and_attribution() -> None:
        transactions = write_table("transactions", build_transactions(events))
        attribution = attribute_transactions(transactions, events, lookback_days)
        write_table(
            "attribution", attribution, partial(check_attribution, transactions)
        )

    events = write_table("events_enriched", enrich_events(raw))
    run_concurrently(spark, write_sessions, write_transactions_and_attribution)
    return control_totals(read_model(spark, target))
