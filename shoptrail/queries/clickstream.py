"""Queries on the web tracker's ``raw_events``: enrichment, sessions, purchases and attribution."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import (
    attribution,
    enrichment,
    markov,
    session_reports,
    sessions,
    sketches,
    transactions,
)
from shoptrail.plans import curated, views, visitors
from shoptrail.plans.refresh import IncrementalModel
from shoptrail.queries.defaults import AS_OF, FIRST_LOAD_THROUGH
from shoptrail.session import new_work_dir
from shoptrail.sources.schemas import TRACKER_COLUMNS
from shoptrail.sources.tables import read_table


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def extract_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the order ID, revenue and product from each event's JSON payload."""
    extracted = enrichment.extract_payload(_read_raw_events(spark, data_dir))
    return extracted.select("row_id", *enrichment.PAYLOAD_COLUMNS)


def classify_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event by campaign source, marketing channel and device category."""
    classified = enrichment.classify_device(
        enrichment.classify_channel(_read_raw_events(spark, data_dir))
    )
    return classified.select("row_id", *enrichment.TRAFFIC_COLUMNS)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its parsed timestamp, payload fields, campaign, channel and device."""
    return enrichment.enrich_events(_read_raw_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the visitors, pages and referrers that account for more than 0.2% of events."""
    return sketches.approx_heavy_hitters(_read_raw_events(spark, data_dir))


def assign_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to a session, starting a new one after over 30 minutes of inactivity."""
    return sessions.assign_sessions(
        enrich_events(spark, data_dir).select("row_id", "client_id", "event_ts")
    )


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time range, event count, distinct page count, channel and device."""
    return sessions.build_sessions(enrich_events(spark, data_dir))


def sessions_approx_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions using a cheaper, approximate distinct page count."""
    return sessions.build_sessions(enrich_events(spark, data_dir), approx_pages=True)


def session_conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, bounces, conversion and revenue by day, channel and device."""
    events = enrichment.enrich_events(
        enrichment.mask_non_purchase_payloads(_read_raw_events(spark, data_dir))
    )
    return session_reports.conversion_by_channel(events)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per device that reach cart, checkout and purchase in that order."""
    return session_reports.purchase_funnel(enrich_events(spark, data_dir))


def build_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase events into one row per order and visitor."""
    return transactions.build_transactions(enrich_events(spark, data_dir))


def _purchases_and_touches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    events = enrich_events(spark, data_dir)
    return transactions.build_transactions(events), events


def attribute_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each transaction to its first- and last-click channels with a 7-day lookback."""
    return attribution.attribute_transactions(*_purchases_and_touches(spark, data_dir))


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions and revenue per channel under first- and last-click attribution."""
    return attribution.channel_revenue(attribute_transactions(spark, data_dir))


def attribution_touch_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each transaction's conversion path: touchpoints, channels and time to purchase."""
    return attribution.summarise_conversion_paths(
        *_purchases_and_touches(spark, data_dir)
    )


def last_non_direct_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each transaction to its last non-direct channel."""
    return attribution.last_non_direct_attribution(
        *_purchases_and_touches(spark, data_dir)
    )


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit per channel by splitting each transaction equally across its touchpoints."""
    return attribution.linear_attribution(*_purchases_and_touches(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's credit from its removal effect on the conversion probability."""
    return markov.markov_attribution(enrich_events(spark, data_dir))


def build_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the four curated tables, and return their control totals."""
    return curated.build_curated_tables(
        _read_raw_events(spark, data_dir), new_work_dir(spark, "curated")
    )


def build_visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each visitor's activity, revenue and acquisition channel from tracker columns only."""
    staging_df = _read_raw_events(spark, data_dir).select(*TRACKER_COLUMNS)
    target_path = new_work_dir(spark, "visitors")
    renamed_df = staging_df.withColumnRenamed("timestamp_str", "timestamp")
    return visitors.build_visitor_profiles(renamed_df, "timestamp", target_path)


def publish_views(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Register the nine analysis views in the Spark session and return their row counts."""
    view_names = views.publish_views(
        curated.derive_model(_read_raw_events(spark, data_dir)), as_of
    )
    return views.view_sizes(spark, view_names)


def _refresh_in_two_loads(
    refresh: Callable[[IncrementalModel, DataFrame, str], DataFrame],
    raw_events: DataFrame,
    through: date,
) -> DataFrame:
    model = IncrementalModel(
        raw_events.sparkSession, new_work_dir(raw_events.sparkSession, "incremental")
    )
    is_initial_load = F.col("delivery_date") <= through
    refresh(model, raw_events.filter(is_initial_load), f"through-{through}")
    return refresh(model, raw_events.filter(~is_initial_load), f"after-{through}")


def refresh_transactions(
    spark: SparkSession, data_dir: str, through: date = FIRST_LOAD_THROUGH
) -> DataFrame:
    """Build transactions from deliveries up to ``through``, then apply the rest incrementally."""
    return _refresh_in_two_loads(
        IncrementalModel.refresh_transactions,
        _read_raw_events(spark, data_dir),
        through,
    )


def refresh_sessions(
    spark: SparkSession, data_dir: str, through: date = FIRST_LOAD_THROUGH
) -> DataFrame:
    """Build sessions from deliveries up to ``through``, then apply the rest incrementally."""
    return _refresh_in_two_loads(
        IncrementalModel.refresh_sessions, _read_raw_events(spark, data_dir), through
    )


def refresh_attribution(
    spark: SparkSession, data_dir: str, through: date = FIRST_LOAD_THROUGH
) -> DataFrame:
    """Build attribution from deliveries up to ``through``, then apply the rest incrementally."""
    return _refresh_in_two_loads(
        IncrementalModel.refresh_attribution, _read_raw_events(spark, data_dir), through
    )
