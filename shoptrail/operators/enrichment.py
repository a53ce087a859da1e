"""Parse the tracker's string columns into typed events. Each step is a shuffle-free projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import traffic
from shoptrail.functions.amounts import parse_number
from shoptrail.functions.event_names import is_purchase
from shoptrail.functions.json_text import with_json_fields
from shoptrail.functions.text import literal_column
from shoptrail.functions.timestamps import parse_instant

PAYLOAD_COLUMNS = ("transaction_id", "revenue", "product_id")
TRAFFIC_COLUMNS = ("utm_source_param", "utm_source", "channel", "device_category")
ENRICHED_COLUMNS = (
    "client_id",
    "page_url",
    "referrer",
    "event_ts",
    "event_name",
    *PAYLOAD_COLUMNS,
    "user_agent",
    *TRAFFIC_COLUMNS,
)


def with_event_ts(raw_df: DataFrame, time_column: str | None = None) -> DataFrame:
    """Add ``event_ts`` by parsing the timestamp string; unparseable values become null.

    ``time_column`` defaults to ``timestamp_str`` if present, otherwise ``timestamp`` (the name
    used in the tracker's files).
    """
    default_column = (
        "timestamp_str" if "timestamp_str" in raw_df.columns else "timestamp"
    )
    return raw_df.withColumn(
        "event_ts", parse_instant(literal_column(time_column or default_column))
    )


def extract_payload(raw_df: DataFrame) -> DataFrame:
    """Extract transaction id, revenue and product id from ``event_data``; malformed JSON gives nulls."""
    payload = F.col("_payload")
    return (
        with_json_fields(raw_df, "_payload", F.col("event_data"), PAYLOAD_COLUMNS)
        .withColumns({name: payload[name] for name in PAYLOAD_COLUMNS})
        .withColumn("revenue", parse_number(F.col("revenue")))
        .drop("_payload")
    )


def mask_non_purchase_payloads(raw_df: DataFrame) -> DataFrame:
    """Set non-purchase payloads to null so that revenue-only queries skip parsing them."""
    payload = F.when(is_purchase(F.col("event_name")), F.col("event_data"))
    return raw_df.withColumn("event_data", payload)


def extract_utm(raw_df: DataFrame) -> DataFrame:
    """Extract the ``utm_source=...`` parameter and its value from the page URL."""
    with_param_df = raw_df.withColumn(
        "utm_source_param", traffic.extract_utm_source_param(F.col("page_url"))
    )
    return with_param_df.withColumn(
        "utm_source", traffic.extract_param_value(F.col("utm_source_param"))
    )


def classify_channel(raw_df: DataFrame) -> DataFrame:
    """Add the UTM columns and the marketing ``channel``, which is never null."""
    return (
        extract_utm(raw_df)
        .withColumn("_referrer", F.lower("referrer"))
        .withColumn(
            "channel",
            traffic.marketing_channel(F.col("utm_source"), F.col("_referrer")),
        )
        .drop("_referrer")
    )


def classify_device(raw_df: DataFrame) -> DataFrame:
    """Add ``device_category``: mobile, tablet or desktop (the default)."""
    return (
        raw_df.withColumn("_agent", F.lower("user_agent"))
        .withColumn("device_category", traffic.device_category(F.col("_agent")))
        .drop("_agent")
    )


def enrich_events(
    raw_df: DataFrame, keep: Sequence[str] = (), time_column: str | None = None
) -> DataFrame:
    """Return one typed event per raw row, for use by sessions, transactions and attribution.

    ``row_id`` (if present) and the columns in ``keep`` are passed through. Supports streaming
    DataFrames. Column pruning skips the parsing of any column that is not used downstream.
    """
    enriched_df = classify_device(
        classify_channel(extract_payload(with_event_ts(raw_df, time_column)))
    )
    id_cols = ["row_id"] if "row_id" in raw_df.columns else []
    return enriched_df.select(*id_cols, *ENRICHED_COLUMNS, *keep)
