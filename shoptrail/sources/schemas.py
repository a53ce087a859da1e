"""Explicit schemas for the input tables. The library never uses schema inference."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Columns sent by the web tracker, in the order they appear in its files.
TRACKER_COLUMNS = (
    "client_id",
    "page_url",
    "referrer",
    "timestamp_str",
    "event_name",
    "event_data",
    "user_agent",
)

# Columns of an app or back-office export.
EXPORT_COLUMNS = (
    "event_id",
    "event_name",
    "event_timestamp",
    "user_id",
    "client_id",
    "transaction_id",
    "value",
    "currency",
    "product_id",
    "event_properties",
)


def _schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _string_fields(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


RAW_EVENTS = _schema(
    row_id=LongType(), **_string_fields(TRACKER_COLUMNS), delivery_date=DateType()
)

TEXT_FILE = _schema(value=StringType())

FLAT_EVENTS = _schema(row_id=LongType(), **_string_fields(EXPORT_COLUMNS))

TRANSACTION_FEED = _schema(
    row_id=LongType(),
    transaction_id=StringType(),
    client_id=StringType(),
    transaction_time=TimestampType(),
    revenue=DoubleType(),
    channel=StringType(),
    device=StringType(),
    received_at=TimestampType(),
)

PARTNER_EVENTS = _schema(
    row_id=LongType(), **_string_fields(["sender", "event_name", "event_timestamp"])
)

FILE_LINES = _schema(file_name=StringType(), line_no=LongType(), line_text=StringType())

PRODUCT_CATALOG = _schema(
    product_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    list_price=DecimalType(18, 2),
)

METRIC_HISTORY = _schema(
    run_date=DateType(),
    run_time=TimestampNTZType(),
    total_events=LongType(),
    bad_timestamps=LongType(),
    bad_ts_pct=DoubleType(),
    tx_count=LongType(),
    tx_with_revenue=LongType(),
    tx_with_revenue_ratio=DoubleType(),
    total_revenue=DecimalType(18, 2),
    duplicate_tx_count=LongType(),
    session_raw_count=LongType(),
    session_events_sum=LongType(),
    session_mismatch_pct=DoubleType(),
    overall_status=StringType(),
    notes=StringType(),
)

ALERT_HISTORY = _schema(
    alert_id=LongType(),
    run_time=TimestampNTZType(),
    severity=StringType(),
    alert_name=StringType(),
    detail=StringType(),
)

TABLES = {
    "raw_events": RAW_EVENTS,
    "unfiltered_events": RAW_EVENTS,
    "partner_events": PARTNER_EVENTS,
    "flat_events": FLAT_EVENTS,
    "transaction_feed": TRANSACTION_FEED,
    "csv_lines": FILE_LINES,
    "jsonl_lines": FILE_LINES,
    "product_catalog": PRODUCT_CATALOG,
    "metric_history": METRIC_HISTORY,
    "alert_history": ALERT_HISTORY,
}
