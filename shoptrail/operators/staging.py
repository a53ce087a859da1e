"""Parse a raw load into the staging columns used by monitoring.

Unlike enrichment, staging keeps timestamps as wall-clock time and looks up the order id and amount
under every payload key that trackers are known to use. Each step is a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.amounts import parse_money
from shoptrail.functions.json_text import with_json_fields
from shoptrail.functions.text import blank_as_null
from shoptrail.functions.timestamps import parse_wall_clock
from shoptrail.sources.schemas import TRACKER_COLUMNS

# Payload keys in order of preference.
ORDER_ID_KEYS = ("transaction_id", "order_id", "orderId")
AMOUNT_KEYS = ("revenue", "total", "value", "amount")

PARSED_COLUMNS = ("timestamp_parsed", "transaction_id", "revenue_val")
STAGING_COLUMNS = (*TRACKER_COLUMNS, *PARSED_COLUMNS, "session_id")


def resolve_transaction_id(payload: Column) -> Column:
    """Return the first non-blank order id in the payload."""
    return F.coalesce(*(blank_as_null(payload[key]) for key in ORDER_ID_KEYS))


def resolve_revenue(payload: Column) -> Column:
    """Parse the first non-null amount, without falling back to later keys if it is non-numeric."""
    return parse_money(F.coalesce(*(payload[key] for key in AMOUNT_KEYS)))


def parse_staging_fields(raw: DataFrame) -> DataFrame:
    """Add the timezone-naive timestamp, order id, amount and a null ``session_id`` placeholder.

    ``has_total`` flags payloads with a valid ``total``, even if an invalid ``revenue`` field takes
    precedence. This lets metrics on a staged load be computed without re-reading the payloads.
    """
    payload = F.col("_members")
    parsed = {
        "timestamp_parsed": parse_wall_clock(F.col("timestamp_str")),
        "transaction_id": resolve_transaction_id(payload),
        "revenue_val": resolve_revenue(payload),
        "session_id": F.lit(None).cast("string"),
        "has_total": parse_money(payload["total"]).isNotNull(),
    }
    with_payload = with_json_fields(
        raw, "_members", F.col("event_data"), ORDER_ID_KEYS + AMOUNT_KEYS
    )
    return with_payload.withColumns(parsed).drop("_members")
