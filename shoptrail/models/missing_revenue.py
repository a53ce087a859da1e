"""Estimate a transaction's revenue from the visitor's preceding cart and checkout events.

Each transaction gets a *quote*: the latest checkout total, falling back to the recent cart value.
The model learns the median revenue-to-quote ratio for each quote kind, which accounts for tax and
discounts and minimizes the absolute error. Without a quote, it predicts the median revenue.
Amounts in purchase events are never used as features.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.amounts import MONEY_TYPE, parse_number
from shoptrail.functions.event_names import CART_STEP, CHECKOUT_STEP, name_in
from shoptrail.functions.json_text import with_json_fields
from shoptrail.functions.timestamps import timestamp_lit
from shoptrail.models.evaluation import Evaluation, evaluate_error
from shoptrail.operators.enrichment import enrich_events, with_event_ts
from shoptrail.operators.timeline import with_lookback_aggregates
from shoptrail.operators.transactions import TRANSACTION_KEY, build_transactions
from shoptrail.session import materialize

QUOTE_TTL = timedelta(hours=2)


def _extract_price_signals(raw_events: DataFrame) -> DataFrame:
    """Return cart and checkout events with the positive amount parsed from each payload, if any."""
    name = F.col("event_name")
    funnel_events = with_event_ts(
        raw_events.filter(name_in(name, CART_STEP, CHECKOUT_STEP))
    )
    parsed = with_json_fields(
        funnel_events, "stated", F.col("event_data"), ["total", "price", "quantity"]
    )

    def parse_field(key: str) -> Column:
        return parse_number(F.col("stated")[key])

    def valid_amount(step: str, amount: Column) -> Column:
        return F.when(
            name_in(name, step) & (amount >= 0.01), amount.try_cast(MONEY_TYPE)
        )

    line_value = parse_field("price") * F.coalesce(parse_field("quantity"), F.lit(1.0))
    return parsed.withColumns(
        {
            "total": valid_amount(CHECKOUT_STEP, parse_field("total")),
            "line": valid_amount(CART_STEP, line_value),
        }
    )


def with_quote(transactions: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Add the best available ``quote`` for each transaction and its ``quote_kind``."""
    enriched = with_lookback_aggregates(
        transactions,
        "transaction_time",
        _extract_price_signals(raw_events),
        "event_ts",
        keys=["client_id"],
        span=QUOTE_TTL,
        latest={"checkout": F.col("total"), "last_line": F.col("line")},
        totals={"cart": F.col("line")},
    )
    checkout = F.col("checkout")
    last_line = F.col("last_line")
    # A cart event after the checkout starts a new basket, so the checkout total is stale.
    sources = {
        "new_basket": F.when(last_line["time"] > checkout["time"], last_line["value"]),
        "checkout": checkout["value"],
        "cart": F.when(F.col("cart") > 0, F.col("cart")),
        "none": F.lit(1),
    }
    kind = F.coalesce(
        *(F.when(amount.isNotNull(), name) for name, amount in sources.items())
    )
    quote = F.coalesce(*(amount.cast("double") for amount in sources.values()))
    return enriched.select(
        *transactions.columns, kind.alias("quote_kind"), quote.alias("quote")
    )


def _rounded_median(value: Column) -> Column:
    """Return the median at four significant digits, which bounds the distinct values per task."""
    return F.median(F.format_string("%.3e", value).try_cast("double"))


def estimate_missing_revenue(raw_events: DataFrame, cutoff: datetime) -> Evaluation:
    """Train on paid transactions before ``cutoff`` and estimate revenue for all from then on."""
    txn_time = F.col("transaction_time")
    paid = F.col("paid_by_cutoff")
    is_training = txn_time < timestamp_lit(cutoff)
    # Exclude order lines and refunds at or after the cutoff to prevent label leakage.
    known_revenue = F.sum(
        F.when(txn_time.isNull() | is_training, F.col("revenue"))
    ).alias("paid_by_cutoff")
    transactions = materialize(
        build_transactions(enrich_events(raw_events), known_revenue)
        .dropna(subset=["client_id", "transaction_time"])
        .drop("channel", "device")
    )
    quoted = materialize(with_quote(transactions, raw_events))

    medians = (
        quoted.filter(is_training & (paid > 0) & paid.try_cast(MONEY_TYPE).isNotNull())
        .rollup("quote_kind")
        .agg(
            _rounded_median(paid / F.col("quote")).alias("ratio"),
            _rounded_median(paid).alias("revenue"),
        )
        .collect()
    )
    median_revenue = F.lit(
        next((row.revenue for row in medians if row.quote_kind is None), None) or 0.0
    )
    estimates_by_kind = [
        F.when(F.col("quote_kind") == row.quote_kind, F.col("quote") * row.ratio)
        for row in medians
        if row.quote_kind is not None
    ]
    predictions = quoted.filter(~is_training).select(
        *TRANSACTION_KEY,
        "revenue",
        F.coalesce(*estimates_by_kind, median_revenue).alias("estimated_revenue"),
        median_revenue.alias("median"),
    )
    actual = F.when(F.col("revenue") > 0, F.col("revenue"))
    return evaluate_error(
        "revenue estimates", predictions, actual, "estimated_revenue", "median"
    )
