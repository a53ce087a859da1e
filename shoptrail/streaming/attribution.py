"""First- and last-click attribution for purchase events, updated as touches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.attribution import CLICK_COLUMNS, LOOKBACK_DAYS, TOUCH_COLUMNS
from shoptrail.operators.enrichment import enrich_events
from shoptrail.operators.increments import get_reattribution_days, reattribute_purchases
from shoptrail.operators.transactions import purchase_events
from shoptrail.session import run_concurrently
from shoptrail.sources.growing_table import BatchPartitionedTable
from shoptrail.sources.keyed_table import KeyedTable
from shoptrail.streaming.runner import start_foreach_batch

PURCHASE_COLUMNS = ("row_id", "transaction_id", "client_id", "event_ts", "revenue")


def attribution_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of purchases with their current first and last click, partitioned by day."""
    return KeyedTable(spark, f"{target}/credits", ["row_id"], F.to_date("event_ts"))


def start_attribution(
    raw: DataFrame,
    target: str,
    lookback_days: int = LOOKBACK_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each purchase event with a client ID and timestamp into ``attribution_table``.

    A touch can arrive arbitrarily late, so touches and purchases are persisted in narrow tables
    rather than in streaming state, where bot traffic would accumulate under a single hot key.
    All three tables are partitioned by day, and a batch reads only the days near its events.
    """
    spark = raw.sparkSession
    table = attribution_table(raw.sparkSession, target)
    touch_table = BatchPartitionedTable(
        spark, f"{target}/touches", partition_by="event_date"
    )
    purchase_table = BatchPartitionedTable(
        spark, f"{target}/purchases", partition_by="event_date"
    )

    def attribute_batch(batch_df: DataFrame, batch_name: str) -> None:
        events = enrich_events(batch_df.dropna(subset="client_id"))
        events = events.withColumn("event_date", F.to_date("event_ts"))
        new_purchases = purchase_events(events).select(*PURCHASE_COLUMNS, "event_date")
        run_concurrently(
            spark,
            lambda: touch_table.append(
                events.select(*TOUCH_COLUMNS, "event_date"), batch_name
            ),
            lambda: purchase_table.append(new_purchases, batch_name),
        )
        # A purchase is also a touch, so new purchases always fall within the reattribution days.
        all_touches = touch_table.read()
        new_touches = touch_table.read_batch(batch_name)
        candidate_purchases = purchase_table.read(
            get_reattribution_days(new_touches, lookback_days)
        )
        attributed_df = reattribute_purchases(
            candidate_purchases,
            F.lit(False),
            all_touches,
            new_touches,
            lookback_days,
            "event_ts",
        )
        table.upsert(
            attributed_df.select(*PURCHASE_COLUMNS, *CLICK_COLUMNS), batch_name
        )

    return start_foreach_batch(raw, target, attribute_batch, interval, rewrites=[table])
