"""Revenue completeness alerts over a stream of completed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.completeness import THRESHOLD_PCT
from shoptrail.operators.revenue_alerts import windowed_completeness_alerts
from shoptrail.sources.keyed_table import KeyedTable
from shoptrail.streaming.runner import start_foreach_batch


def alert_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table with the current alert for each non-empty window, partitioned by month."""
    return KeyedTable(
        spark, f"{target}/alerts", ["window_start"], F.trunc("window_start", "month")
    )


def start_completeness_alerts(
    transactions: DataFrame,
    target: str,
    window_hours: int = 1,
    threshold_pct: float = THRESHOLD_PCT,
    watermark: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one alert per window into ``alert_table``. Late rows update their windows.

    Windows start on every hour, so ``window_hours=24`` gives the rolling daily check.
    """
    table = alert_table(transactions.sparkSession, target)

    def upsert_alerts(updated_alerts: DataFrame, batch_name: str) -> None:
        # Omit the batch name so that replays are not skipped: Spark commits a replayed batch's
        # state only if its rows are consumed. The rows hold totals, so the upsert is idempotent.
        table.upsert(updated_alerts)

    alerts = windowed_completeness_alerts(
        transactions, window_hours, threshold_pct, watermark
    )
    return start_foreach_batch(
        alerts, target, upsert_alerts, interval, output_mode="update", rewrites=[table]
    )
