"""Detect bots that spoof a browser user agent by comparing their timing with self-declared bots.

Bots may be the majority of unfiltered traffic, so they cannot be detected as outliers. However,
most identify themselves in the user agent, which provides labels for learning which timing
patterns are automated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.text import contains_any
from shoptrail.functions.timestamps import SECONDS_PER_DAY
from shoptrail.models.automation import BOT_AGENT_KEYWORDS
from shoptrail.operators.sessions import GAP_MINUTES
from shoptrail.operators.skew import Measure, with_group_totals
from shoptrail.session import materialize

TICKS_PER_SECOND = 10
MIN_GAPS = 3
SPREAD_BIN_WIDTH = 0.25


def compute_client_timing_features(events: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of log in-session event gaps per known visitor.

    Events are pre-aggregated into clock ticks and the window is partitioned by visitor and day,
    which bounds the partition size even for the most active visitor.
    """
    tick = F.floor(F.unix_millis("event_ts") * TICKS_PER_SECOND / 1000).alias("tick")
    bot_agent_count = F.count_if(
        contains_any(F.lower("user_agent"), BOT_AGENT_KEYWORDS)
    )
    day = F.floor(F.col("tick") / (SECONDS_PER_DAY * TICKS_PER_SECOND))
    prev_tick = F.lag("tick").over(Window.partitionBy("client_id", day).orderBy("tick"))
    gap_seconds = (F.col("tick") - prev_tick) / TICKS_PER_SECOND
    return (
        events.dropna(subset="client_id")
        .groupBy("client_id", tick)
        .agg(F.count("*").alias("events"), bot_agent_count.alias("declared"))
        .withColumn("seconds", gap_seconds)
        .withColumn(
            "gap", F.when(F.col("seconds") <= GAP_MINUTES * 60, F.log1p("seconds"))
        )
        .groupBy("client_id")
        .agg(
            F.sum("events").alias("event_count"),
            (F.sum("declared") * 2 > F.sum("events")).alias("is_declared"),
            F.count("gap").alias("gap_count"),
            F.round(F.avg("gap"), 6).alias("mean_log_gap"),
            F.round(F.stddev("gap"), 6).alias("log_gap_spread"),
        )
    )


def detect_disguised_bots(events: DataFrame) -> DataFrame:
    """Return per-visitor timing and a ``visitor_kind``: declared_script, posing_script or person.

    ``declared_share`` is the fraction of visitors in the same timing bin that are self-declared
    bots; it is null for visitors with fewer than ``MIN_GAPS`` gaps. If it exceeds one half, the
    other visitors in the bin are classified as disguised bots. A bot that both spoofs its user
    agent and mimics human timing is not detected.
    """
    has_enough_gaps = F.col("gap_count") >= MIN_GAPS
    is_declared = F.col("is_declared")
    timing_bin = F.array(
        F.round("mean_log_gap"), F.floor(F.col("log_gap_spread") / SPREAD_BIN_WIDTH)
    )
    clients = materialize(compute_client_timing_features(events))
    bin_measures = {
        "peers": Measure(F.sum, F.lit(1)),
        "declared_peers": Measure(F.sum, is_declared.cast("int")),
    }
    binned = clients.withColumn("rhythm", F.when(has_enough_gaps, timing_bin))
    declared_share = F.when(has_enough_gaps, F.col("declared_peers") / F.col("peers"))
    kind = F.when(is_declared, "declared_script").when(
        declared_share > 0.5, "posing_script"
    )
    return with_group_totals(
        binned, ["rhythm"], bin_measures, salt_by="client_id"
    ).select(
        *clients.columns,
        declared_share.alias("declared_share"),
        kind.otherwise("person").alias("visitor_kind"),
    )
