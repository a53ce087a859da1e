"""Sessionize each visitor's events by inactivity gap.

A new session starts when consecutive timestamps, truncated to the minute, are more than
``gap_minutes`` apart. Null client ids are treated as one visitor. Each untimed event (null
timestamp) is its own session, and a visitor's untimed sessions are numbered before the timed ones,
in ``row_id`` order. If that column is missing, read order is used.

To avoid skew, no window function runs over a visitor's raw events. Events are pre-aggregated into
*slots*, time buckets too short to contain a session gap, so even a high-volume bot yields fewer
than 50 rows per day at the default gap. Adjacent slots are then merged into sessions. Each untimed
event is its own slot. These are partitioned into *blocks* by row id range, and all timed slots
form one final block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import seconds_between, time_bucket
from shoptrail.operators.skew import (
    Measure,
    join_null_safe,
    row_block,
    with_running_aggregates,
)
from shoptrail.session import materialize

GAP_MINUTES = 30
PAGE_SKETCH_BITS = 14
TIMED_BLOCK = 2**63 - 1

SLOT_KEY = ("client_id", "block", "slot")
# Identifies a session without requiring a sequence number across the visitor's blocks.
RUN_KEY = ("client_id", "block", "run")
SESSION_KEY = ("client_id", "session_seq")
SESSION_COLUMNS = (
    "session_id",
    *SESSION_KEY,
    "session_start",
    "session_end",
    "events_count",
    "unique_pages",
    "channel",
    "device",
    "session_duration_seconds",
)


class RollupSpec(NamedTuple):
    """A partial aggregate per slot and the function that merges it across slots."""

    per_slot: Column
    merge: Callable[[str], Column]


def _session_rollups() -> dict[str, RollupSpec]:
    return {
        "session_start": RollupSpec(F.min("event_ts"), F.min),
        "session_end": RollupSpec(F.max("event_ts"), F.max),
        "events_count": RollupSpec(F.count("*"), F.sum),
        "channel": RollupSpec(F.max("channel"), F.max),
        "device": RollupSpec(F.max("device_category"), F.max),
    }


def _duration() -> Column:
    return seconds_between(F.col("session_start"), F.col("session_end"))


def slot_seconds(gap_minutes: int) -> int:
    """Return the slot length in seconds: the longest span that cannot contain a session gap."""
    if gap_minutes < 0:
        raise ValueError(f"gap_minutes must not be negative, got {gap_minutes}")
    return (gap_minutes + 1) * 60


def _with_row_ids(events: DataFrame) -> DataFrame:
    """Add ``row_id`` if it is missing, materializing the ids to keep them stable across retries."""
    if "row_id" in events.columns:
        return events
    return materialize(events.withColumn("row_id", F.monotonically_increasing_id()))


def _with_untimed_ids(events: DataFrame) -> DataFrame:
    """Add ``row_id``, if missing, to untimed events only. Session rollups need no other ids."""
    if "row_id" in events.columns:
        return events
    is_timed = F.col("event_ts").isNotNull()
    untimed = _with_row_ids(events.filter(~is_timed))
    return events.filter(is_timed).unionByName(untimed, allowMissingColumns=True)


def with_slot(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Add the ``block`` and ``slot`` that each event falls in."""
    event_ts = F.col("event_ts")
    row_id = F.col("row_id")
    return events.withColumns(
        {
            "block": F.when(event_ts.isNull(), row_block(row_id)).otherwise(
                TIMED_BLOCK
            ),
            "slot": F.coalesce(
                time_bucket(event_ts, slot_seconds(gap_minutes)), row_id
            ),
        }
    )


def _mark_session_boundaries(
    spans: DataFrame, order: str, gap_minutes: int
) -> DataFrame:
    """Flag spans that start a session (``opens``) and number the sessions per block (``run``)."""
    window = Window.partitionBy("client_id", "block").orderBy(order)
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_minutes = time_bucket(F.col("session_start"), 60) - time_bucket(
        max_prior_end, 60
    )
    flagged = spans.withColumn(
        "opens", F.when(idle_minutes <= gap_minutes, 0).otherwise(1)
    )
    run = F.sum("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return flagged.withColumn("run", run)


def _merge_runs(spans: DataFrame, rollups: Mapping[str, RollupSpec]) -> DataFrame:
    merged = spans.groupBy(*RUN_KEY).agg(
        *(rollup.merge(name).alias(name) for name, rollup in rollups.items())
    )
    return merged.withColumn("session_duration_seconds", _duration())


def _with_session_seq(
    df: DataFrame, order: str, new_session_flag: Column, aggregates: Iterable[str] = ()
) -> DataFrame:
    return with_running_aggregates(
        df,
        ["client_id"],
        block=F.col("block"),
        order=[order],
        forward={"session_seq": Measure(F.sum, new_session_flag)},
        aggregates=aggregates,
    )


def _session_id() -> Column:
    return F.concat_ws(
        "_", F.coalesce("client_id", F.lit("")), F.col("session_seq").cast("string")
    )


def build_session_slots(
    events: DataFrame, aggregates: Mapping[str, Column], gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Aggregate events to one row per slot. Slots in the same session share a ``RUN_KEY``."""
    aggs = {
        "session_start": F.min("event_ts"),
        "session_end": F.max("event_ts"),
        **aggregates,
    }
    slots = (
        with_slot(events, gap_minutes)
        .groupBy(*SLOT_KEY)
        .agg(*(aggregate.alias(name) for name, aggregate in aggs.items()))
    )
    return _mark_session_boundaries(slots, "slot", gap_minutes)


def _join_numbered_slots(
    df: DataFrame, slots: DataFrame, aggregates: Iterable[str]
) -> DataFrame:
    """Join on ``SLOT_KEY`` to add each slot's ``session_seq``, ``opens`` and aggregates."""
    slots = slots.select(*SLOT_KEY, "session_seq", "opens", *aggregates)
    # Force a sort-merge join: both sides grow with the data, and highly compressed events can
    # look small enough to broadcast.
    return join_null_safe(df, slots.hint("merge"), SLOT_KEY)


def assign_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Add ``new_session_flag``, ``session_seq`` and ``session_id`` to every event."""
    sort_key = F.struct("event_ts", "row_id")
    # Derive session_start from the same aggregate so all consumers of the slots reuse one shuffle.
    aggs = {
        "first_place": F.min(sort_key),
        "session_start": F.min(sort_key)["event_ts"],
    }
    new_session_flag = F.when(
        sort_key == F.col("first_place"), F.col("opens")
    ).otherwise(0)
    keyed = _with_row_ids(events)
    slots = _with_session_seq(
        build_session_slots(keyed, aggs, gap_minutes), "slot", F.col("opens")
    )
    return _join_numbered_slots(with_slot(keyed, gap_minutes), slots, aggs).select(
        *events.columns,
        new_session_flag.alias("new_session_flag"),
        "session_seq",
        _session_id().alias("session_id"),
    )


def roll_up_sessions(
    events: DataFrame,
    extra: Mapping[str, RollupSpec] | None = None,
    gap_minutes: int = GAP_MINUTES,
) -> DataFrame:
    """Return one unnumbered row per session, shuffling only partial aggregates, not raw events."""
    rollups = {**_session_rollups(), **(extra or {})}
    per_slot = {name: rollup.per_slot for name, rollup in rollups.items()}
    return _merge_runs(
        build_session_slots(_with_untimed_ids(events), per_slot, gap_minutes), rollups
    )


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``session_seq`` and ``session_id`` to the output of ``roll_up_sessions``."""
    return _with_session_seq(sessions, "run", F.lit(1)).withColumn(
        "session_id", _session_id()
    )


def merge_sessions(
    partial_sessions: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Merge separately built timed sessions that overlap or are at most ``gap_minutes`` apart."""
    spans = partial_sessions.withColumn("block", F.lit(TIMED_BLOCK))
    return _merge_runs(
        _mark_session_boundaries(spans, "session_start", gap_minutes),
        _session_rollups(),
    )


def _page_counts(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Count distinct ``pages`` per slot, grouped by the ``previous_slot`` each was last viewed in.

    A visitor's views of a page are shuffled once, as a slot array bounded by the data's time range.
    An untimed slot is always its own session, so it is grouped separately from those arrays.
    """
    return (
        with_slot(events, gap_minutes)
        .withColumn("page", F.unhex(F.sha2("page_url", 256)))
        .withColumn("untimed_slot", F.when(F.col("event_ts").isNull(), F.col("slot")))
        .groupBy("client_id", "block", "untimed_slot", "page")
        .agg(F.sort_array(F.collect_set("slot")).alias("slots"))
        .select("*", F.posexplode_outer("slots").alias("place", "slot"))
        .groupBy(*SLOT_KEY, F.get("slots", F.col("place") - 1).alias("previous_slot"))
        .agg(F.count("page").alias("pages"))
    )


def build_sessions(
    events: DataFrame,
    gap_minutes: int = GAP_MINUTES,
    approx_pages: bool = False,
    first_row_id: bool = False,
) -> DataFrame:
    """Return one row per session with its time range, event and page counts, channel and device.

    Channel and device are the maximum values in the session, not the earliest. ``approx_pages``
    estimates distinct pages with a HyperLogLog sketch, avoiding a digest per page.
    ``first_row_id`` adds a column of that name, which ``renumber_sessions`` requires.
    """
    page = F.col("page_url")
    extra = {"first_row_id": RollupSpec(F.min("row_id"), F.min)} if first_row_id else {}
    if approx_pages:
        # Hash the URL first because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(page.isNotNull(), F.xxhash64(page)), PAGE_SKETCH_BITS
        )
        rollups = {**extra, "unique_pages": RollupSpec(sketch, F.hll_union_agg)}
        sessions = roll_up_sessions(events, rollups, gap_minutes)
        estimated = sessions.withColumn(
            "unique_pages", F.hll_sketch_estimate("unique_pages")
        )
        return number_sessions(estimated).select(*SESSION_COLUMNS, *extra)

    events = _with_untimed_ids(events)
    rollups = {
        **_session_rollups(),
        **extra,
        "first_slot": RollupSpec(F.min("slot"), F.min),
    }
    per_slot = {name: rollup.per_slot for name, rollup in rollups.items()}
    session_window = Window.partitionBy(*RUN_KEY)
    slots = build_session_slots(events, per_slot, gap_minutes).withColumns(
        {
            name: rollup.merge(name).over(session_window)
            for name, rollup in rollups.items()
        }
    )
    numbered = _with_session_seq(slots, "slot", F.col("opens"), aggregates=rollups)
    # Count each page only in the first slot of the session in which it appears.
    is_repeat = F.col("previous_slot") >= F.col("first_slot")
    return (
        _join_numbered_slots(_page_counts(events, gap_minutes), numbered, rollups)
        .groupBy(*SESSION_KEY)
        .agg(
            *(F.any_value(name).alias(name) for name in rollups),
            F.sum(F.when(is_repeat, 0).otherwise(F.col("pages"))).alias("unique_pages"),
        )
        .withColumns(
            {"session_id": _session_id(), "session_duration_seconds": _duration()}
        )
        .select(*SESSION_COLUMNS, *extra)
    )


def renumber_sessions(sessions: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Recompute ``session_seq`` and ``session_id`` after sessions are added, merged or removed."""
    session_starts = sessions.withColumns(
        {"event_ts": F.col("session_start"), "row_id": F.col("first_row_id")}
    )
    numbered = _with_session_seq(
        with_slot(session_starts, gap_minutes), "slot", F.lit(1)
    )
    return numbered.withColumn("session_id", _session_id()).select(*sessions.columns)
