"""Infer timestamps from strings that are not in the standard format."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.reshaping import pushdown_barrier
from shoptrail.functions.timestamps import (
    SECONDS_PER_DAY,
    parse_instant,
    seconds_between,
)
from shoptrail.operators.row_checks import TIME_FIELD, column_or_null
from shoptrail.operators.skew import (
    Measure,
    row_block,
    with_group_totals,
    with_running_aggregates,
)
from shoptrail.session import materialize

NEIGHBOUR_BITS = 6

LEADING_WEEKDAY_PATTERN = r"(?i)\A *(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*"

# Time suffix of a date: hour, minute, seconds (up to microsecond precision), AM/PM and time zone.
TIME_OF_DAY_PATTERN = (
    r"[ T](\d\d?):(\d\d)(?::([0-5]\d(?:\.\d{1,6}|(?!\d)))\d*)?"
    r" ?([AP]M)? ?([A-Z]{1,4}|[+-]\d\d:?\d\d)?\z"
)


class DateFormat(NamedTuple):
    """A named date format, with a regex (``shape``) and Spark datetime patterns (``dates``)."""

    name: str
    shape: str
    dates: tuple[str, ...]


# Listed in priority order: if two formats match equally well, the first is used.
DATE_FORMATS = (
    DateFormat(
        "day_first", r"\d\d?[/.-]\d\d?[/.-]\d{4}", ("d/M/yyyy", "d.M.yyyy", "d-M-yyyy")
    ),
    DateFormat("month_first", r"\d\d?[/-]\d\d?[/-]\d{4}", ("M/d/yyyy", "M-d-yyyy")),
    DateFormat(
        "year_first", r"\d{4}[/.-]\d\d?[/.-]\d\d?", ("yyyy/M/d", "yyyy.M.d", "yyyy-M-d")
    ),
    DateFormat(
        "month_name",
        r"\d\d?[ -][A-Z]+[ -]\d{4}",
        ("d MMM yyyy", "d MMMM yyyy", "d-MMM-yyyy"),
    ),
    DateFormat("month_name", r"[A-Z]+ \d\d? \d{4}", ("MMM d yyyy", "MMMM d yyyy")),
    DateFormat("compact", r"\d{8}", ("yyyyMMdd",)),
)

# Epoch unit -> (digits in a present-day Unix timestamp, microseconds per unit).
EPOCH_UNITS = {
    "epoch_seconds": (10, 10**6),
    "epoch_millis": (13, 10**3),
    "epoch_micros": (16, 1),
}


def _with_datetime_parts(df: DataFrame) -> DataFrame:
    """Normalize ``text`` as ``tidy`` and split it into ``date`` and ``clock`` (time on 1970-01-01)."""
    cleaned = F.regexp_replace(
        F.regexp_replace("text", LEADING_WEEKDAY_PATTERN, ""), r"[,\s]+", " "
    )
    hour, minute, seconds, am_pm, zone = (
        F.nullif(F.regexp_extract("tidy", TIME_OF_DAY_PATTERN, group), F.lit(""))
        for group in range(1, 6)
    )
    hour, minute = (F.coalesce(part.cast("int"), F.lit(0)) for part in (hour, minute))
    pm_offset = F.when(am_pm == "PM", 12).otherwise(0)
    hour = F.when(am_pm.isNull(), hour).when(hour.between(1, 12), hour % 12 + pm_offset)
    seconds = F.coalesce(seconds.cast("decimal(8,6)"), F.lit(0))
    zone = F.coalesce(zone, F.lit("Z"))
    time_of_day = F.try_make_timestamp(
        *map(F.lit, (1970, 1, 1)), hour, minute, seconds, zone
    )
    normalized = df.withColumn("tidy", pushdown_barrier(F.upper(F.trim(cleaned))))
    return normalized.withColumns(
        {
            "date": F.regexp_replace("tidy", TIME_OF_DAY_PATTERN, ""),
            "clock": time_of_day,
        }
    )


def _candidate_parses(neighbour_ts: Column) -> Column:
    """Return an array of all valid (``time``, ``layout``) parses of a ``_with_datetime_parts`` row."""
    text, date = F.col("tidy"), F.col("date")

    def try_parse(*patterns: str, text: Column = text) -> Column:
        return F.coalesce(
            *(F.try_to_timestamp(text, F.lit(pattern)) for pattern in patterns)
        )

    def build_candidate(
        layout: str, regex: str, time: Column, text: Column = text
    ) -> Column:
        matched_ts = F.when(text.rlike(rf"\A{regex}\z"), time)
        return F.struct(matched_ts.alias("time"), F.lit(layout).alias("layout"))

    def add_time_of_day(midnight: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(midnight) + F.unix_micros("clock"))

    date_candidates = (
        build_candidate(
            name, regex, add_time_of_day(try_parse(*patterns, text=date)), date
        )
        for name, regex, patterns in DATE_FORMATS
    )
    epoch_candidates = (
        build_candidate(
            name,
            rf"\d{{{digits}}}",
            F.timestamp_micros(text.try_cast("bigint") * micros),
        )
        for name, (digits, micros) in EPOCH_UNITS.items()
    )
    seconds_of_day = F.unix_seconds(try_parse("H:mm[:ss]"))
    nearest_day = F.round(
        (F.unix_seconds(neighbour_ts) - seconds_of_day) / SECONDS_PER_DAY
    ).cast("bigint")
    nearest_day_ts = F.timestamp_seconds(nearest_day * SECONDS_PER_DAY + seconds_of_day)
    candidates = F.array(
        *date_candidates,
        *epoch_candidates,
        build_candidate(
            "compact", r"\d{8}T?\d{6}Z?", try_parse("yyyyMMdd[['T']HHmmss[X]]")
        ),
        build_candidate("clock_only", r"\d\d?:\d\d(?::\d\d)?", nearest_day_ts),
        build_candidate("year_only", r"(?:19|20)\d\d", try_parse("yyyy")),
    )
    return F.filter(candidates, lambda candidate: candidate["time"].isNotNull())


def _with_neighbour_time(parsed: DataFrame) -> DataFrame:
    """Return the unparseable rows, each with a reference timestamp taken from nearby rows.

    Parsed rows are first aggregated to a median per bucket of row ids, so a single outlier
    timestamp cannot distort the estimate. Each unparseable row remains in its own group.
    """
    time = F.col("time")
    is_unparseable = F.col("text").isNotNull() & time.isNull()
    medians = parsed.groupBy(
        F.shiftright("row_id", NEIGHBOUR_BITS).alias("stretch"),
        *(
            F.when(is_unparseable, F.col(name)).alias(name)
            for name in ("row_id", "text")
        ),
    ).agg(F.timestamp_seconds(F.median(F.unix_seconds(time))).alias("time"))
    bucket_median = F.when(time.isNotNull(), F.struct("stretch", time))
    filled = with_running_aggregates(
        medians,
        [],
        block=row_block(F.shiftleft("stretch", NEIGHBOUR_BITS)),
        order=["stretch", "row_id"],
        forward={"before": Measure(F.max, bucket_median)},
        backward={"after": Measure(F.min, bucket_median)},
    )
    neighbour_ts = F.coalesce("before.time", "after.time").alias("neighbour")
    return filled.filter(F.col("row_id").isNotNull()).select(
        "row_id", "text", neighbour_ts
    )


def guess_free_form_timestamps(
    events: DataFrame, time_field: str = TIME_FIELD
) -> DataFrame:
    """Return one row per unparseable timestamp, with its ``guessed_ts`` and matching ``layout``.

    Exports are roughly in time order, so neighbouring rows are used to resolve ambiguity:
    whether 02/03/2025 is in February or March, and which date a time-only value belongs to. These
    cases, and year-only values (parsed as 1 January), are flagged ``is_ambiguous``. Strings that
    match no format get the layout ``unrecognized`` and a null timestamp.
    """
    text = column_or_null(events, time_field)
    neighbour_ts = F.col("neighbour")
    candidates = F.col("readings")
    unparseable = _with_neighbour_time(
        events.select("row_id", text.alias("text"), parse_instant(text).alias("time"))
    )

    def score_candidate(candidate: Column, priority: Column) -> Column:
        distance = F.abs(seconds_between(neighbour_ts, candidate["time"]))
        return F.struct(distance, priority, candidate.alias("reading"))

    best = F.array_min(F.transform(candidates, score_candidate))["reading"]
    is_partial = best["layout"].isin("clock_only", "year_only")
    has_conflicting_parses = F.array_size(F.array_distinct(candidates["time"])) > 1
    return (
        _with_datetime_parts(unparseable)
        .withColumn("readings", _candidate_parses(neighbour_ts))
        .select(
            "row_id",
            F.col("text").alias(time_field),
            best["time"].alias("guessed_ts"),
            F.coalesce(best["layout"], F.lit("unrecognized")).alias("layout"),
            F.coalesce(has_conflicting_parses | is_partial, F.lit(False)).alias(
                "is_ambiguous"
            ),
        )
    )


def parse_timestamps_by_sender(
    events: DataFrame, time_field: str = TIME_FIELD
) -> DataFrame:
    """Return each event's ``parsed_ts`` and ``layout``, inferring day/month order per ``sender``.

    Whether 02/03/2025 is in February or March is decided by a majority vote over the sender's
    unambiguous dates. Without a majority, the date is parsed day-first and flagged
    ``is_ambiguous``. Time-only and year-only values do not identify an instant, so they are
    ``unrecognized``, like malformed strings.
    """
    text = column_or_null(events, time_field)
    candidates = F.col("readings")
    vote_margin = F.col("month_first_lead")
    standard_parse = F.struct(F.col("time"), F.lit("standard").alias("layout"))
    complete_parses = F.filter(
        _candidate_parses(F.lit(None)),
        lambda candidate: candidate["layout"] != "year_only",
    )
    rows = events.select(
        "row_id", "sender", text.alias("text"), parse_instant(text).alias("time")
    )
    parses = (
        F.when(F.col("time").isNull(), complete_parses)
        .otherwise(F.array(standard_parse))
        .alias("readings")
    )
    parsed = materialize(_with_datetime_parts(rows).select("row_id", "sender", parses))

    layouts = candidates["layout"]
    vote = F.when(layouts == F.lit(["month_first"]), 1).when(
        layouts == F.lit(["day_first"]), -1
    )
    with_votes = with_group_totals(
        parsed, ["sender"], {"month_first_lead": Measure(F.sum, vote)}
    )
    best = F.try_element_at(candidates, F.when(vote_margin > 0, -1).otherwise(1))
    has_conflicting_parses = F.array_size(F.array_distinct(candidates["time"])) > 1
    return with_votes.select(
        "row_id",
        "sender",
        best["time"].alias("parsed_ts"),
        F.coalesce(best["layout"], F.lit("unrecognized")).alias("layout"),
        (has_conflicting_parses & (F.coalesce(vote_margin, F.lit(0)) == 0)).alias(
            "is_ambiguous"
        ),
    )
