"""Reassemble multiline CSV records without reading files sequentially.

In a multiline record, only the first and last lines have an odd number of quotes. So does a line
truncated inside a quoted field, which must not be merged with the lines after it. Each consecutive
pair of odd-quote lines is therefore only a candidate *span*. A span is a record if strict parsing
gives the header's field count and its first line does not already end a record. All other lines
are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.skew import (
    Measure,
    row_block,
    with_group_totals,
    with_row_number,
    with_running_aggregates,
)
from shoptrail.session import materialize
from shoptrail.sources.csv_files import with_fields
from shoptrail.sources.schemas import FILE_LINES

QUOTE = '"'
BLOCK_BITS = 5
SPAN_KEY = ["file_name", "first", "last"]


def has_odd_quotes(text: Column) -> Column:
    """Return whether a line contains an odd number of quotes."""
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(QUOTE)))
    ) % 2 == 1


def _with_delimiter_count(
    lines: DataFrame, is_start: Column, is_end: Column
) -> DataFrame:
    """Add ``commas``, the number of field delimiters in a line, or null if its quoting is invalid.

    The line is parsed as part of a span: it starts inside a quoted field unless ``is_start``,
    and ends inside one unless ``is_end``.
    """
    prefix = F.when(~is_start, QUOTE)
    suffix = F.when(~is_end, QUOTE)
    padded = lines.withColumns(
        {
            "original": F.col("line_text"),
            "line_text": F.concat_ws("", prefix, "line_text", suffix),
        }
    )
    parsed = with_fields(padded).withColumn("line_text", F.col("original"))
    return parsed.select(*lines.columns, (F.array_size("fields") - 1).alias("commas"))


def _find_candidate_spans(odd_quote_lines: DataFrame) -> DataFrame:
    """Pair consecutive odd-quote lines where ``first`` can start a record and ``last`` end it."""
    line_no = F.col("line_no")
    is_start = F.col("opens")
    numbered = with_row_number(odd_quote_lines, ["line_no"], ["file_name"])
    return (
        _with_delimiter_count(
            numbered.withColumn("opens", F.explode(F.lit([True, False]))),
            is_start,
            ~is_start,
        )
        .groupBy("file_name", F.col("position") + is_start.cast("int"))
        .agg(
            F.min(line_no).alias("first"),
            F.max(line_no).alias("last"),
            F.count("commas"),
        )
        .filter(F.col("count(commas)") == 2)
        .select(SPAN_KEY)
    )


def _join_span_lines(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each span's lines with their ``commas``, using a range join binned by line number."""
    first = F.col("first")
    last = F.col("last")
    line_no = F.col("line_no")
    blocks = F.sequence(F.shiftright(first, BLOCK_BITS), F.shiftright(last, BLOCK_BITS))
    span_lines = (
        lines.withColumn("block", F.shiftright(line_no, BLOCK_BITS))
        .join(
            materialize(spans.withColumn("block", F.explode(blocks))),
            ["file_name", "block"],
        )
        .filter(line_no.between(first, last))
        .select(*SPAN_KEY, "line_no", "line_text")
    )
    return _with_delimiter_count(span_lines, line_no == first, line_no == last)


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep every other span in a chain where each starts on the previous span's last line."""
    # Gaps and islands: within a chain, ``last`` minus the cumulative span length is constant.
    with_chain_id = with_running_aggregates(
        spans,
        ["file_name"],
        block=row_block(F.col("first")),
        order=["first"],
        forward={
            "covered": Measure(F.sum, F.col("last") - F.col("first")),
            "number": Measure(F.sum, F.lit(1)),
        },
    ).withColumn("chain", F.col("last") - F.col("covered"))
    chain_start_agg = {"leader": Measure(F.min, F.col("number"))}
    with_chain_start = with_group_totals(
        materialize(with_chain_id), ["file_name", "chain"], chain_start_agg, "first"
    )
    return with_chain_start.filter((F.col("number") - F.col("leader")) % 2 == 0).select(
        SPAN_KEY
    )


def merge_multiline_records(
    lines: DataFrame, widths: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Merge the lines of each multiline record into one row that keeps the first line number.

    ``widths`` has each file's ``file_name`` and ``width`` (field count). Line 1 is the header. If
    ``has_odd_quotes`` was stored as an ``is_odd`` column, the scan skips ranges with no odd-quote
    lines. ``among`` limits that scan to a subset, which must include every odd-quote line.
    """
    is_odd = (
        F.col("is_odd")
        if "is_odd" in lines.columns
        else has_odd_quotes(F.col("line_text"))
    )
    candidate_lines = lines if among is None else among
    # Materialize first, because sorting scans its input twice.
    odd_quote_lines = materialize(
        candidate_lines.filter(is_odd & (F.col("line_no") > 1)).drop("is_odd")
    )
    lines = lines.drop("is_odd")
    if odd_quote_lines.isEmpty():
        return lines
    span_lines = materialize(
        _join_span_lines(lines, _find_candidate_spans(odd_quote_lines))
    )
    if span_lines.isEmpty():
        return lines
    has_valid_quoting = F.count("commas") == F.count("*")
    span_widths = span_lines.groupBy(SPAN_KEY).agg(
        F.when(has_valid_quoting, F.sum("commas") + 1).alias("width")
    )
    valid_spans = span_widths.join(widths, ["file_name", "width"], "left_semi").select(
        SPAN_KEY
    )
    lines_to_merge = materialize(
        span_lines.join(_drop_overlapping_spans(valid_spans), SPAN_KEY)
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    records = lines_to_merge.groupBy("file_name", "first").agg(
        F.array_join(sorted_lines["line_text"], "\n")
    )
    single_lines = lines.join(lines_to_merge, ["file_name", "line_no"], "left_anti")
    return single_lines.unionByName(records.toDF(*FILE_LINES.names))
