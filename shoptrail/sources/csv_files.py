"""Parse the tracker's CSV deliveries, which have per-file headers and may have malformed lines.

Spark's CSV reader applies one header to all files and silently repairs bad quoting, so these files
are parsed line by line with a strict regex instead. Records never span multiple lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.reshaping import pushdown_barrier
from shoptrail.session import materialize
from shoptrail.sources.lines import read_lines
from shoptrail.sources.schemas import FILE_LINES, TRACKER_COLUMNS

# Maps each tracker column to its CSV header name.
HEADER_NAMES = {column: column for column in TRACKER_COLUMNS} | {
    "timestamp_str": "timestamp"
}

# Matches a field and its trailing comma: fully quoted with inner quotes doubled, or without quotes.
FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``line`` (BOM and trailing carriage return stripped) and its still-quoted ``fields``.

    The regex stops at the first quoting error; ``fields`` is null for such a line.
    """
    text = F.col("line_text")
    line = F.col("line")
    fields = F.col("fields")
    bom_length = text.startswith("\ufeff").cast("int")
    content_length = F.length(text) - bom_length - text.endswith("\r").cast("int")
    return (
        lines.withColumn(
            "line", pushdown_barrier(text.substr(bom_length + 1, content_length))
        )
        .withColumn(
            "fields",
            F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1),
        )
        .withColumn(
            "fields",
            pushdown_barrier(F.when(F.array_join(fields, ",") == line, fields)),
        )
    )


def unquote(field: Column) -> Column:
    """Return a field's unquoted, unescaped value, or null if it is empty."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def read_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line`` number and column ``names`` (null if malformed)."""
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"),
        F.min_by("line_text", "line_no").alias("line_text"),
    )
    names = F.transform("fields", unquote).alias("names")
    return with_fields(first_lines).select("file_name", "header_line", names)


def _parse_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Split lines into the tracker's columns using each file's ``width`` and field ``indexes``."""
    # Materialize the layouts so that Spark knows their size and broadcasts them only if small.
    data_lines = lines.join(materialize(layouts), "file_name").filter(
        "line_no > header_line"
    )
    field_count = F.array_size("fields")
    expected_count = F.col("width")
    defect = (
        F.when(expected_count.isNull(), "broken_header")
        .when(field_count.isNull(), "broken_quoting")
        .when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
    )
    field_columns = {
        name: F.when(
            field_count == expected_count, F.get("fields", F.col("indexes")[index])
        )
        for index, name in enumerate(TRACKER_COLUMNS)
    }
    return (
        with_fields(data_lines)
        .filter(F.col("line") != "")
        .withColumns({**field_columns, "defect": defect})
        .select(
            *FILE_LINES.names,
            *(unquote(F.col(name)).alias(name) for name in TRACKER_COLUMNS),
            "defect",
            F.col("defect").isNotNull().alias("is_malformed"),
        )
    )


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a row, resolving columns by header name.

    ``is_malformed`` is true if the line or its header has invalid quoting, or their field counts
    differ; ``defect`` gives the reason. Empty fields and columns missing from the header are null.
    """
    indexes = [
        F.array_position("names", name).cast("int") - 1
        for name in HEADER_NAMES.values()
    ]
    layouts = read_headers(lines).select(
        "file_name",
        "header_line",
        F.array_size("names").alias("width"),
        F.array(*indexes).alias("indexes"),
    )
    return _parse_records(lines, layouts)


def parse_by_position(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse like ``parse_by_header``, but ignore header names and use the standard column order.

    Passing ``headers`` (``file_name`` and ``header_line`` per file) avoids an extra scan.
    """
    if headers is None:
        headers = lines.groupBy("file_name").agg(F.min("line_no").alias("header_line"))
    num_columns = len(TRACKER_COLUMNS)
    layouts = headers.withColumns(
        {"width": F.lit(num_columns), "indexes": F.lit(list(range(num_columns)))}
    )
    return _parse_records(lines, layouts)


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read tracker CSV files using each file's own header, with all fields as strings."""
    records = parse_by_header(read_lines(spark, path))
    return records.select("file_name", *TRACKER_COLUMNS, "is_malformed")


def summarize_defects(records: DataFrame) -> DataFrame:
    """Count malformed lines per file and defect type, with the first affected line number."""
    return (
        records.filter("is_malformed")
        .groupBy("file_name", "defect")
        .agg(
            F.count("*").alias("rejected_lines"),
            F.min("line_no").alias("first_line_no"),
        )
    )
