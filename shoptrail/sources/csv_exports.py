"""Read and write CSV exports, which have a header and may contain multiline fields."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.skew import number_across_partitions
from shoptrail.session import materialize
from shoptrail.sources.csv_files import read_headers, unquote, with_fields
from shoptrail.sources.csv_records import has_odd_quotes, merge_multiline_records
from shoptrail.sources.lines import is_lines_table, read_lines

# Standard quoting, no trimming and microsecond timestamps, so that exports round-trip unchanged.
EXPORT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# A transformation that adds columns to an export's rows before they are materialized.
PrepareFn = Callable[[DataFrame], DataFrame]


class Export(NamedTuple):
    """A parsed export: its rows (``row_id`` plus string columns) and rejected line count."""

    rows: DataFrame
    rejected_lines: int


def build_export_with_row_ids(
    records: DataFrame, has_source_ids: bool, prepare: PrepareFn | None = None
) -> Export:
    """Assign a ``row_id`` to each record and count the rejected records.

    ``records`` has ``file_name``, ``line_no``, ``own_id`` (the source ID as a string) and ``row``,
    a struct that is null for malformed records. Source IDs must be integers. Without them, the ID
    is the line's position in the sorted files, which is independent of input partitioning.
    """
    if has_source_ids:
        records = records.withColumn("row_id", F.col("own_id").try_cast("bigint"))
    else:
        records = number_across_partitions(
            records, ["file_name"], "line_no", "row_id"
        ).rows
    # Rejected records get a null ID, so Parquet's null-count statistics can locate them.
    row_id = F.col("row_id")
    df = records.select(
        F.when(F.col("row").isNotNull(), row_id).alias("row_id"), "row.*"
    )
    if prepare:
        df = materialize(prepare(df))
    elif has_source_ids:
        df = materialize(df)
    return Export(df.filter(row_id.isNotNull()), df.filter(row_id.isNull()).count())


def _disambiguate_column_names(
    headers: Iterable[str], exact: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Append underscores to headers that would collide, since Spark is case-insensitive."""
    used = {name.lower() for name in (*exact, *reserved, "row_id")}
    names = []
    for name in headers:
        if name not in exact:
            while name.lower() in used:
                name += "_"
        used.add(name.lower())
        names.append(name)
    return names


def _union_headers(file_headers: DataFrame) -> list[str]:
    """Return the distinct column names across all file headers, in order of first appearance."""
    exploded = file_headers.select(
        "file_name", F.posexplode("names").alias("place", "name")
    ).dropna()
    first_seen = exploded.groupBy("name").agg(F.min(F.struct("file_name", "place")))
    return [name for name, _ in sorted(first_seen.collect(), key=lambda row: row[1])]


def read_export(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = (),
    exact_names: Sequence[str] = (),
    reserved_names: Sequence[str] = (),
    prepare: PrepareFn | None = None,
) -> Export:
    """Read CSV files in parallel splits, using each file's own header, with all columns as strings.

    A line is rejected if its quoting is invalid or its field count differs from the header's;
    subsequent lines are unaffected. Columns missing from a file are null in that file's rows.
    ``null_tokens`` are strings to read as null, such as ``NA``. The source ``row_id`` column is
    used if every file has one.

    Underscores are appended to a header that is in ``reserved_names``, or differs only in case from
    one of ``exact_names`` or an earlier header. If a file has duplicate headers, the first is used.
    """
    lines = read_lines(spark, path)
    # Find the headers and the possible boundaries of multiline records in a single pass.
    is_boundary = (F.col("line_no") == 1) | has_odd_quotes(F.col("line_text"))
    boundary_lines = (
        lines if is_lines_table(path) else materialize(lines.filter(is_boundary))
    )
    file_headers = materialize(
        read_headers(boundary_lines).withColumn("width", F.array_size("names"))
    )
    has_source_ids = file_headers.filter(
        F.array_position("names", "row_id") == 0
    ).isEmpty()
    headers = [
        name
        for name in _union_headers(file_headers)
        if name != "row_id" or not has_source_ids
    ]

    def get_field(index: int) -> Column:
        text = unquote(F.get("fields", F.get("places", index)))
        return F.when(~text.isin(*null_tokens), text) if null_tokens else text

    field_indexes = [
        F.array_position("names", name).cast("int") - 1 for name in ("row_id", *headers)
    ]
    names = _disambiguate_column_names(headers, exact_names, reserved_names) or [
        "unnamed"
    ]
    row = F.struct(
        *(get_field(index).alias(name) for index, name in enumerate(names, start=1))
    )
    layouts = file_headers.withColumn("places", F.array(*field_indexes))
    merged_lines = merge_multiline_records(
        lines, file_headers, among=boundary_lines
    ).join(layouts, "file_name")
    records = (
        with_fields(merged_lines.filter("line_no > header_line"))
        .filter(F.col("line") != "")
        .select(
            "file_name",
            "line_no",
            get_field(0).alias("own_id"),
            F.when(F.array_size("fields") == F.col("width"), row).alias("row"),
        )
    )
    return build_export_with_row_ids(records, has_source_ids, prepare)


def write_export(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV to a new directory and return a DataFrame that reads it back.

    Each file holds one task's rows and is correctly quoted, so Spark's CSV reader is sufficient.
    """
    df.write.options(**EXPORT_OPTIONS).csv(str(path))
    reader = df.sparkSession.read.options(**EXPORT_OPTIONS)
    return reader.csv(str(path), df.schema, multiLine=True, enforceSchema=False)
