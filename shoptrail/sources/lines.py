"""Read delivered text files into a table of numbered lines for the CSV and JSON parsers."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.skew import NumberedRows, number_across_partitions
from shoptrail.session import configure
from shoptrail.sources.schemas import FILE_LINES


def is_lines_table(path: str) -> bool:
    """Return whether the path is a Parquet table of pre-numbered lines rather than text files."""
    return str(path).rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at a path or glob as ``file_name``, ``line_no`` and ``line_text``.

    File names are relative to the files' common parent directory. A path ending in ``.parquet``
    is read as an archive that already has this schema.
    """
    configure(spark)
    path = str(path)
    try:
        if is_lines_table(path):
            return spark.read.schema(FILE_LINES).parquet(path)
        text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    except AnalysisException as error:
        raise FileNotFoundError(
            f"Cannot read delivered files at {path}: {error}"
        ) from error

    parent_dirs = [
        posixpath.dirname(urlparse(file).path) for file in text_df.inputFiles()
    ]
    root = posixpath.commonpath(parent_dirs or ["/"]).rstrip("/") + "/"
    relative_path = F.substr("file_name", F.instr("file_name", root) + len(root))
    file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    return assign_line_numbers(with_source_metadata(text_df)).rows.withColumn(
        "file_name", file_name
    )


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's ``file_name`` and ``split`` offset to a batch or streaming text source."""
    metadata = text_df.metadataColumn("_metadata")
    return text_df.withColumns(
        {"file_name": metadata["file_path"], "split": metadata["file_block_start"]}
    )


def assign_line_numbers(
    text_df: DataFrame, per_file: Sequence[str] = (), per_line: Sequence[str] = ()
) -> NumberedRows:
    """Assign line numbers within each file, processing its splits in parallel.

    ``text_df`` must come from ``with_source_metadata`` and still be in read order. The ``per_line``
    columns are returned with the lines. The ``per_file`` columns must be constant within a file
    and are returned with the splits.
    """
    row_index = F.monotonically_increasing_id().alias("at")
    file_keys = ["file_name", *per_file]
    indexed_df = text_df.select(
        *file_keys, "split", F.col("value").alias("line_text"), *per_line, row_index
    )
    lines, splits = number_across_partitions(
        indexed_df, ["split"], "at", "line_no", file_keys
    )
    return NumberedRows(lines.select(*FILE_LINES.names, *per_line), splits)
