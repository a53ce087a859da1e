"""Shared file source, checkpointing and ``foreachBatch`` sink for the streaming jobs.

Each job has a ``start_...`` function that takes a stream and a target folder and returns the
running query. The checkpoint is stored inside the target so that the two stay in sync. By default,
a query processes the available data and stops; pass an ``interval`` such as ``"5 minutes"`` to
keep it running. No job sets a watermark by default, so late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.session import configure, scratch_scope
from shoptrail.sources.stored_table import VersionedTable


def arriving_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    **options,
) -> DataFrame:
    """Stream rows from files as they arrive in a folder or its subfolders."""
    reader = (
        configure(spark)
        .readStream.format(file_format)
        .schema(schema)
        .options(**options)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(str(folder), recursiveFileLookup=True)


def start_foreach_batch(
    stream_df: DataFrame,
    target: str,
    batch_handler: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
    rewrites: Sequence[VersionedTable] = (),
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch's DataFrame and name.

    After a failure, Spark replays a batch under the same name, and the tables skip batch names
    they have already committed. Together, this gives exactly-once semantics.

    Intermediate data is cleaned up at the end of each batch. Superseded folders of the tables in
    ``rewrites`` remain available to readers until the next batch starts.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in rewrites:
            table.reclaim()
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, f"batch-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )
