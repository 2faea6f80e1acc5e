"""Helpers for creating file streams and processing all available micro-batches."""

import logging
from collections.abc import Callable
from contextvars import copy_context
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hearthlake.operators.days import distinct_days
from hearthlake.sources.files import Folder, writer_lock
from hearthlake.sources.inputs import INPUT_SCHEMAS, input_path
from hearthlake.sources.pages import load_landed_pages

_log = logging.getLogger(__name__)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files over a week older than the newest, even if they have just arrived.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_folder_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a landing folder as a stream."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(str(location))
    )


def read_pages_stream(
    spark: SparkSession,
    location: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read landed responses as a stream, in either format supported by `read_pages`."""
    return load_landed_pages(
        _create_stream_reader(spark, files_per_batch), str(location), file_format
    )


def read_input_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table's files as a stream."""
    # Streaming sources accept a single file only through a glob pattern, hence the braces.
    return read_folder_stream(
        spark, input_path(data_dir, f"{{{table_name}}}"), INPUT_SCHEMAS[table_name]
    )


def process_available_batches(
    stream_df: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, list[date]], None],
) -> None:
    """Call `process_batch` with each new micro-batch and its capture dates until none remain.

    The checkpoint is stored under `location`, and a concurrent job there waits for the writer lock.
    Spark cannot prune a batch's columns, so select those that `process_batch` needs beforehand.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if days := distinct_days(batch_df):
            _log.info(
                "%s: batch %d brings %s to %s", location, batch_id, days[0], days[-1]
            )
            process_batch(batch_df, days)

    with writer_lock(Folder(stream_df.sparkSession, location)):
        # Batches run on another thread, so propagate the context for their commits to check this lock.
        lock_context = copy_context()
        writer = stream_df.writeStream.foreachBatch(
            lambda *args: lock_context.run(handle_batch, *args)
        )
        writer = writer.trigger(availableNow=True)
        writer.start(checkpointLocation=f"{location}/_progress").awaitTermination()
