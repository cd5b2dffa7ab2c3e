"""Run micro-batch jobs on live streams or on streams replayed from a stored log."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelsync.model import TABLE_SCHEMAS
from reelsync.scratch import COMPRESSION, scratch_scope
from reelsync.session import configure
from reelsync.sources.parquet import read_table, table_path

REPLAY_BATCHES = 3

# Takes a micro-batch and its label, an idempotency key that is unique per batch and stable across replays.
BatchHandler = Callable[[DataFrame, str], None]


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    log_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, using the declared schema of the named log."""
    reader = configure(spark).readStream.schema(TABLE_SCHEMAS[log_name])
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(path)


def replay_log(
    spark: SparkSession,
    data_dir: str,
    log_name: str,
    work_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream a stored log in about ``num_batches`` micro-batches. A resumed run also picks up newly added data.

    The file source cannot split a file across batches, so new log rows are first copied as is into size-limited files.
    The copy is itself a streaming query: its checkpoint tracks processed files, so each row appears exactly once.
    """
    replay_dir = f"{work_dir}/replay/{log_name}"
    rows_per_file = ceil(read_table(spark, data_dir, log_name).count() / num_batches)
    # Unlike a plain path, a glob pattern can refer to either a single file or a directory.
    source_df = read_parquet_stream(
        spark, table_path(data_dir, f"{{{log_name}}}"), log_name
    )
    writer = source_df.writeStream.format("parquet").options(
        maxRecordsPerFile=rows_per_file, compression=COMPRESSION
    )
    writer.trigger(availableNow=True).start(
        replay_dir, checkpointLocation=f"{replay_dir}-checkpoint"
    ).awaitTermination()
    file_count = len(
        spark.read.schema(source_df.schema).parquet(replay_dir).inputFiles()
    )
    return read_parquet_stream(
        spark, replay_dir, log_name, ceil(file_count / num_batches)
    )


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    work_dir: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, using the available-now trigger if no interval is set.

    Spark commits a batch to the checkpoint under ``work_dir`` only after the handler returns.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"availableNow": True}
        if interval_seconds is None
        else {"processingTime": f"{interval_seconds} seconds"}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{work_dir}/checkpoint")
    )


def run_available_now(
    stream_df: DataFrame, handler: BatchHandler, work_dir: str
) -> None:
    """Run ``handler`` on all data that has arrived since the last run."""
    start(stream_df, handler, work_dir).awaitTermination()
