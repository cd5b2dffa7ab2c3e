"""Corpus table readers and helpers shared by all operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsync.operators.frames import repartition_if_small
from reelsync.scratch import stage
from reelsync.session import configure, register_pickle_by_value
from reelsync.sources.parquet import table_path

Batches = Iterator[pa.RecordBatch]

CORPUS_SETTINGS = {
    # Texts are long, so limit Arrow batches by size in bytes rather than by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

VALUES_PER_ROW = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return configure(spark, CORPUS_SETTINGS).read.parquet(table_path(data_dir, name))


def load_balanced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if the table is too small to use all cores."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already sets this option.

    This suits queries that stage any result they reuse. It must not stay enabled: reading a result after its query has
    finished, e.g. with ``toLocalIterator``, would race with the cleanup.
    """
    was_unset = spark.conf.get(SHUFFLE_CLEANUP, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP)


def release_staged_resources(spark: SparkSession) -> None:
    """Run garbage collection to release the plans and broadcasts of staged queries and let the heap shrink.

    Spark only removes a broadcast, including its executor copies, once the driver JVM has garbage collected it, and
    only forces a GC every 30 minutes. Dozens of consecutive queries would exhaust the heap in the meantime.
    """
    gc.collect()
    spark._jvm.System.gc()


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``num_folds`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_col`` for each key.

    The duplicate check reads only the key column, so full rows are not shuffled if the keys are already unique.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if not non_null_df.groupBy(key).count().filter("count > 1").count():
        return non_null_df
    max_row = F.max_by(F.struct("*"), F.struct(order_col))
    return (
        non_null_df.groupBy(F.col(key).alias("key"))
        .agg(max_row.alias("row"))
        .select("row.*")
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` rows with the smallest hashes, independent of partitioning. Intended for narrow rows."""
    hash_fraction = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 40)) / (1 << 40)
    candidates_df = df.filter(hash_fraction < (2 * limit + 100) / max(df.count(), 1))
    return stage(candidates_df.orderBy(hash_fraction, *df.columns).limit(limit))


def collect_top_by_weight(df: DataFrame, weight_col: str, limit: int) -> pa.Table:
    """Collect the top ``limit`` rows by positive ``weight_col``, descending, breaking ties by the other columns.

    A weight histogram first sets a lower bound, so the final merge processes few more rows than it returns.
    """
    bucket = F.floor(F.log2(weight_col) * 4)
    cumulative_count, min_bucket = 0, None
    for min_bucket, row_count in sorted(
        df.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_count += row_count
        if cumulative_count >= limit:
            break
    return (
        df.filter(bucket >= F.lit(min_bucket))
        .orderBy(F.desc(weight_col), *df.columns)
        .limit(limit)
        .toArrow()
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``mapInArrow`` with size-limited batches, without requiring this package on the executors.

    Spark broadcasts any model that ``func`` captures, so every such model must be bounded in size. Python workers
    are reused across tasks, so each task releases its unused memory to the operating system.
    """

    def map_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    configure(df.sparkSession, CORPUS_SETTINGS)
    register_pickle_by_value()
    return df.mapInArrow(map_and_release_memory, schema)


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[Batches, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum one fixed-shape array per partition, which ``accumulate`` fills from the partition's batches.

    The arrays are split into chunks and summed in a shuffle, so the driver receives one array regardless of task count.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        accumulate(batches, partial_sum := np.zeros(shape))
        for start in range(0, partial_sum.size, VALUES_PER_ROW):
            if (values := partial_sum.ravel()[start : start + VALUES_PER_ROW]).any():
                yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    def merge_partial_sums(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(*batch.to_pydict().values(), strict=True):
                sums[start] = sums.get(start, 0) + np.frombuffer(values)
        for start, values in sums.items():
            yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    schema = "start long, values binary"
    total = np.zeros(shape)
    merged_df = map_batches(
        map_batches(df, compute_partial_sums, schema).repartition("start"),
        merge_partial_sums,
        schema,
    )
    for start, values in merged_df.collect():
        total.ravel()[start : start + VALUES_PER_ROW] = np.frombuffer(values)
    return total
