"""Staging tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsync import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# For ID-heavy tables. Spark's default codec only compresses repeated sequences, so it does not shrink random strings.
COMPRESSION = "zstd"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path that is accessible to all executors."""
    return f"{_get_shared_folder(spark)}/reelsync-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new shared folder path if none is given."""
    return output_dir or new_folder(spark, "output")


def stage(
    rows: DataFrame, rows_per_file: int = 0, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` to a staging table on shared storage and read it back.

    The result survives executor loss and is stable for all downstream steps. It also gives Spark accurate
    size statistics, so the table is broadcast only when it is small, and lets Spark split skewed keys in
    joins against it, which is not possible against the direct output of an aggregation.

    The table is deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is none.
    """
    with _staging_path(rows.sparkSession) as path:
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            path, compression=compression
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_all(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: StructType
) -> DataFrame:
    """Stage any number of DataFrames sequentially and return them as a single table."""
    with _staging_path(spark) as path:
        part_paths = []
        for i, df in enumerate(dfs):
            part_paths.append(f"{path}/{i}")
            df.write.parquet(part_paths[-1])
    return spark.read.schema(schema).parquet(*part_paths)


def stage_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and return the result along with aggregate metrics observed in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return staged_df, observation.get


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` and return the result along with its row count."""
    staged_df, metrics = stage_with_metrics(rows, rows_written=F.count(F.lit(1)))
    return staged_df, metrics["rows_written"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Stage into a new folder and delete it on exit, so long-running jobs do not accumulate staging data."""
    folder = new_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def _staging_path(spark: SparkSession) -> Iterator[str]:
    scope_dir = _scope_folder.get()
    path = (
        f"{scope_dir}/{uuid.uuid4().hex}" if scope_dir else new_folder(spark, "stage")
    )
    yield path
    if not scope_dir:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelsync-"))
    return sc.getCheckpointDir()
