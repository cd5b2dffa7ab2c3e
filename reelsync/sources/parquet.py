"""Parquet readers for the catalog tables and logs, each stored as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsync.model import TABLE_SCHEMAS, SchemaError
from reelsync.operators.catalog import Catalog
from reelsync.operators.frames import repartition_if_small
from reelsync.session import run_concurrently, configure


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if it is small, so expensive per-row work uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Return a catalog backed by the Parquet tables in ``data_dir``."""
    return Catalog(partial(read_table, spark, data_dir))


def check_schemas(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` on a type mismatch or a missing column, which Spark would otherwise read as nulls."""

    def check_schema(name: str) -> None:
        actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        for column in TABLE_SCHEMAS[name]:
            expected = column.dataType.simpleString()
            actual = actual_types.get(column.name, "missing")
            if actual != expected:
                raise SchemaError(
                    f"{name}.{column.name} should be {expected} but is {actual}"
                )

    run_concurrently(spark, check_schema, names)
