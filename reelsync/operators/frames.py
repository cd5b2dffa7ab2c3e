"""DataFrame helpers for unions, literal DataFrames and semi joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames as in ``union_all``, prepending a ``tag_column`` with each source's name."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def literal_frame(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    """Create a DataFrame with the single column ``name`` from a short list of job arguments, deduplicated."""
    distinct_values = F.lit(list(dict.fromkeys(values))).cast("array<string>")
    return spark.range(0, 1, 1, 1).select(F.explode(distinct_values).alias(name))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``, so that ids of any type become strings.

    Only mismatched columns are cast, because a cast prevents predicate pushdown on that column.
    """
    mismatched = (
        name
        for name, dtype in df.dtypes
        if dtype != schema[name].dataType.simpleString()
    )
    return df.withColumns(
        {name: F.col(name).cast(schema[name].dataType) for name in mismatched}
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan so that expensive per-row work uses all cores.

    A scan with more input splits than there are cores is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0])
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )


def semi_join(
    df: DataFrame, column: str, keys: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the rows whose ``column`` matches ``key`` in ``keys``. Duplicate keys do not multiply rows."""
    return df.join(
        keys.select(F.col(key).alias("_key")),
        F.col(column) == F.col("_key"),
        "left_semi",
    )
