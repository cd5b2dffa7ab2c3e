"""Per-key row selection. Each operator reduces a key's rows before the shuffle, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsync.operators.sieves import bloom_anti_join
from reelsync.operators.skew import is_small
from reelsync.scratch import stage


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version: str | Column, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``version`` per key, with ``aggregates`` over all rows of that key appended."""
    values = F.struct(*(name for name in df.columns if name not in key))
    agg_columns = [value.alias(name) for name, value in aggregates.items()]
    latest = df.groupBy(*key).agg(F.max_by(values, version).alias("_row"), *agg_columns)
    return latest.select(
        *(name if name in key else f"_row.{name}" for name in df.columns), *aggregates
    )


def upsert(current: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``current``, replacing matched rows in full. Expects one update per key."""
    return bloom_anti_join(current, updates.select(*key)).unionByName(updates)


def filter_newer_rows(
    df: DataFrame, stored: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Keep rows whose key is new or whose stored ``version`` is lower or null. Expects one row per key."""
    # An outer join cannot broadcast its preserved side. A semi join can broadcast the incoming keys,
    # so a small batch does not shuffle a large table.
    matched = stored.join(df.select(*key), list(key), "left_semi")
    joined = df.join(
        matched.select(*key, F.col(version).alias("_stored")), list(key), "left"
    )
    return joined.filter(
        F.col("_stored").isNull() | (F.col(version) > F.col("_stored"))
    ).select(*df.columns)


def filter_by_changed_keys(
    df: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows whose key occurs in ``changes``.

    Keys not known to be small are staged to give Spark their size, so a small key set avoids a shuffle.
    """
    keys = changes.select(*key)
    return df.join(
        keys if is_small(keys) else stage(keys.distinct()), list(key), "left_semi"
    )


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based ``rank`` column.

    Spark applies the limit in every map task as well, so no task receives all rows of a key.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= n)
