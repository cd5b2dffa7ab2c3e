"""Filter large datasets of mostly unique hashes down to the rows whose hash is duplicated."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once in the array."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key``, a 64-bit hash, occurs more than once.

    The ``again`` column flags rows already known to be duplicates within their batch, and is dropped from the result.
    To avoid skew, those rows get a pseudo-random join key, so no task receives more than one row per key per batch.
    """
    duplicate_keys = (
        df.groupBy(F.col(key).alias("_shared"))
        .count()
        .filter("count > 1")
        .select("_shared")
    )
    join_key = F.when(F.col("again"), F.xxhash64(*df.columns)).otherwise(F.col(key))
    joined = df.join(duplicate_keys, join_key == F.col("_shared"), "left")
    return joined.filter(F.col("again") | F.col("_shared").isNotNull()).drop(
        "again", "_shared"
    )
