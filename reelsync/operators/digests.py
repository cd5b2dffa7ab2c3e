"""Compact hashed join keys that reduce shuffle size when joining links to rows that already hold the full string id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.ids import encode_id, decode_id
from reelsync.operators.skew import (
    ROWS_PER_SALT_BUCKET,
    HotKeyFinder,
    busiest_keys,
    is_small,
    join_salted,
)

# With a billion ids, the probability of any hash collision is below one in a hundred billion.
DIGEST_BYTES = 12


def digest(text: Column | str) -> Column:
    """Return the text's SHA-256 hash truncated to ``DIGEST_BYTES``, or null for null input."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * DIGEST_BYTES))


def hash_id_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Replace the ids in the given columns with their digests."""
    return df.withColumns({name: digest(name) for name in columns})


def join_on_digest(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    hot: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Run an inner ``join_salted`` where ``key`` is a digest in ``fact_df`` and ``hot``, and the id in the result."""
    hashed_dim_df = hash_id_columns(dim_df.withColumn("_id", encode_id(key)), key)
    return (
        join_salted(fact_df, hashed_dim_df, key, hot=hot, distinct=distinct)
        .withColumn(key, decode_id("_id"))
        .drop("_id")
    )


def join_on_id(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    distinct: bool = False,
    find_hot: HotKeyFinder = busiest_keys,
) -> DataFrame:
    """Run an inner ``join_salted`` on a string id, shuffling the full id only on the ``dim_df`` side."""
    if is_small(dim_df) or is_small(fact_df):
        return join_salted(fact_df, dim_df, key, distinct=distinct)
    return join_on_digest(
        hash_id_columns(fact_df, key),
        dim_df,
        key,
        find_hot(fact_df, key, ROWS_PER_SALT_BUCKET, digest),
        distinct,
    )
