"""Map-side filters that use broadcast bitmaps of bounded size to reduce the number of shuffled rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.ids import encode_id, decode_id
from reelsync.model import TEXT
from reelsync.operators.digests import digest
from reelsync.operators.skew import is_small

# Maximum bitmap size in bits. Bitmaps are stored as one 64-bit word per row.
MAX_FILTER_BITS = 2**25
ROW_LOCATION_COLUMNS = ("_file", "_row")


def with_bloom_flag(
    df: DataFrame, columns: Sequence[str], keys: DataFrame, name: str
) -> DataFrame:
    """Add boolean column ``name``, true where ``columns`` match a row of ``keys``. False positives are possible."""

    def bit_index(key_columns: Sequence[str]) -> Column:
        return F.xxhash64(
            *(F.col(column).cast("string") for column in key_columns)
        ).bitwiseAND(MAX_FILTER_BITS - 1)

    bitmap = keys.groupBy(_word(bit_index(keys.columns)).alias("_word")).agg(
        _bits(bit_index(keys.columns)).alias("_bits")
    )
    joined = df.join(
        F.broadcast(bitmap), _word(bit_index(columns)) == F.col("_word"), "left"
    )
    return joined.select(
        *df.columns, _is_bit_set("_bits", bit_index(columns)).alias(name)
    )


def apply_bloom_filter(
    df: DataFrame, columns: Sequence[str], keys: DataFrame
) -> DataFrame:
    """Keep rows whose ``columns`` match a row of ``keys``, without shuffling ``df``. False positives are possible."""
    if is_small(keys):
        return df.join(keys.toDF(*columns), list(columns), "left_semi").select(
            *df.columns
        )
    return (
        with_bloom_flag(df, columns, keys, "_suspect")
        .filter("_suspect")
        .drop("_suspect")
    )


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on the columns of ``keys``, shuffling only potential matches, with their ids compactly encoded."""
    if is_small(keys) or is_small(df):
        return df.join(keys, keys.columns, "left_anti").select(*df.columns)
    flagged = with_bloom_flag(df, keys.columns, keys, "_suspect")
    string_columns = [
        name
        for name in keys.columns
        if df.schema[name].dataType == keys.schema[name].dataType == TEXT
    ]
    encoded = {name: encode_id(name) for name in string_columns}
    unmatched = (
        flagged.filter("_suspect")
        .withColumns(encoded)
        .join(keys.withColumns(encoded), keys.columns, "left_anti")
    )
    unmatched = unmatched.withColumns(
        {name: decode_id(name) for name in string_columns}
    )
    return flagged.filter("NOT _suspect").unionByName(unmatched).drop("_suspect")


def with_row_locations(df: DataFrame) -> DataFrame:
    """Add the ``ROW_LOCATION_COLUMNS`` (file path digest and row index) to a Parquet scan."""
    return df.select(
        "*",
        digest("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def filter_by_row_locations(
    df: DataFrame, locations: DataFrame, flags: Sequence[str] = ()
) -> DataFrame:
    """Keep exactly the rows whose ``ROW_LOCATION_COLUMNS`` occur in ``locations``, adding each location's ``flags``.

    Expects at most ``MAX_FILTER_BITS`` input rows.
    """
    row_index = F.col("_row")
    flag_bits = (_bits(F.when(F.col(flag), row_index)).alias(flag) for flag in flags)
    bitmap = locations.groupBy("_file", _word(row_index).alias("_word")).agg(
        _bits(row_index).alias("_bits"), *flag_bits
    )
    joined = df.withColumn("_word", _word(row_index)).join(
        F.broadcast(bitmap), ["_file", "_word"]
    )
    data_columns = (name for name in df.columns if name not in ROW_LOCATION_COLUMNS)
    return joined.filter(_is_bit_set("_bits", row_index)).select(
        *data_columns, *(_is_bit_set(flag, row_index).alias(flag) for flag in flags)
    )


def _word(bit_index: Column) -> Column:
    return F.shiftright(bit_index, 6)


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def _bits(bit_index: Column) -> Column:
    return F.bit_or(_bit_mask(bit_index))


def _is_bit_set(bits_column: str, bit_index: Column) -> Column:
    return F.coalesce(
        F.col(bits_column).bitwiseAND(_bit_mask(bit_index)) != 0, F.lit(False)
    )
