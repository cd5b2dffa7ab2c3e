"""Strict accessors for JSON stored as VARIANT. Type mismatches return null instead of being coerced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.fields import evaluate_once
from reelsync.functions.large_json import parse_large_json
from reelsync.session import configure

# Inputs of up to this many bytes cannot hit any size limit of Spark's parser.
LARGE_JSON_MIN_LENGTH = 1000


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into ``output_col``, which is null unless the input is exactly one standard JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an array
    with its own hash as a sentinel, and is accepted only if the sentinel is parsed as the second element.
    Long inputs that Spark rejects may just exceed its size limits, so they fall back to a strict parser without them.
    """
    configure(df.sparkSession)
    sentinel = F.xxhash64(input_col).cast("string")
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), input_col, F.lit(',"'), sentinel, F.lit('"]'))
    )
    starts_with_brace = F.col(input_col).rlike(r"\A[ \t\r\n]*+\{")
    is_single_object = starts_with_brace & (
        F.try_variant_get(output_col, "$[1]", "string") == sentinel
    )
    needs_fallback = (
        F.col(output_col).isNull()
        & (F.octet_length(input_col) > LARGE_JSON_MIN_LENGTH)
        & starts_with_brace
    )
    value = F.when(is_single_object, F.try_variant_get(output_col, "$[0]", "variant"))
    fallback = parse_large_json(F.when(needs_fallback, F.make_valid_utf8(input_col)))
    return df.withColumn(output_col, evaluate_once(parsed_array)).withColumn(
        output_col, evaluate_once(value.otherwise(fallback))
    )


def field(value: Column | str, path: str) -> Column:
    """Return the value at a dotted field path, or null if it is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def is_missing_or_null(value: Column) -> Column:
    """Check whether the value is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def is_container(value: Column) -> Column:
    """Check whether the value is an array or an object."""
    return as_array(value).isNotNull() | as_object(value).isNotNull()


def is_truthy(value: Column) -> Column:
    """Check whether the value is present and is not null, false, zero, or an empty string, array or object."""
    text = value.try_cast("string")
    return (
        F.when(is_missing_or_null(value), False)
        .when(is_string(value), text != "")
        .when(is_number(value), value.try_cast("double") != 0)
        .otherwise(~text.isin("false", "[]", "{}"))
    )


def as_string(value: Column) -> Column:
    return F.when(is_string(value), value.try_cast("string"))


def as_int(value: Column) -> Column:
    """Return the value as an int if it is an integral number that fits in 32 bits, otherwise null."""
    int_value = value.try_cast("int")
    return F.when(is_number(value) & (int_value == value.try_cast("double")), int_value)


def as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def as_object(value: Column) -> Column:
    """Return a JSON object as a map from field names to values."""
    return F.try_variant_get(value, "$", "map<string,variant>")
