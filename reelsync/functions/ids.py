"""Compact, lossless binary encoding of string ids to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_AS_TEXT, _AS_UUID = b"\x00", b"\x01"


def encode_id(id_col: str) -> Column:
    """Encode an id as a tag byte followed by the 16 bytes of a lowercase UUID or the raw bytes of any other id.

    The encoding preserves equality but not sort order.
    """
    encoded_uuid = F.concat(F.lit(_AS_UUID), F.unhex(F.replace(id_col, F.lit("-"))))
    return F.when(F.col(id_col).rlike(_UUID_PATTERN), encoded_uuid).otherwise(
        F.concat(F.lit(_AS_TEXT), F.col(id_col).cast("binary"))
    )


def decode_id(encoded_col: str) -> Column:
    """Decode an id produced by ``encode_id``. Return null for null input."""
    payload = F.substr(encoded_col, F.lit(2))
    uuid = F.regexp_replace(
        F.lower(F.hex(payload)), r"\A(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    return F.when(F.substring(encoded_col, 1, 1) == F.lit(_AS_UUID), uuid).otherwise(
        payload.cast("string")
    )
