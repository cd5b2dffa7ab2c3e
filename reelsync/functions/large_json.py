"""A strict fallback JSON parser for the rare inputs that exceed the limits of Spark's built-in parser.

Spark rejects strings over 20 million characters, field names over 50,000, numbers over 1,000 digits and nesting
1,000 levels deep. This parser produces the same VARIANT type (see the Parquet Variant binary encoding), with two
differences that do not affect schema validation: numbers are doubles, and containers at ``MAX_PARSE_DEPTH`` are
validated but left empty.
"""

from __future__ import annotations

import json
import re
import struct
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType

from reelsync.session import register_pickle_by_value

MAX_PARSE_DEPTH = 64
# The maximum VARIANT size that Spark supports.
MAX_VARIANT_BYTES = 128 << 20

_STRING_OR_BRACKET = r'(?s)"(?:[^"\\]++|\\.)*+"?|[][{}]'

# Header bytes for each value type and for the metadata dictionary, with all sizes encoded in four bytes.
_ENCODED_LITERALS = {None: b"\x00", True: b"\x04", False: b"\x08"}
_DOUBLE = b"\x1c"
_STRING = b"\x40"
_ARRAY = b"\x1f"
_OBJECT = b"\x7e"
_NAMES = b"\xc1"


def parse_large_json(text: Column) -> Column:
    """Parse the text as a VARIANT. Return null unless it is exactly one standard JSON value."""
    register_pickle_by_value()
    return F.arrow_udf(_parse_variant_batch, VariantType())(text)


def _parse_variant_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and _parse_variant(text) for text in texts.to_pylist()],
        to_arrow_type(VariantType()),
    )


def _parse_variant(text: str) -> dict[str, bytes] | None:
    name_to_id: dict[bytes, int] = {}
    try:
        value = _encode_variant_value(_parse_nested_json(text), name_to_id)
    except ValueError:
        return None
    metadata = (
        _NAMES + _pack_uint32(len(name_to_id)) + _pack_with_offsets(list(name_to_id))
    )
    return (
        {"value": value, "metadata": metadata}
        if max(len(value), len(metadata)) <= MAX_VARIANT_BYTES
        else None
    )


def _parse_nested_json(text: str) -> Any:
    """Parse JSON in layers of ``MAX_PARSE_DEPTH`` levels so that deep nesting cannot overflow the stack."""

    def parse_strict(parts: list[str]) -> Any:
        # NaN and Infinity are not standard JSON; parse_constant=int rejects both.
        return json.loads("".join(parts), parse_int=float, parse_constant=int)

    layers, depth, offset = [[]], 0, 0
    for token in re.finditer(_STRING_OR_BRACKET, text):
        if (char := text[token.start()]) in "[{":
            depth += 1
            if depth % MAX_PARSE_DEPTH == 0:
                layers[-1] += [
                    text[offset : token.start()],
                    "[]" if char == "[" else "{}",
                ]
                layers.append([])
                offset = token.start()
        elif char in "]}" and depth:
            if depth % MAX_PARSE_DEPTH == 0:
                parse_strict([*layers.pop(), text[offset : token.end()]])
                offset = token.end()
            depth -= 1
    if depth:
        raise ValueError("unclosed container")
    return parse_strict([*layers[0], text[offset:]])


def _encode_variant_value(value: Any, name_to_id: dict[bytes, int]) -> bytes:
    match value:
        case float():
            return _DOUBLE + struct.pack("<d", value)
        case str():
            return (
                _STRING
                + _pack_uint32(len(data := value.encode(errors="replace")))
                + data
            )
        case list():
            return (
                _ARRAY
                + _pack_uint32(len(value))
                + _pack_with_offsets(
                    [_encode_variant_value(element, name_to_id) for element in value]
                )
            )
        case dict():
            # Spark's field lookup expects object keys sorted by UTF-16 code unit.
            keys = sorted(value, key=lambda key: key.encode("utf-16-be", "replace"))
            field_ids = [
                name_to_id.setdefault(key.encode(errors="replace"), len(name_to_id))
                for key in keys
            ]
            return (
                _OBJECT
                + _pack_uint32(len(keys), *field_ids)
                + _pack_with_offsets(
                    [_encode_variant_value(value[key], name_to_id) for key in keys]
                )
            )
    return _ENCODED_LITERALS[value]


def _pack_with_offsets(parts: list[bytes]) -> bytes:
    return _pack_uint32(*accumulate(map(len, parts), initial=0)) + b"".join(parts)


def _pack_uint32(*values: int) -> bytes:
    return struct.pack(f"<{len(values)}I", *values)
