"""Batches of texts represented as numpy arrays of bytes, word boundaries and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsync.llm.arrays import (
    GOLDEN,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from reelsync.llm.tables import Batches, map_batches

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordBatch(NamedTuple):
    """The words in a batch: their hashes, their byte ranges and the offset of each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """The concatenated UTF-8 bytes of an Arrow string or binary column. Nulls are treated as empty texts."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spaced_words(self) -> WordBatch:
        """Split the texts on ASCII whitespace, lowercasing A-Z."""
        return self._words(
            _ascii_lower(self.data), (self.data != 32) & (self.data - np.uint8(9) > 4)
        )

    def plain_words(self) -> WordBatch:
        """Split the texts into lowercased runs of Unicode letters and digits."""
        data = _ascii_lower(self.data)
        is_word_byte = (data - np.uint8(97) < 26) | (data - np.uint8(48) < 10)
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = (
            2
            + (data[lead_positions] >= 0xE0)
            + (data[lead_positions] >= 0xF0).astype(np.int64)
        )
        characters = pa.array(
            sliding_uint64(data)[lead_positions] & _LOW_BYTE_MASKS[widths]
        ).dictionary_encode()
        folded = np.array(
            [_fold_case(packed) for packed in characters.dictionary.to_pylist()], "<u4"
        )
        positions = concat_ranges(lead_positions, widths)
        data[positions] = folded.view(np.uint8)[
            concat_ranges(4 * characters.indices.to_numpy().astype(np.int64), widths)
        ]
        is_word_byte[positions] = data[positions] > 0
        return self._words(data, is_word_byte)

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the batch to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[text_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )

    def _words(self, data: np.ndarray, is_word_byte: np.ndarray) -> WordBatch:
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordBatch(
            hash_ranges(data, starts, ends),
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
        )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each non-empty range."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    ) * GOLDEN
    long_ranges = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ranges] - 1) // 8
    block_indices = concat_ranges(1, tail_counts)
    range_indices = np.repeat(long_ranges, tail_counts)
    tail_blocks = (
        blocks[starts[range_indices] + 8 * block_indices]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - 8 * block_indices, 8)]
    )
    hashes[long_ranges] += segment_sums(
        mix64(mix64(tail_blocks) + block_indices.view(np.uint64) * GOLDEN),
        lengths_to_offsets(tail_counts),
    )
    return mix64(hashes)


def hash_shingles(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text offsets of ``width``-word shingles. Shorter non-empty texts yield one shingle."""
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(lengths))
    padded_hashes = np.zeros(
        len(words.hashes) + (width - 1) * (len(lengths) + 1), np.uint64
    )
    padded_hashes[concat_ranges(starts, lengths)] = words.hashes
    rolling_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return mix64(rolling_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(
        counts
    )


def annotate_documents(
    docs: DataFrame,
    func: Callable[[pa.Array], dict],
    annotation_ddl: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row per input row: ``keep_cols``, then the columns that ``func`` computes from a batch of ``text``.

    ``annotation_ddl`` declares the new columns, which replace kept columns of the same name. No shuffle is needed.
    """
    annotation_schema = StructType.fromDDL(annotation_ddl)
    passthrough_cols = [
        name for name in keep_cols if name not in annotation_schema.names
    ]
    input_df = docs.select(
        *(name for name in passthrough_cols if name != "text"),
        valid_utf8_text().alias("text"),
    )

    def annotate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_cols},
                    **func(batch["text"]),
                }
            )

    return map_batches(
        input_df,
        annotate_batches,
        StructType(
            [*(input_df.schema[name] for name in passthrough_cols), *annotation_schema]
        ),
    )


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def _ascii_lower(data: np.ndarray) -> np.ndarray:
    return data | ((data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32))


def _fold_case(packed: int) -> int:
    """Lowercase a packed UTF-8 character if that preserves its byte length. Return 0 if it is not alphanumeric."""
    original = packed.to_bytes(4, "little").rstrip(b"\0")
    character = original.decode(errors="replace")
    lower = character.lower().encode()
    return (
        int.from_bytes(lower if len(lower) == len(original) else original, "little")
        if character.isalnum()
        else 0
    )
