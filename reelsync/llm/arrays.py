"""NumPy helpers for ragged arrays: variable-length sequences stored as a flat array plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_1
    values ^= values >> np.uint64(27)
    values *= MIX_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def cut(offsets: np.ndarray, chunk_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each sequence into chunks (the last may be shorter) and return their offsets and parent indices."""
    chunk_counts = -(-np.diff(offsets) // chunk_size)
    parent_indices = offsets_to_parent_indices(lengths_to_offsets(chunk_counts))
    return (
        np.append(
            offsets[parent_indices] + chunk_size * concat_ranges(0, chunk_counts),
            offsets[-1],
        ),
        parent_indices,
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def to_list_array(
    parent_indices: np.ndarray,
    num_lists: int,
    values: np.ndarray | dict[str, np.ndarray | pa.Array],
) -> pa.ListArray:
    """Group values into Arrow lists by ``parent_indices``, which must be ascending. A dict of arrays yields structs."""
    items = (
        pa.StructArray.from_arrays(list(values.values()), list(values))
        if isinstance(values, dict)
        else values
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        items,
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of each sequence as one Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class TimeMajorLayout:
    """Time-major layout of sequences, sorted longest first, for vectorizing a recurrence across them.

    ``steps[t]`` is the slice containing element ``t`` of every sequence still active at that step. Active sequences
    are always a prefix of those in the previous step. ``source`` maps each position to its index in the flat array.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        step_offsets = lengths_to_offsets(active_counts)
        self.source = offsets[longest_first][
            concat_ranges(0, active_counts)
        ] + offsets_to_parent_indices(step_offsets)
        self.steps = list(
            map(slice, step_offsets[:-1].tolist(), step_offsets[1:].tolist())
        )
