"""Weighted MinHash signatures.

See Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability distributions" (2018).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsync.session import register_pickle_by_value

SIGNATURE_LENGTH = 32

# A digest stores the low four bits of each signature slot, packing sixteen slots per long.
_SLOTS_PER_LONG = 16
_SLOT_LOW_BIT_MASK = 0x1111111111111111


def signature(weights: Column | str) -> Column:
    """Compute the weighted MinHash signature of a non-empty array of ``(term, weight)`` with numeric terms.

    Each slot holds the hash of one term, sampled with probability proportional to its squared weight.
    All arrays use the same seeds, so sampling is consistent across rows.
    """
    register_pickle_by_value()
    return F.arrow_udf(_compute_signature_batch, "array<int>")(weights)


def digest(signature: Column | str) -> Column:
    """Compress a signature into a 16-byte digest for ``estimate_signature_matches``."""

    def pack_slots(start: int) -> Column:
        slots = F.transform(
            F.slice(signature, start + 1, _SLOTS_PER_LONG),
            lambda slot: slot.bitwiseAND(0xF),
        )
        return F.aggregate(
            slots, F.lit(0).cast("long"), lambda acc, slot: F.shiftleft(acc, 4) + slot
        )

    return F.array(*map(pack_slots, range(0, SIGNATURE_LENGTH, _SLOTS_PER_LONG)))


def estimate_signature_matches(left: Column, right: Column) -> Column:
    """Count the matching slots of two digests. Differing signature slots collide with probability 1/16."""
    match_count = F.lit(SIGNATURE_LENGTH)
    for index in range(SIGNATURE_LENGTH // _SLOTS_PER_LONG):
        diff_bits = left[index].bitwiseXOR(right[index])
        for shift in (1, 2):
            diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, shift))
        match_count -= F.bit_count(diff_bits.bitwiseAND(_SLOT_LOW_BIT_MASK))
    return match_count


def _compute_signature_batch(vectors: pa.Array) -> pa.Array:
    terms, weights = (column.to_numpy() for column in vectors.flatten().flatten())
    row_indices = vectors.value_parent_indices().to_numpy()
    row_starts = np.searchsorted(row_indices, np.arange(len(vectors)))
    signatures = np.empty((len(vectors), SIGNATURE_LENGTH), np.uint64)
    for slot, seed in enumerate(
        mixed(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64))
    ):
        hashes = mixed(terms.view(np.uint64) ^ seed)
        sampling_keys = -np.log((hashes + 0.5) / 2.0**64) / weights**2
        is_min = (
            sampling_keys == np.minimum.reduceat(sampling_keys, row_starts)[row_indices]
        )
        signatures[:, slot] = np.maximum.reduceat(hashes * is_min, row_starts)
    return pa.ListArray.from_arrays(
        np.arange(0, signatures.size + 1, SIGNATURE_LENGTH),
        signatures.astype(np.int32).ravel(),
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash each value with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
