"""Operations on sparse vectors, represented as arrays of ``(term, weight)`` with distinct numeric terms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsync.functions.minhash import mixed
from reelsync.session import register_pickle_by_value


def dot_product(left: Column | str, right: Column | str) -> Column:
    register_pickle_by_value()
    return F.arrow_udf(_compute_dot_product_batch, "double")(left, right)


def sample_differing_entry(
    left: Column | str, right: Column | str, seed: Column | str
) -> Column:
    """Return the hash of one entry in the vectors' symmetric difference, sampled deterministically by ``seed``."""
    register_pickle_by_value()
    return F.arrow_udf(_sample_differing_entry_batch, "long")(left, right, seed)


def _flatten_entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = (column.to_numpy() for column in vectors.flatten().flatten())
    return vectors.value_parent_indices().to_numpy(), terms.view(np.uint64), weights


def _lookup_matching_weights(entries: tuple, other_entries: tuple) -> np.ndarray:
    """Look up the weight of each entry's term in the same row of ``other_entries``, defaulting to 0."""
    keys, other_keys = (
        pa.array(terms ^ mixed(row_indices.view(np.uint64)))
        for row_indices, terms, _ in (entries, other_entries)
    )
    return np.append(other_entries[2], 0)[
        pc.index_in(keys, other_keys).fill_null(-1).to_numpy()
    ]


def _compute_dot_product_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    row_indices, _, weights = left_entries = _flatten_entries(left)
    return pa.array(
        np.bincount(
            row_indices,
            weights * _lookup_matching_weights(left_entries, _flatten_entries(right)),
            len(left),
        ),
        pa.float64(),
    )


def _sample_differing_entry_batch(
    left: pa.Array, right: pa.Array, seeds: pa.Array
) -> pa.Array:
    sides = (_flatten_entries(left), _flatten_entries(right))
    sampled_hashes = np.zeros(len(left), np.uint64)
    for entries, other_entries in (sides, sides[::-1]):
        is_different = entries[2] != _lookup_matching_weights(entries, other_entries)
        row_indices, terms, weights = (column[is_different] for column in entries)
        entry_hashes = mixed(terms + weights.view(np.uint64))
        np.maximum.at(
            sampled_hashes,
            row_indices,
            mixed(entry_hashes ^ seeds.to_numpy().view(np.uint64)[row_indices]),
        )
    return pa.array(sampled_hashes.view(np.int64))
