"""Convert tokens to index terms by removing stop words and stemming.

Spark has no stemmer, so this step runs in Python on Arrow batches. Only the distinct tokens in each batch are
stemmed. This avoids a join against the vocabulary, whose join keys are heavily skewed, and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelsync.functions.stemmers import stem_english, stem_russian, strip_possessive
from reelsync.functions.tokens import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS, tokens
from reelsync.model import INT, TEXT, struct_type
from reelsync.session import register_pickle_by_value

POSTINGS_TYPE = ArrayType(
    struct_type(term=TEXT, frequency=INT, positions=ArrayType(INT))
)

TOKEN_CACHE_SIZE = 200_000


def postings(text: Column | str, verbatim: Column | bool = False) -> Column:
    """Return an unordered array of ``(term, frequency, positions)``, one per distinct term; empty for null text.

    Positions are zero-based and count all tokens, including stop words. Where ``verbatim`` is true, stemming and
    stop word removal are skipped.
    """
    register_pickle_by_value()
    return F.arrow_udf(_build_posting_batches, POSTINGS_TYPE)(
        tokens(text), F.lit(verbatim)
    )


def stem(token: Column | str) -> Column:
    """Stem a token without filtering out stop words."""
    register_pickle_by_value()
    return F.arrow_udf(_stem_batch, TEXT)(token)


def term_of(
    token: str, russian_stop_words: Collection[str] = RUSSIAN_STOP_WORDS
) -> str | None:
    """Return the index term for a token, or None for a stop word.

    Steps, in order: drop English stop words, stem English, strip possessives, drop Russian stop words, stem Russian.
    """
    if token in ENGLISH_STOP_WORDS:
        return None
    english_stem = strip_possessive(stem_english(token))
    return None if english_stem in russian_stop_words else stem_russian(english_stem)


def _stem_batch(words: pa.Array) -> pa.Array:
    stems = [
        word and stem_russian(strip_possessive(stem_english(word)))
        for word in words.to_pylist()
    ]
    return pa.array(stems, pa.string())


def _build_posting_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    cached_term_of = lru_cache(TOKEN_CACHE_SIZE)(term_of)
    for token_lists, verbatim in batches:
        encoded_tokens = token_lists.flatten().dictionary_encode()
        words = encoded_tokens.dictionary.to_pylist()
        terms = pa.array(
            [*map(cached_term_of, words), *words], pa.string()
        ).dictionary_encode()
        row_indices = token_lists.value_parent_indices().to_numpy()
        term_indices = (
            encoded_tokens.indices.to_numpy()
            + len(words) * verbatim.to_numpy(zero_copy_only=False)[row_indices]
        )
        yield _group_positions(len(token_lists), row_indices, terms.take(term_indices))


def _group_positions(
    row_count: int, row_indices: np.ndarray, terms: pa.DictionaryArray
) -> pa.ListArray:
    """Build each row's postings from per-token row indices (sorted ascending) and terms (null for stop words)."""
    positions = (
        np.arange(len(row_indices))
        - np.searchsorted(row_indices, np.arange(row_count))[row_indices]
    )
    term_ids = terms.indices.fill_null(-1).to_numpy()
    group_keys = row_indices * len(terms.dictionary) + term_ids
    valid_indices = np.flatnonzero(term_ids >= 0)
    valid_indices = valid_indices[np.argsort(group_keys[valid_indices], kind="stable")]

    group_starts = np.flatnonzero(np.diff(group_keys[valid_indices], prepend=-1))
    offsets = np.append(group_starts, len(valid_indices)).astype(np.int32)
    first_indices = valid_indices[group_starts]
    fields = {
        "term": terms.dictionary.take(term_ids[first_indices]),
        "frequency": pa.array(np.diff(offsets)),
        "positions": pa.ListArray.from_arrays(
            offsets, positions[valid_indices].astype(np.int32)
        ),
    }
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[first_indices], np.arange(row_count + 1)), entries
    )
