"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic indexing.

Texts are split into overlapping passages and weighted by TF-IDF. A randomised SVD yields a low-rank latent space in
which corpus passages are compared with benchmark passages by cosine similarity. The few candidates are then verified
at the word level, by their longest common subsequence with the item and by whether they contain its answer.
Cosine similarity can miss a short excerpt, so passages that share a long n-gram with an item are also candidates.

The latent space spans only the benchmark's highest-weighted terms; other terms only contribute to a passage's norm.
The benchmark is processed in bounded blocks, so neither the basis nor any broadcast grows with its total size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DoubleType

from reelsync.llm.arrays import (
    cut,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from reelsync.llm.tables import Batches, map_batches, sum_over_partitions
from reelsync.llm.texts import TextBatch, WordBatch, hash_shingles, valid_utf8_text
from reelsync.model import INT, LONG, struct_type
from reelsync.operators.frames import empty_frame, union_all
from reelsync.scratch import stage, stage_with_metrics

TERM_BITS = 20
NUM_TERMS = 1 << TERM_BITS
# Each passage spans two strides, so any n-gram of up to STRIDE words is fully contained in some passage.
STRIDE = 32
# The latent space keeps each benchmark passage's top terms that account for this fraction of its squared norm.
RETAINED_WEIGHT_FRACTION = 0.85
OVERSAMPLING = 8
# An item without an answer is treated as a completion task, with this many trailing words as the answer.
TRAILING_WORDS = 5
# For long items, limit alignment to this many words of context on each side of the matching passage.
SECTION_REACH = 128
PASSAGES_PER_STEP = 2048
LEAK_SCHEMA = struct_type(
    **dict.fromkeys(("doc_id", "item_id", "start", "end"), LONG),
    **dict.fromkeys(("cosine", "overlap"), DoubleType()),
    run=INT,
    answered=BooleanType(),
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for selecting candidate passages and confirming them as leaks.

    ``cosine`` is the minimum similarity for a candidate. A leak must contain an ``overlap`` fraction of the item's
    words in order (``answered_overlap`` if it also contains the answer), and at least ``words`` matching words.
    A match of ``run`` consecutive words is a leak regardless of cosine similarity.
    """

    cosine: float = 0.15
    overlap: float = 0.6
    answered_overlap: float = 0.4
    run: int = 13
    words: int = 6


class PassageVectors(NamedTuple):
    """L2-normalized passage vectors in CSR format, with each passage's text index and word range in the batch."""

    owners: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: WordBatch, idf: np.ndarray | None = None) -> PassageVectors:
        """Split texts into passages and compute TF-IDF weights, or raw term counts if ``idf`` is omitted."""
        stride_offsets, text_indices = cut(words.offsets, STRIDE)
        is_passage_start = run_start_mask(text_indices) | (
            stride_offsets[1:] < words.offsets[text_indices + 1]
        )
        text_indices = text_indices[is_passage_start]
        starts = stride_offsets[:-1][is_passage_start]
        ends = np.minimum(starts + 2 * STRIDE, words.offsets[text_indices + 1])
        padded = np.append(
            words.hashes.astype(np.int32) & (NUM_TERMS - 1),
            np.zeros(2 * STRIDE, np.int32),
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * STRIDE)[starts]
        windows[np.arange(2 * STRIDE) >= (ends - starts)[:, None]] = NUM_TERMS
        windows.sort(axis=1)
        is_new_term = run_start_mask(windows.ravel())
        is_new_term[:: 2 * STRIDE] = True
        indices = np.flatnonzero(is_new_term)
        terms, weights = windows.ravel()[indices], np.diff(
            indices, append=windows.size
        ).astype(np.float32)
        indices, terms, weights = (
            values[terms < NUM_TERMS] for values in (indices, terms, weights)
        )
        offsets = np.searchsorted(
            indices, 2 * STRIDE * np.arange(len(text_indices) + 1)
        )
        if idf is not None:
            weights = np.sqrt(weights) * idf.take(terms)
            weights /= np.repeat(
                np.sqrt(segment_sums(weights * weights, offsets)), np.diff(offsets)
            )
        return cls(text_indices, starts, ends, offsets, terms, weights)

    def restricted(self, column_map: np.ndarray) -> Iterator[PassageVectors]:
        """Yield bounded chunks of rows, reindexing terms by ``column_map`` and dropping those mapped to -1."""
        columns = column_map.take(self.terms)
        valid_indices = np.flatnonzero(columns >= 0)
        offsets = np.searchsorted(valid_indices, self.offsets)
        for start in range(0, len(self.owners), PASSAGES_PER_STEP):
            rows, row_offsets = (
                slice(start, start + PASSAGES_PER_STEP),
                offsets[start : start + PASSAGES_PER_STEP + 1],
            )
            indices = valid_indices[row_offsets[0] : row_offsets[-1]]
            yield PassageVectors(
                *(field[rows] for field in self[:3]),
                row_offsets - row_offsets[0],
                columns[indices],
                self.weights[indices],
            )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply this sparse matrix by a dense matrix."""
        return _sparse_dense_matmul(self.offsets, self.terms, self.weights, matrix)

    def add_transposed_times(self, matrix: np.ndarray, total: np.ndarray) -> None:
        """Multiply the transpose of this sparse matrix by a dense matrix and add the result to ``total`` in place."""
        order = np.argsort(self.terms)
        starts = np.flatnonzero(run_start_mask(self.terms[order]))
        transposed = (
            np.append(starts, len(order)),
            offsets_to_parent_indices(self.offsets)[order],
            self.weights[order],
        )
        total[self.terms[order[starts]]] += _sparse_dense_matmul(*transposed, matrix)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    rank: int = 128,
    block_chars: int = 250_000,
) -> DataFrame:
    """Return one row per document and leaked benchmark item, describing the best-matching passage.

    Output columns are ``doc_id``, ``item_id``, the passage's ``start`` and ``end`` in code points, ``cosine``,
    ``overlap`` (fraction of the item's words matched in order), ``run`` (longest contiguous match) and ``answered``.
    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Each block of ``block_chars`` characters needs
    two passes over the corpus. Matching ignores case and punctuation. Null texts and texts without words never match.
    Texts are not truncated, duplicate rows are preserved, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    answer = (F.col("answer") if "answer" in benchmark.columns else F.lit(None)).cast(
        "string"
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        valid_utf8_text().alias("text"),
        answer.alias("answer"),
    )
    items, metrics = stage_with_metrics(
        items, chars=F.sum(F.length(F.concat_ws("", "text", "answer")))
    )
    num_blocks = -(-(metrics["chars"] or 0) // block_chars)
    idf = compute_idf(texts.select("text"))
    leak_dfs = [empty_frame(spark, LEAK_SCHEMA)]
    for block_id in range(num_blocks):
        block = (
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            )
            .toArrow()
            .sort_by("item_id")
        )
        words = TextBatch(block["text"].combine_chunks()).plain_words()
        if len(words.hashes):
            passages = PassageVectors.of(words, idf)
            column_map = _build_term_column_map(passages)
            basis = randomised_svd(
                texts.select("text"), passages, idf, column_map, rank
            )
            leak_dfs.append(
                map_batches(
                    texts,
                    _BenchmarkSearcher(
                        block, idf, column_map, basis, thresholds
                    ).search,
                    LEAK_SCHEMA,
                )
            )
    return stage(union_all(leak_dfs))


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Return the smoothed passage-level IDF of each hashed term, with the total passage count appended."""

    def count_terms(batches: Batches, counts: np.ndarray) -> None:
        for batch in batches:
            passages = PassageVectors.of(TextBatch(batch["text"]).plain_words())
            counts[:-1] += np.bincount(passages.terms, minlength=NUM_TERMS)
            counts[-1] += len(passages.owners)

    counts = sum_over_partitions(texts, count_terms, (NUM_TERMS + 1,))
    return np.append(
        1 + np.log((1 + counts[-1]) / (1 + counts[:-1])), counts[-1]
    ).astype(np.float32)


def randomised_svd(
    texts: DataFrame,
    items: PassageVectors,
    idf: np.ndarray,
    column_map: np.ndarray,
    rank: int,
) -> np.ndarray:
    """Return the top right singular vectors of the corpus and benchmark passages as a ``(term, rank)`` matrix.

    The corpus is scaled to the same total weight as the benchmark. The random test matrix is sampled from the span
    of the benchmark passages, and the sketch A'A * test_matrix is summed over partitions. The Nystrom approximation
    needs only one pass (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011, section 5.4).
    """
    rng = np.random.default_rng(0)
    shape = (column_map.max() + 1, min(rank + OVERSAMPLING, len(items.owners)))
    samples = np.zeros(shape)
    for chunk in items.restricted(column_map):
        chunk.add_transposed_times(
            rng.standard_normal((len(chunk.owners), shape[1]), np.float32), samples
        )
    test_matrix = np.linalg.qr(samples).Q.astype(np.float32)

    def update_sketch(passages: PassageVectors, total: np.ndarray) -> None:
        for chunk in passages.restricted(column_map):
            chunk.add_transposed_times(chunk.times(test_matrix), total)

    def sketch_corpus(batches: Batches, total: np.ndarray) -> None:
        for batch in batches:
            update_sketch(
                PassageVectors.of(TextBatch(batch["text"]).plain_words(), idf), total
            )

    sketch = (
        sum_over_partitions(texts, sketch_corpus, test_matrix.shape)
        * len(items.owners)
        / max(idf[-1], 1)
    )
    update_sketch(items, sketch)
    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    above_tolerance = eigenvalues > 1e-5 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )
    return np.ascontiguousarray(
        np.linalg.svd(factor, full_matrices=False).U[:, :rank], np.float32
    )


def longest_common_lengths(
    item: Sequence[int], passage: Sequence[int]
) -> tuple[int, int]:
    """Return the lengths, in words, of the longest common subsequence (LCS) and the longest common substring.

    The LCS computation uses one bit per item word (Hyyro, "Bit-parallel LCS-length computation revisited", 2004).
    ``run_masks[n]`` is a bitmask of the item positions where a contiguous match of more than n words ends.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    run_masks, longest_run = [], 0
    for word in passage:
        match_mask = word_masks.get(word, 0)
        new_matches = unmatched & match_mask
        unmatched = ((unmatched + new_matches) | (unmatched - new_matches)) & full_mask
        run_masks = (
            [match_mask, *filter(None, (mask << 1 & match_mask for mask in run_masks))]
            if match_mask
            else []
        )
        longest_run = max(longest_run, len(run_masks))
    return len(item) - unmatched.bit_count(), longest_run


def _build_term_column_map(items: PassageVectors) -> np.ndarray:
    """Map each hashed term to its column index in the pruned term matrix, or -1 if the term is dropped."""
    rows = offsets_to_parent_indices(items.offsets)
    order = np.lexsort((-items.weights, rows))
    prefix_sums = lengths_to_offsets(
        np.round(np.square(items.weights[order]) * 1e6).astype(np.int64)
    )
    terms = np.unique(
        items.terms[order][
            prefix_sums[:-1] - prefix_sums[items.offsets[rows]]
            < RETAINED_WEIGHT_FRACTION * 1e6
        ]
    )
    column_map = np.full(NUM_TERMS, -1, np.int32)
    column_map[terms] = np.arange(len(terms))
    return column_map


def _hash_ngrams(
    words: WordBatch,
    passages: PassageVectors,
    ngram_size: int,
    slot_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Return word n-gram hashes and their passage indices, optionally filtered to the hash slots in ``slot_mask``."""
    hashes, offsets = hash_shingles(words, ngram_size)
    indices = (
        np.arange(len(hashes))
        if slot_mask is None
        else np.flatnonzero(slot_mask.take(_hash_to_slots(hashes)))
    )
    text_indices = np.searchsorted(offsets, indices, "right") - 1
    starts = words.offsets[text_indices] + indices - offsets[text_indices]
    return hashes[indices], np.searchsorted(passages.firsts, starts, "right") - 1


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (NUM_TERMS - 1)


class _BenchmarkSearcher:
    """Latent-space index of one benchmark block, used to search batches of documents for leaks."""

    def __init__(
        self,
        block: pa.Table,
        idf: np.ndarray,
        column_map: np.ndarray,
        basis: np.ndarray,
        thresholds: LeakThresholds,
    ):
        self.idf = idf
        self.columns = column_map
        self.basis = basis
        self.rules = thresholds
        self.item_ids = block["item_id"].to_pylist()
        self.items, self.answers = (
            TextBatch(block[name].combine_chunks()).plain_words()
            for name in ("text", "answer")
        )
        passages = PassageVectors.of(self.items, idf)
        embeddings = np.vstack(
            [chunk.times(basis) for chunk in passages.restricted(column_map)]
        )
        # Divide by the squared norm to compensate for projection loss, so an exact copy has cosine similarity 1.
        self.targets = (
            embeddings
            / np.maximum(np.square(embeddings).sum(axis=1, keepdims=True), 1e-12)
        ).T
        # For each target passage, store its item index and the word range to align candidates against.
        starts = np.maximum(
            passages.firsts - SECTION_REACH, self.items.offsets[passages.owners]
        )
        ends = np.minimum(
            passages.ends + SECTION_REACH, self.items.offsets[passages.owners + 1]
        )
        self.sections = list(
            zip(passages.owners.tolist(), starts.tolist(), ends.tolist(), strict=True)
        )
        ngram_hashes, targets = _hash_ngrams(self.items, passages, thresholds.run)
        order = np.argsort(ngram_hashes)
        self.runs = ngram_hashes[order]
        self.run_targets = targets[order]
        self.run_slots = (
            np.bincount(_hash_to_slots(ngram_hashes), minlength=NUM_TERMS) > 0
        )

    def search(self, batches: Batches) -> Batches:
        schema = to_arrow_schema(LEAK_SCHEMA)
        for batch in batches:
            texts, best_matches = TextBatch(batch["text"]), {}
            words = texts.plain_words()
            for (row, start, end, section, has_ngram_match), cosine in self._candidates(
                words
            ).items():
                if match := self._verdict(
                    words, row, start, end, section, has_ngram_match
                ):
                    key = (row, section[0])
                    leak = (*match, cosine, words.starts[start], words.ends[end - 1])
                    best_matches[key] = max(leak, best_matches.get(key, leak))
            if best_matches:
                (rows, items), (
                    overlaps,
                    run_lengths,
                    has_answer,
                    cosines,
                    *byte_offsets,
                ) = zip(*best_matches), zip(*best_matches.values())
                columns = [
                    batch["doc_id"].take(list(rows)),
                    [self.item_ids[item] for item in items],
                ]
                columns += [
                    *texts.code_points(np.array(rows), np.array(byte_offsets)),
                    cosines,
                    overlaps,
                    run_lengths,
                    has_answer,
                ]
                yield pa.record_batch(
                    [
                        pa.array(*values_and_type)
                        for values_and_type in zip(columns, schema.types)
                    ],
                    schema=schema,
                )

    def _candidates(self, words: WordBatch) -> dict[tuple, float]:
        """Map each candidate ``(text index, start word, end word, section, has_ngram_match)`` to its cosine score."""
        candidates: dict[tuple, float] = {}
        passages = PassageVectors.of(words, self.idf)
        matches_by_chunk = self._copies(words, passages)
        for chunk_index, chunk in enumerate(passages.restricted(self.columns)):
            cosines = chunk.times(self.basis) @ self.targets
            ngram_matches = matches_by_chunk.get(chunk_index, set())
            for row, target in ngram_matches.union(
                map(tuple, np.argwhere(cosines >= self.rules.cosine).tolist())
            ):
                key = (
                    chunk.owners[row],
                    chunk.firsts[row],
                    chunk.ends[row],
                    self.sections[target],
                    (row, target) in ngram_matches,
                )
                candidates[key] = max(
                    candidates.get(key, -1.0), min(float(cosines[row, target]), 1.0)
                )
        return candidates

    def _copies(
        self, words: WordBatch, passages: PassageVectors
    ) -> dict[int, set[tuple[int, int]]]:
        """Find ``(row in chunk, target)`` pairs sharing a ``rules.run``-gram, keyed by ``PASSAGES_PER_STEP`` chunk."""
        ngram_hashes, passage_indices = _hash_ngrams(
            words, passages, self.rules.run, self.run_slots
        )
        starts, ends = (
            np.searchsorted(self.runs, ngram_hashes, side) for side in ("left", "right")
        )
        matches_by_chunk: dict[int, set[tuple[int, int]]] = {}
        targets = self.run_targets[concat_ranges(starts, ends - starts)]
        for passage, target in zip(
            np.repeat(passage_indices, ends - starts).tolist(),
            targets.tolist(),
            strict=True,
        ):
            matches_by_chunk.setdefault(passage // PASSAGES_PER_STEP, set()).add(
                (passage % PASSAGES_PER_STEP, target)
            )
        return matches_by_chunk

    def _verdict(
        self,
        words: WordBatch,
        row: int,
        start: int,
        end: int,
        section: tuple,
        has_ngram_match: bool,
    ) -> tuple[float, int, bool] | None:
        """Return ``(overlap, run, answered)`` if the passage and its context leak the item, otherwise ``None``."""
        item = section[0]
        question = self.items.hashes[section[1] : section[2]]
        answer = self.answers.hashes[
            self.answers.offsets[item] : self.answers.offsets[item + 1]
        ]
        margin = len(question) + len(answer)
        context = words.hashes[
            max(start - margin, words.offsets[row]) : min(
                end + margin, words.offsets[row + 1]
            )
        ]
        has_answer = (
            answer if len(answer) else question[-TRAILING_WORDS:]
        ).tobytes() in context.tobytes()
        # Frequent words inflate the LCS in long texts, so align only the window with the highest IDF-weighted overlap.
        prefix_sums = np.cumsum(
            (context[:, None] == question).any(axis=1)
            * self.idf[context.astype(np.int32) & (NUM_TERMS - 1)]
        )
        window_size = min(len(context), len(question) * 3 // 2)
        window_start = np.argmax(
            prefix_sums[window_size - 1 :] - np.append(0, prefix_sums[:-window_size])
        )
        lcs_length, run_length = longest_common_lengths(
            question.tolist(),
            context[window_start : window_start + window_size].tolist(),
        )
        if has_ngram_match and run_length < self.rules.run:
            # The matching n-gram falls outside the selected window, so search the full context.
            _, run_length = longest_common_lengths(question.tolist(), context.tolist())
        min_lcs_length = (
            self.rules.answered_overlap if has_answer else self.rules.overlap
        ) * len(question)
        is_leak = (
            lcs_length >= max(min_lcs_length, self.rules.words)
            or run_length >= self.rules.run
        )
        return (lcs_length / len(question), run_length, has_answer) if is_leak else None


def _sparse_dense_matmul(
    offsets: np.ndarray, columns: np.ndarray, weights: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply a CSR matrix by a dense matrix, batching rows with the same number of nonzeros."""
    lengths = np.diff(offsets)
    product = np.zeros((len(lengths), matrix.shape[1]), np.float32)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        indices = offsets[rows, None] + np.arange(length)
        product[rows] = np.matmul(
            weights[indices][:, None], matrix.take(columns[indices], axis=0)
        )[:, 0]
    return product
