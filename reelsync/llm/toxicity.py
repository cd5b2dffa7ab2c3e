"""Detect toxic passages as maximal scoring segments.

Every word has a log-odds score between toxic and clean documents, smoothed by a Dirichlet prior (Monroe, Colaresi and
Quinn, "Fightin' words", 2008). One scan finds all maximal scoring segments of a text (Ruzzo and Tompa, "A linear time
algorithm for finding all maximal scoring subsequences", 1999). In clean text of n words, the number of segments that
score S or more is about K n exp(-lambda S), and the top score follows a Gumbel distribution (Karlin and Altschul,
1990). That distribution determines which passages are significant, and normalizes the evidence for text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.llm.arrays import (
    to_list_array,
    mix64,
    offsets_to_parent_indices,
    run_start_mask,
)
from reelsync.llm.tables import Batches, bounded_sample, map_batches
from reelsync.llm.texts import (
    TextBatch,
    WordBatch,
    annotate_documents,
    hash_shingles,
    valid_utf8_text,
)
from reelsync.operators.skew import join_salted
from reelsync.scratch import stage

# Minimum log-likelihood ratio statistic for a word to get its own score; 1 in 100,000 words reaches it by chance.
SIGNIFICANCE_THRESHOLD = 19.5
# Weight of the prior, as a fraction of the counts. It bounds the score of a word that appears in no clean document.
PRIOR_SHARE = 0.01
# Out-of-vocabulary words need a negative score, otherwise a passage would never end.
MIN_COST = 1 / 64
NUM_SKETCHES = 5


class Segments(NamedTuple):
    """Maximal scoring segments: the text index, first and last word index within the batch, and score of each."""

    owners: np.ndarray
    first: np.ndarray
    last: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores keyed by hash, extreme-value parameters (``decay`` is lambda), and the logistic calibration."""

    words: np.ndarray
    scores: np.ndarray
    other_score: float
    decay: float = 1.0
    log_k: float = -3.0
    slope: float = 0.0
    intercept: float = 0.0
    max_e_value: float = 0.05

    def segments(self, words: WordBatch) -> Segments:
        """Return all maximal scoring segments of each text."""
        vocab_indices = pc.fill_null(
            pc.index_in(words.hashes.view(np.int64), pa.array(self.words)),
            len(self.words),
        )
        return find_maximal_segments(
            np.append(self.scores, self.other_score)[vocab_indices.to_numpy()],
            words.offsets,
        )

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return -log E, where E is the expected number of segments scoring this high in clean text of that length."""
        return self.decay * scores - self.log_k - np.log(np.maximum(lengths, 1))

    def evidence(
        self, doc_indices: np.ndarray, scores: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return, per text, log1p of the summed -log p of its significant segments, falling back to its best one."""
        neg_log_e = self.surprise(scores, lengths[doc_indices])
        neg_log_p = np.maximum(
            neg_log_e, -np.log(-np.expm1(-np.exp(-np.clip(neg_log_e, -30, 30))))
        )
        evidence = np.zeros(len(lengths))
        np.add.at(
            evidence, doc_indices, neg_log_p * (neg_log_e >= -np.log(self.max_e_value))
        )
        np.maximum.at(evidence, doc_indices, neg_log_p)
        return np.log1p(evidence)


def find_maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Find each sequence's maximal scoring segments. Only positive scores can be endpoints, so others are skipped."""
    positions = np.flatnonzero(scores > 0)
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    doc_indices = np.searchsorted(offsets, positions, "right") - 1
    # Each entry is (doc index, first, last, start sum, end sum, index of the nearest prior entry with a lower start sum).
    stack: list[tuple] = []
    for doc_index, last, start_sum, end_sum in zip(
        *(
            a.tolist()
            for a in (
                doc_indices,
                positions,
                prefix_sums[positions],
                prefix_sums[positions + 1],
            )
        )
    ):
        first = last
        prev = len(stack) - 1 if stack and stack[-1][0] == doc_index else -1
        while True:
            while prev >= 0 and stack[prev][3] >= start_sum:
                prev = stack[prev][5]
            if prev < 0 or stack[prev][4] >= end_sum:
                break
            _, first, _, start_sum, _, back_pointer = stack[prev]
            del stack[prev:]
            prev = back_pointer
        stack.append((doc_index, first, last, start_sum, end_sum, prev))
    segments = np.array(stack).reshape(-1, 6)
    return Segments(
        *segments[:, :3].astype(np.int64).T, segments[:, 4] - segments[:, 3]
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_vocab_size: int = 100_000,
) -> ToxicityModel:
    """Train on the texts of at most ``max_examples`` documents sampled from ``labels`` ``(doc_id, toxic)``.

    Null labels are ignored, and a document is toxic if any of its labels is. Exact and near duplicates share one unit
    of sample weight. Up to ``max_vocab_size`` of the most significant words get their own score; the rest share one.
    Unless both classes are present, every text is scored with the smoothed fraction of toxic examples.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), max_examples
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    examples = texts.join(
        F.broadcast(_with_sample_weights(texts, sampled_labels)), "doc_id"
    )
    return _calibrate_model(_fit_word_scores(examples, max_vocab_size), examples)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_columns``, a ``score`` from 0 to 1, and all significant ``passages`` for each row of ``docs``.

    A passage has a ``start`` and an exclusive ``end`` in code points, a ``score`` and an ``e_value``. Null or empty
    texts get no passages and the minimum score. Texts are not truncated, duplicate rows are preserved, and other
    columns are ignored.
    """

    def score_batch(column: pa.Array) -> dict:
        texts = TextBatch(column)
        words = texts.plain_words()
        segments = model.segments(words)
        lengths = np.diff(words.offsets)
        e_values = np.exp(-model.surprise(segments.scores, lengths[segments.owners]))
        is_significant = e_values <= model.max_e_value
        doc_indices, first, last, scores = (
            values[is_significant] for values in segments
        )
        start, end = texts.code_points(
            doc_indices, np.stack([words.starts[first], words.ends[last]])
        )
        passages = {
            "start": start,
            "end": end,
            "score": scores,
            "e_value": e_values[is_significant],
        }
        return {
            "score": _sigmoid(
                model.slope * model.evidence(segments.owners, segments.scores, lengths)
                + model.intercept
            ),
            "passages": to_list_array(doc_indices, len(texts), passages),
        }

    annotation_schema = "score double, passages array<struct<start: long, end: long, score: double, e_value: double>>"
    return annotate_documents(docs, score_batch, annotation_schema, keep_columns)


def _with_sample_weights(texts: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Add a sample weight ``vote`` to each label: the inverse of its near-duplicate count, estimated with MinHash."""

    def compute_minhashes(column: pa.Array) -> dict:
        shingles, offsets = hash_shingles(TextBatch(column).plain_words(), 3)
        minhashes = np.zeros((len(column), NUM_SKETCHES), np.uint64)
        non_empty = np.diff(offsets) > 0
        for seed in range(NUM_SKETCHES):
            minhashes[non_empty, seed] = np.minimum.reduceat(
                mix64(shingles + np.uint64(seed)), offsets[:-1][non_empty]
            )
        return {
            "least": to_list_array(
                np.arange(minhashes.size) // NUM_SKETCHES,
                len(column),
                minhashes.view(np.int64).ravel(),
            )
        }

    signatures = annotate_documents(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        compute_minhashes,
        "least array<long>",
        ["doc_id", "toxic"],
    )
    hashes = stage(signatures).select(
        "doc_id", "toxic", F.explode("least").alias("least")
    )
    hashes_with_counts = join_salted(hashes, hashes.groupBy("least").count(), "least")
    return stage(
        hashes_with_counts.groupBy("doc_id", "toxic").agg(
            (1 / F.median("count")).alias("vote")
        )
    )


def _fit_word_scores(examples: DataFrame, max_vocab_size: int) -> ToxicityModel:
    """Fit word log-odds from weighted document frequencies, so that one long text cannot make a word toxic."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in batches:
            words = TextBatch(batch["text"]).plain_words()
            encoded = pa.array(words.hashes.view(np.int64)).dictionary_encode()
            pairs = np.sort(
                offsets_to_parent_indices(words.offsets) << 32
                | encoded.indices.to_numpy()
            )
            doc_indices, word_indices = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
            sample_weights, is_toxic = batch["vote"].to_numpy(), batch[
                "toxic"
            ].to_numpy(zero_copy_only=False)
            frequencies = [
                np.bincount(word_indices, (sample_weights * mask)[doc_indices]).astype(
                    float
                )
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *frequencies], ["word", "toxic", "clean"]
            )

    sum_exprs = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    counts = stage(
        map_batches(
            examples, count_doc_frequencies, "word long, toxic double, clean double"
        )
        .groupBy("word")
        .agg(*sum_exprs)
    )
    total_toxic, total_clean = counts.agg(*sum_exprs).first()
    if not total_toxic or not total_clean:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -MIN_COST)

    def deviance(label: str, total: float) -> Column:
        expected = (
            (F.col("toxic") + F.col("clean")) * total / (total_toxic + total_clean)
        )
        return F.when(
            F.col(label) > 0, 2 * F.col(label) * F.log(F.col(label) / expected)
        ).otherwise(0.0)

    def log_odds(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
        pooled_rate = (toxic_counts + clean_counts + 1) / (
            total_toxic + total_clean + 2
        )
        rates = [
            (raw_rate + PRIOR_SHARE * pooled_rate) / (1 + PRIOR_SHARE)
            for raw_rate in (toxic_counts / total_toxic, clean_counts / total_clean)
        ]
        # Multiples of a power of two sum exactly, so a text's segments do not depend on the other texts in its batch.
        return (
            np.round(np.subtract(*(np.log(rate / (1 - rate)) for rate in rates)) * 4096)
            / 4096
        )

    word_stats = counts.withColumn(
        "statistic", deviance("toxic", total_toxic) + deviance("clean", total_clean)
    )
    vocab = (
        word_stats.filter(F.col("statistic") >= SIGNIFICANCE_THRESHOLD)
        .orderBy(F.desc("statistic"), "word")
        .limit(max_vocab_size)
    )
    words, toxic_counts, clean_counts, _ = (
        column.to_numpy() for column in vocab.toArrow().columns
    )
    oov_score = log_odds(
        max(total_toxic - toxic_counts.sum(), 0),
        max(total_clean - clean_counts.sum(), 0),
    )
    return ToxicityModel(
        words, log_odds(toxic_counts, clean_counts), min(oov_score, -MIN_COST)
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the extreme-value distribution on clean examples' segments, then the logistic calibration on all examples."""

    def score_segments(column: pa.Array) -> dict:
        words = TextBatch(column).plain_words()
        segments = model.segments(words)
        return {
            "length": np.diff(words.offsets),
            "scores": to_list_array(segments.owners, len(column), segments.scores),
        }

    scored = stage(
        annotate_documents(
            examples,
            score_segments,
            "length long, scores array<double>",
            ["toxic", "vote"],
        )
    )
    stat_exprs = (
        F.size("scores"),
        F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x),
        F.col("length"),
    )
    clean_totals = (
        scored.filter(~F.col("toxic"))
        .agg(*(F.sum(F.col("vote") * expr) for expr in stat_exprs))
        .first()
    )
    # Maximum-likelihood estimate from the island method, with a pseudocount of one so that it is always defined.
    num_islands, total_score, num_words = ((total or 0) + 1 for total in clean_totals)
    fitted = replace(
        model, decay=num_islands / total_score, log_k=np.log(num_islands / num_words)
    )

    def compute_evidence(batches: Batches) -> Batches:
        for batch in batches:
            doc_indices = pc.list_parent_indices(batch["scores"]).to_numpy()
            scores = batch["scores"].flatten().to_numpy()
            evidence = fitted.evidence(doc_indices, scores, batch["length"].to_numpy())
            yield pa.record_batch(
                [evidence, batch["toxic"], batch["vote"]], ["evidence", "toxic", "vote"]
            )

    calibration_data = map_batches(
        scored, compute_evidence, "evidence double, toxic boolean, vote double"
    ).toArrow()
    slope, intercept = _fit_logistic(
        *(column.to_numpy() for column in calibration_data.columns)
    )
    return replace(fitted, slope=slope, intercept=intercept)


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept with Newton's method, under a weak prior that favors the clean class."""
    features = np.stack([evidence, np.ones_like(evidence)])
    prior_mean = np.array([0.0, -1.0])
    reg_strength = 0.1
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(coefficients @ features)
        gradient = features @ (sample_weights * (predicted - labels)) + reg_strength * (
            coefficients - prior_mean
        )
        hessian = features * (
            sample_weights * predicted * (1 - predicted)
        ) @ features.T + reg_strength * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
