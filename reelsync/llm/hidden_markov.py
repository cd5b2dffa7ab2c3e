"""A hidden Markov language model, trained with Baum-Welch and scored with the scaled forward algorithm.

Texts are ASCII-lowercased, split on ASCII whitespace, and terminated with an end token.
Each state emits a symbol: the end token, a frequent word, or the word shape of any other word. Word probabilities
within a shape use add-one smoothing, with one pseudocount reserved for out-of-vocabulary words. This keeps the
broadcast model at a fixed size, while the full training vocabulary stays in a DataFrame.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.arrays import (
    TimeMajorLayout,
    cut,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    segment_sums,
)
from reelsync.llm.tables import (
    Batches,
    map_batches,
    collect_top_by_weight,
    deduplicate_by_key,
    sum_over_partitions,
)
from reelsync.llm.texts import TextBatch, annotate_documents, valid_utf8_text
from reelsync.scratch import stage

# Symbol IDs below NUM_WORD_SHAPES are word shapes, followed by the end token and then the frequent words.
NUM_WORD_SHAPES = END = 2048
# Training sequences are split at this length to limit the time steps per batch. Scoring uses full sequences.
TRAINING_SEQUENCE_LENGTH = 256
# Total pseudocount used to smooth each state's emissions towards the unigram distribution.
PRIOR_TOKENS = 200.0
INITIAL_SELF_TRANSITION_PROB = 0.95
WORDS_PER_FLUSH = 600_000


class HmmParameters(NamedTuple):
    """HMM probabilities: ``initial[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def forward(
        self, emission_probs: np.ndarray, layout: TimeMajorLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's filtered state distribution and its probability given the preceding tokens."""
        state_probs = np.empty_like(emission_probs)
        scales = np.empty((len(emission_probs), 1), emission_probs.dtype)
        predicted = self.initial[None]
        ones = np.ones((len(self.initial), 1), emission_probs.dtype)
        for step in layout.steps:
            alpha = np.multiply(
                predicted[: step.stop - step.start],
                emission_probs[step],
                out=state_probs[step],
            )
            alpha /= np.dot(alpha, ones, out=scales[step])
            predicted = np.dot(alpha, self.transition)
        return state_probs, scales

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each symbol sequence."""
        layout = TimeMajorLayout(offsets)
        _, scales = self.forward(
            self.emission.take(symbols[layout.source], axis=0), layout
        )
        return np.bincount(
            offsets_to_parent_indices(offsets)[layout.source],
            np.log10(scales[:, 0]),
            len(offsets) - 1,
        )

    def add_expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, counts: HmmParameters
    ) -> None:
        """Run the E-step, adding the expected initial, transition and emission counts to ``counts`` in place."""
        layout = TimeMajorLayout(offsets)
        symbols = symbols[layout.source]
        emission_probs = self.emission.take(symbols, axis=0)
        state_probs, scales = self.forward(emission_probs, layout)
        weighted_beta = emission_probs[:0]
        for step in reversed(layout.steps):
            active_probs = state_probs[step][: len(weighted_beta)]
            counts.transition[:] += self.transition * (active_probs.T @ weighted_beta)
            beta = weighted_beta @ self.transition.T
            active_probs *= beta
            weighted_beta = emission_probs[step] / scales[step]
            weighted_beta[: len(beta)] *= beta
        counts.initial[:] += state_probs[layout.steps[0]].sum(axis=0)
        for state, posterior in enumerate(state_probs.T):
            counts.emission[:, state] += np.bincount(
                symbols, posterior, len(self.emission)
            )


@dataclass(frozen=True)
class MarkovModel:
    """Trained HMM parameters, the full ``(word, count)`` vocabulary, and a bounded subset of it for broadcasting."""

    chain: HmmParameters
    vocabulary: DataFrame
    frequent: pa.Table
    shape_shares: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int


def train_markov_model(
    docs: DataFrame,
    states: int = 8,
    emitted_words: int = 8192,
    broadcast_words: int = 131_072,
    folds: int = 6,
    iterations: int = 1,
) -> MarkovModel:
    """Train an HMM on the ``text`` column without truncation or deduplication, treating nulls as empty strings.

    Baum-Welch first runs one step on each of ``folds`` disjoint subsets, which converges much faster per pass, and
    then ``iterations`` steps on the full corpus. The ``emitted_words`` most frequent words get their own symbols.
    Counts for the top ``broadcast_words`` are broadcast to skip the join when scoring; this does not affect results.
    """
    texts = docs.select(valid_utf8_text().alias("text"))
    partial_counts = map_batches(
        texts, _count_words, "word string, shape int, count long"
    )
    vocabulary = stage(
        partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))
    )
    frequent_words = collect_top_by_weight(
        vocabulary, "count", max(broadcast_words, emitted_words)
    )
    shape_stats = (
        vocabulary.groupBy("shape")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
        .collect()
    )

    emission_vocab = frequent_words.slice(0, emitted_words)
    word_counts = emission_vocab["count"].to_numpy()
    text_count = docs.count()
    shape_totals = 1 - np.bincount(
        emission_vocab["shape"].to_numpy(), word_counts + 1, NUM_WORD_SHAPES
    )
    for shape, token_count, words in shape_stats:
        shape_totals[shape] += token_count + words
    unigram_probs = np.concatenate([shape_totals, [text_count + 1.0], word_counts + 1])
    unigram_probs /= unigram_probs.sum()

    params = _initialize_parameters(unigram_probs, states)
    words = pa.array(emission_vocab["word"].to_pylist(), pa.string())
    fold_dfs = [
        texts.filter(F.pmod(F.hash("text"), F.lit(folds)) == fold)
        for fold in range(folds)
    ]
    for train_df in [*fold_dfs, *[texts] * iterations]:
        params = baum_welch_step(train_df, params, words, unigram_probs)
    token_count = sum(row.tokens for row in shape_stats) + text_count
    vocab_size = sum(row.words for row in shape_stats) + (text_count > 0)
    return MarkovModel(
        params,
        vocabulary,
        frequent_words,
        shape_totals,
        text_count,
        token_count,
        vocab_size,
    )


def baum_welch_step(
    texts: DataFrame, params: HmmParameters, words: pa.Array, unigram_probs: np.ndarray
) -> HmmParameters:
    """Re-estimate the parameters from expected counts summed over partitions. Empty input leaves them unchanged."""
    states = len(params.initial)
    float32_params = HmmParameters(*(probs.astype(np.float32) for probs in params))

    def unpack_counts(counts: np.ndarray) -> HmmParameters:
        return HmmParameters(counts[0], counts[1 : states + 1], counts[states + 1 :])

    def run_e_step(batches: Batches, counts: np.ndarray) -> None:
        for batch in batches:
            tokens, offsets = _tokenize(batch["text"])
            symbols, offsets = _append_end_symbols(
                _encode_symbols(tokens, _lookup_ranks(tokens, words), len(words)),
                offsets,
            )
            float32_params.add_expected_counts(
                symbols,
                cut(offsets, TRAINING_SEQUENCE_LENGTH)[0],
                unpack_counts(counts),
            )

    counts = unpack_counts(
        sum_over_partitions(
            texts, run_e_step, (1 + states + len(unigram_probs), states)
        )
    )
    if not counts.initial.any():
        return params
    return _normalize_parameters(
        counts.initial + 1,
        counts.transition + 0.1,
        counts.emission + PRIOR_TOKENS * unigram_probs[:, None],
    )


def score_texts(docs: DataFrame, model: MarkovModel) -> DataFrame:
    """Score each document, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 likelihood of the full text under the HMM, and ``base_score`` under an add-one unigram model.
    Null or empty texts contain only the end token. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the lexicographically greatest text. Other columns are ignored.
    """
    params = model.chain
    frequent_words = model.frequent
    shape_totals = model.shape_shares

    def score_batch(column: pa.Array) -> dict:
        tokens, offsets = _tokenize(column)
        ranks = _lookup_ranks(tokens, frequent_words["word"].combine_chunks())
        symbols = _encode_symbols(tokens, ranks, len(params.emission) - END - 1)
        is_rare = ranks == len(frequent_words)
        log_shape_totals = segment_sums(
            np.log10(np.append(shape_totals, 1))[np.minimum(symbols, END)], offsets
        )
        log_counts = np.log10(np.append(frequent_words["count"].to_numpy(), 0) + 1)[
            ranks
        ]
        return {
            "words": np.diff(offsets),
            "frequent_logs": segment_sums(log_counts, offsets),
            "shaped_logs": segment_sums(log_counts * (symbols < END), offsets),
            "chain_score": params.log10_likelihoods(
                *_append_end_symbols(symbols, offsets)
            )
            - log_shape_totals,
            "rare": to_list_array(
                offsets_to_parent_indices(offsets)[is_rare],
                len(column),
                tokens.filter(is_rare),
            ),
        }

    score_schema = "words long, frequent_logs double, shaped_logs double, chain_score double, rare array<string>"
    partial_scores = stage(
        annotate_documents(
            deduplicate_by_key(docs.select("doc_id", "text")),
            score_batch,
            score_schema,
            ["doc_id"],
        )
    )
    # Frequent words were already resolved by lookup, so hot keys from the training corpus cannot skew this join.
    rare_words = partial_scores.select("doc_id", F.explode("rare").alias("word")).join(
        model.vocabulary, "word"
    )
    rare_word_stats = rare_words.groupBy("doc_id").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )
    n_tokens = F.col("words") + 1
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    log_count_sum = F.col("frequent_logs") + F.col("logs") + math.log10(model.texts + 1)
    joined_df = (
        partial_scores.withColumn("rare", F.size("rare"))
        .join(rare_word_stats, "doc_id", "left")
        .fillna(0, ["known", "logs"])
    )
    return joined_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("words") - F.col("rare") + F.col("known") + int(model.texts > 0)).alias(
            "n_known"
        ),
        (log_count_sum - n_tokens * log_total).alias("base_score"),
        (F.col("chain_score") + F.col("shaped_logs") + F.col("logs")).alias("score"),
    )


def _tokenize(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(column, "")))
    non_empty = pc.binary_length(token_lists.values).to_numpy() > 0
    return token_lists.values.filter(non_empty), lengths_to_offsets(
        segment_sums(non_empty, token_lists.offsets.to_numpy(), np.int64)
    )


def _count_words(batches: Batches) -> Batches:
    """Yield partial word counts, pre-aggregated across batches to reduce shuffle volume."""

    def merge_counts(tables: list[pa.Table]) -> Batches:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        for batch in totals.to_batches():
            shapes = _hash_word_shapes(batch["word"]).astype(np.int32)
            yield pa.record_batch(
                [batch["word"], shapes, batch["n_sum"]], ["word", "shape", "count"]
            )

    buffer: list[pa.Table] = []
    for batch in batches:
        buffer.append(
            pa.table(
                pc.value_counts(_tokenize(batch["text"])[0]).flatten(), ["word", "n"]
            )
        )
        if sum(map(len, buffer)) >= WORDS_PER_FLUSH:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's first two and last two bytes, which are strong signals of its language and punctuation."""
    texts = TextBatch(words)
    first = texts.offsets[:-1]
    last = texts.offsets[1:] - 1
    positions = (first, np.minimum(first + 1, last), np.maximum(last - 1, first), last)
    packed = np.stack([texts.data[position] for position in positions], axis=1).view(
        "<u4"
    )[:, 0]
    return mix64(packed.astype(np.uint64)).view(np.int64) & (NUM_WORD_SHAPES - 1)


def _lookup_ranks(tokens: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each token's index in ``words``, or ``len(words)`` if it is not found."""
    return pc.fill_null(pc.index_in(tokens, words), len(words)).to_numpy()


def _encode_symbols(
    tokens: pa.Array, ranks: np.ndarray, emitted_words: int
) -> np.ndarray:
    return np.where(ranks < emitted_words, ranks + (END + 1), _hash_word_shapes(tokens))


def _append_end_symbols(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(symbols, offsets[1:], END), offsets + np.arange(len(offsets))


def _initialize_parameters(unigram_probs: np.ndarray, states: int) -> HmmParameters:
    """Initialize random emissions and sticky transitions, so states can specialize by language, topic or style."""
    noise = np.random.default_rng(0).lognormal(0, 1, (len(unigram_probs), states))
    transition = (
        INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - INITIAL_SELF_TRANSITION_PROB) / states
    )
    return _normalize_parameters(
        np.ones(states),
        transition,
        unigram_probs[:, None] * noise / noise.mean(axis=1, keepdims=True),
    )


def _normalize_parameters(
    initial: np.ndarray, transition: np.ndarray, emission: np.ndarray
) -> HmmParameters:
    return HmmParameters(
        initial / initial.sum(),
        transition / transition.sum(axis=1)[:, None],
        emission / emission.sum(axis=0),
    )
