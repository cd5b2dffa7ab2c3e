"""Test the hidden Markov model against brute-force path enumeration and pure-Python token counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from reelsync.llm.arrays import lengths_to_offsets
from reelsync.llm.hidden_markov import HmmParameters, score_texts, train_markov_model
from tests.compare import assert_rows_equal, collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_null_and_duplicate_ids,
)


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), None]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    hmm = HmmParameters(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[0, 1, 3, 3, 2], [2], [1, 1, 0]]
    likelihoods, expected, actual = [], *(
        HmmParameters(*map(np.zeros_like, hmm)) for _ in range(2)
    )
    for symbols in sequences:
        path_probs = {
            path: hmm.initial[path[0]]
            * hmm.transition[path[:-1], path[1:]].prod()
            * hmm.emission[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            updates = zip(
                expected,
                ([path[0]], pairwise(path), zip(symbols, path, strict=True)),
                strict=True,
            )
            for counts, index in (
                (counts, index) for counts, indices in updates for index in indices
            ):
                counts[index] += prob / likelihoods[-1]

    batch = np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    hmm.add_expected_counts(*batch, actual)
    assert hmm.log10_likelihoods(*batch) == pytest.approx(np.log10(likelihoods))
    assert all(map(np.allclose, actual, expected))


def test_unigram_baseline_matches_reference_and_hmm_beats_it_on_unseen_text(spark):
    rng = random.Random(2)
    training_texts = [
        generate_text(rng, 150, language) for language in SYLLABLES for _ in range(100)
    ]
    training_texts += [*EDGE_CASE_TEXTS, "Twice", "Twice"]
    unseen_texts = [generate_text(rng, 200, language) for language in SYLLABLES]
    texts = dict(
        enumerate(
            [
                *unseen_texts,
                generate_text(rng, 60_000),
                "never seen AT all",
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    model = train_markov_model(
        documents(spark, enumerate(training_texts)),
        states=4,
        emitted_words=200,
        broadcast_words=600,
    )
    scores_df = score_texts(documents(spark, with_null_and_duplicate_ids(texts)), model)

    counts = Counter(token for text in training_texts for token in tokenize(text))
    assert model.tokens == counts.total()
    expected = []
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    assert_rows_equal(scores_df.drop("score"), expected)
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(scores_df)}
    assert all(-math.inf < row["score"] < 0 for row in rows_by_id.values())
    assert all(
        rows_by_id[doc_id]["score"] > rows_by_id[doc_id]["base_score"]
        for doc_id in range(4)
    )


def test_language_switching_lowers_score_and_broadcast_limit_has_no_effect(spark):
    rng = random.Random(3)
    training_df = documents(
        spark,
        enumerate(
            generate_text(rng, 80, language)
            for language in SYLLABLES
            for _ in range(80)
        ),
    )
    words = [
        word
        for language in SYLLABLES
        for word in generate_text(rng, 60, language).split()
    ]
    docs_df = documents(
        spark, [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    )
    results = []
    for broadcast_words in (100, 100_000):
        model = train_markov_model(
            training_df,
            states=4,
            emitted_words=100,
            broadcast_words=broadcast_words,
            folds=4,
        )
        results.append(
            [
                row["score"]
                for row in collect_dicts(score_texts(docs_df, model).orderBy("doc_id"))
            ]
        )
    assert (
        results[0] == pytest.approx(results[1]) and results[0][0] > results[0][1] + 10
    )


def test_all_tokens_are_unknown_without_training_data(spark):
    model = train_markov_model(documents(spark, []), folds=1, iterations=0)
    assert score_texts(documents(spark, []), model).isEmpty()
    assert_rows_equal(
        score_texts(documents(spark, [(1, "a b")]), model).drop("score"),
        [(1, 3, 0, 0.0)],
    )
