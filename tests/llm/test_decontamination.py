"""Test leak detection on injected leaks, alignment against dynamic programming, and the SVD against a dense SVD."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsync.llm.arrays import offsets_to_parent_indices
from reelsync.llm.decontamination import (
    NUM_TERMS,
    PassageVectors,
    longest_common_lengths,
    find_leaks,
    compute_idf,
    randomised_svd,
)
from reelsync.llm.texts import TextBatch
from tests.compare import assert_rows_equal, collect_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

ITEM_SCHEMA = "item_id long, text string, answer string"
sequences = st.lists(st.integers(0, 3), max_size=80)


@given(sequences, sequences)
@settings(deadline=None, database=None)
def test_longest_common_lengths_match_dynamic_programming(item, passage):
    subsequence, run = np.zeros((2, len(item) + 1, len(passage) + 1), int)
    for i, j in product(range(len(item)), range(len(passage))):
        is_match = item[i] == passage[j]
        subsequence[i + 1, j + 1] = max(
            subsequence[i, j] + is_match, subsequence[i, j + 1], subsequence[i + 1, j]
        )
        run[i + 1, j + 1] = (run[i, j] + 1) * is_match
    assert longest_common_lengths(item, passage) == (subsequence.max(), run.max())


@pytest.mark.parametrize(("rank", "block_chars"), [(128, 250_000), (12, 7000)])
def test_finds_verbatim_reworded_and_partial_leaks_without_false_positives(
    spark, rank, block_chars
):
    rng = random.Random(13)
    items = [
        generate_text(rng, num_words).split()
        for num_words in (12, 30, 40, 60, 300, 30, 25, *[35] * 30)
    ]

    def reword(words, interval):
        return " ".join(
            "other" if i % interval == 1 else word for i, word in enumerate(words)
        )

    injected = {
        0: " ".join(items[0]),
        1: "!! ".join(items[1]).upper(),
        2: reword(items[2], 4),
        3: " ".join(items[3][10:35]),
        4: " ".join(items[4]),
        5: f"{reword(items[5], 2)} so it is Forty Two",
    }
    leaks = [
        (item_id, f"🎬 {generate_text(rng, 70)} {text} {generate_text(rng, 50)}")
        for item_id, text in injected.items()
    ]
    leaks += [(0, injected[0]), (0, f"{generate_text(rng, 50_000)} {injected[0]}")]
    leaks += [
        (
            6,
            f"{generate_text(rng, rng.randrange(90))} {' '.join(items[6])} {generate_text(rng, 40)}",
        )
        for _ in range(100)
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        reword(items[5], 2),
        " ".join(sorted(items[7])),
        *(generate_text(rng, 150) for _ in range(200)),
    ]
    texts = [*(text for _, text in leaks), *clean_texts]
    benchmark = [
        (item_id, " ".join(words), {5: "forty-two"}.get(item_id))
        for item_id, words in enumerate(items)
    ]
    benchmark = documents(
        spark,
        [*benchmark, (90, None, None), (91, "...", "x"), (None, "unused words", None)],
        ITEM_SCHEMA,
    )

    docs_df = documents(spark, [*enumerate(texts), (0, texts[0])])
    leaks_df = find_leaks(docs_df, benchmark, rank=rank, block_chars=block_chars)
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"),
        [(0, 0), *((doc_id, leak[0]) for doc_id, leak in enumerate(leaks))],
    )
    for row in collect_dicts(leaks_df.filter("item_id = 0")):
        assert injected[0] in texts[row["doc_id"]][row["start"] : row["end"]]


def test_finds_every_thirteen_word_excerpt_regardless_of_cosine_similarity(spark):
    rng = random.Random(27)
    items = [generate_text(rng, num_words).split() for num_words in [60, 100, 400] * 10]
    texts, expected = [], []
    for doc_id, (item_id, length) in enumerate(
        product(range(len(items)), [12, 13, 13, 13, 14, 15, 17, 20])
    ):
        start = rng.randint(0, len(items[item_id]) - length)
        excerpt = " ".join(items[item_id][start : start + length])
        prefix, suffix = (
            generate_text(rng, rng.choice([0, rng.randrange(40, 100)]), "de")
            for _ in range(2)
        )
        texts.append(f"{prefix} {excerpt} {suffix}")
        expected += [(doc_id, item_id, length)] * (length >= 13)
    benchmark_df = documents(
        spark,
        [(item_id, " ".join(words), None) for item_id, words in enumerate(items)],
        ITEM_SCHEMA,
    )
    docs_df = documents(
        spark, enumerate([*texts, *(generate_text(rng, 1000) for _ in range(300))])
    )
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert leaks_df.count() == len(expected)
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "run"), expected)
    assert not leaks_df.filter("cosine < 0.15").isEmpty()


def test_randomised_svd_basis_is_orthonormal_and_near_optimal(spark):
    rng = random.Random(14)
    corpus = [generate_text(rng, 100) for _ in range(60)]
    benchmark = [generate_text(rng, 20) for _ in range(10)] * 2
    texts_df = documents(spark, enumerate(corpus)).select("text")
    idf = compute_idf(texts_df)
    passages, items = (
        PassageVectors.of(TextBatch(pa.array(texts)).plain_words(), idf)
        for texts in (corpus, benchmark)
    )
    terms = np.unique(items.terms)
    term_to_column = np.full(NUM_TERMS, -1)
    term_to_column[terms] = range(len(terms))

    def to_dense(vectors):
        matrix = np.zeros((len(vectors.owners), len(terms) + 1))
        matrix[
            offsets_to_parent_indices(vectors.offsets), term_to_column[vectors.terms]
        ] = vectors.weights
        return matrix[:, :-1] / len(vectors.owners) ** 0.5

    matrix = np.vstack([to_dense(passages), to_dense(items)])
    basis = randomised_svd(texts_df, items, idf, term_to_column, 6)
    assert np.allclose(basis.T @ basis, np.eye(6), atol=1e-5)
    assert np.linalg.norm(matrix @ basis) > 0.99 * np.linalg.norm(
        np.linalg.svdvals(matrix)[:6]
    )


def test_finds_very_long_item_and_ignores_very_short_item(spark):
    long_text = generate_text(random.Random(25), 6000)
    benchmark_df = documents(
        spark, [(1, long_text, None), (2, "yes or no", None)], ITEM_SCHEMA
    )
    leaks_df = find_leaks(
        documents(spark, [(7, long_text[10_000:20_000]), (8, "Yes or no?")]),
        benchmark_df,
    )
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "overlap"), [(7, 1, 1.0)])


def test_empty_tables_have_no_leaks(spark):
    assert find_leaks(
        documents(spark, []), documents(spark, [(1, "some item", None)], ITEM_SCHEMA)
    ).isEmpty()
    assert find_leaks(
        documents(spark, [(1, "some text")]),
        documents(spark, [], "item_id long, text string"),
    ).isEmpty()
    assert find_leaks(
        documents(spark, [(1, None)]),
        documents(spark, [(1, "some item", None)], ITEM_SCHEMA),
    ).isEmpty()
