"""Test the threshold-based top-k search against brute-force pairwise scoring."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsync.llm.top_k import quantize, search_top_k, sufficient_entries
from tests.compare import assert_rows_equal, create_dataframe
from tests.llm.corpus import documents

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            (-score, vec_id) for vec_id, score in scores.items() if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(("slices", "shard_rows"), [(2, 8192), (3, 40)])
def test_search_handles_ties_duplicates_and_edge_case_vectors(
    spark, slices, shard_rows
):
    rng = random.Random(11)
    vectors = {
        vec_id: [rng.randint(-4, 4) for _ in range(7)] for vec_id in range(-20, 280)
    }
    vectors |= dict.fromkeys(range(0, 280, 3), vectors[1]) | {
        10: [0] * 7,
        20: [],
        40: [-9, 2],
        50: [2**28 + 1] * 7,
    }
    vectors[70] = [2**28 + 3] * 7
    invalid_rows = [
        (300, None),
        (310, [1, None]),
        (None, [9] * 7),
        (320, [2**40]),
        (1, vectors[1]),
        (1, [-99]),
    ]
    vectors_df = documents(spark, [*vectors.items(), *invalid_rows], VECTOR_SCHEMA)
    result_df = search_top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        slices,
        shard_rows,
        block_rows=12,
    )
    assert_rows_equal(result_df, reference_top_k(vectors, range(-20, 280, 10), 5))


@pytest.mark.parametrize(
    "vectors", [{}, {0: [1]}, {0: [1, 2], 1: [-3, -4], 2: [-1, 0]}]
)
def test_search_handles_fewer_than_k_vectors(spark, vectors):
    vectors_df = documents(spark, vectors.items(), VECTOR_SCHEMA)
    assert_rows_equal(
        search_top_k(vectors_df, vectors_df, 5), reference_top_k(vectors, vectors, 5)
    )


def test_threshold_pruning_keeps_all_top_k_entries_with_few_false_positives():
    partial_scores = (
        np.random.default_rng(12).normal(0, 100, (2, 4, 5000)).astype(np.int64)
    )
    cutoffs = np.sort(partial_scores.sum(axis=0))[:, -5]
    candidates = set(zip(*sufficient_entries(partial_scores, cutoffs), strict=True))
    assert (
        set(
            zip(
                *np.nonzero(partial_scores.sum(axis=0) >= cutoffs[:, None]), strict=True
            )
        )
        <= candidates
        and len(candidates) < 1000
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_or_overflowing_values(
    spark,
):
    df = create_dataframe(
        spark,
        [([0.5, -0.001, math.nan, -math.inf, None, 1e30],)],
        "embedding array<float>",
    )
    assert_rows_equal(
        df.select(quantize(F.col("embedding"), 256)),
        [([128, -1, None, None, None, None],)],
    )
