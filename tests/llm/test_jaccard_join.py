"""Test connected components and similar pairs against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from reelsync.llm import jaccard_join
from reelsync.llm.jaccard_join import (
    SimilarityConfig,
    find_similar_components,
    find_similar_pairs,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_null_and_duplicate_ids,
)


def reference_sets(texts, similarity):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + similarity.words]) for start in starts
        }
    return shingles


def reference_components(texts, similarity):
    shingles, components = reference_sets(texts, similarity), {
        doc_id: {doc_id} for doc_id in texts
    }
    for a, b in combinations(texts, 2):
        union = (
            len(shingles[a])
            + len(shingles[b])
            - (intersection := len(shingles[a] & shingles[b]))
        )
        if (
            b not in components[a]
            and intersection
            and 100 * intersection >= similarity.percent * union
        ):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(20)
    base_words = generate_text(rng, 100).split()
    chain_words = [f"w{i}" for i in range(200)]
    shared_prefix = generate_text(rng, 40)

    def make_near_duplicate(num_edits):
        edit_positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            rng.choice("xy") if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    threshold_words = [f"e{i}" for i in range(15)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\tC",
        "a b c",
        "a b",
        "É",
        "é",
        "z " * 9,
        "z " * 5,
        "z " * 4,
    ]
    texts += [
        " ".join(threshold_words[:14]),
        " ".join(threshold_words[:12]),
        " ".join(threshold_words[3:]),
        *[generate_text(rng, 30)] * 30,
    ]
    texts += [make_near_duplicate(rng.randint(1, 4)) for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 5)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(3, 40))}" for _ in range(60)
    ]
    texts += [
        long_text := generate_text(rng, 8000),
        f"{generate_text(rng, 500)} {long_text}",
        f"{long_text[:20_000]} {generate_text(rng, 4000)}",
    ]
    # These pairs straddle a boundary between size classes.
    for size in (4, 7, 13, 52, 63, 1700):
        words = [f"s{size}_{i}" for i in range(size * 5 // 4 + 4)]
        texts += [" ".join(words), " ".join(words[: size + 4])]
    return dict(zip(rng.sample(range(-50, 900), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("similarity", "last_step"),
    [(SimilarityConfig(), 2000), (SimilarityConfig(2, 90, 1), 10)],
)
def test_components_match_reference_for_chains_clusters_duplicates_and_threshold_pairs(
    spark, monkeypatch, texts, similarity, last_step
):
    monkeypatch.setattr(jaccard_join, "LAST_STEP_COMPARISONS", last_step)
    components_df = find_similar_components(
        documents(spark, with_null_and_duplicate_ids(texts)), similarity
    )
    assert_rows_equal(components_df, reference_components(texts, similarity))


def test_lists_each_pair_once_and_counts_duplicates(spark, as_on_a_cluster, texts):
    shingles = reference_sets(texts, SimilarityConfig())
    canonical_ids = {
        a: min(
            b
            for b in shingles
            if b == a or (shingles[a] and shingles[a] == shingles[b])
        )
        for a in shingles
    }
    degrees = dict.fromkeys(shingles, 0)
    expected_pairs = []
    for a, b in combinations(sorted(shingles), 2):
        union = (
            len(shingles[a])
            + len(shingles[b])
            - (intersection := len(shingles[a] & shingles[b]))
        )
        if intersection and 100 * intersection >= 80 * union:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if (canonical_ids[a], canonical_ids[b]) == (a, b):
                expected_pairs.append((a, b, intersection / union))

    result = find_similar_pairs(documents(spark, with_null_and_duplicate_ids(texts)))
    assert_rows_equal(result.pairs, expected_pairs)
    assert_rows_equal(
        result.counts(),
        [
            (doc_id, len(shingles[doc_id]), canonical_ids[doc_id], degrees[doc_id])
            for doc_id in shingles
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_components(documents(spark, [])).isEmpty()
    result = find_similar_pairs(documents(spark, []))
    assert result.pairs.isEmpty() and result.counts().isEmpty()
