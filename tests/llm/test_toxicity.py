"""Test maximal segments against a recursive reference implementation, and toxicity scores on held-out documents."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsync.llm.arrays import lengths_to_offsets
from reelsync.llm.toxicity import (
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import create_dataframe, collect_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Made-up insults.
TOXIC_WORDS = ["grobnik", "Snarfle", "дурбак", "zorp"]
LABEL_SCHEMA = "doc_id long, toxic int"


def reference_segments(scores, start, end):
    """Find the segment with the highest positive sum (shortest on ties), then recurse to its left and right."""
    candidates = [
        (sum(scores[left:right]), left - right, left, right)
        for left, right in combinations(range(start, end + 1), 2)
    ]
    if not candidates or max(candidates)[0] <= 0:
        return []
    score, _, left, right = max(candidates)
    return [
        *reference_segments(scores, start, left),
        (left, right - 1, score),
        *reference_segments(scores, right, end),
    ]


@given(st.lists(st.lists(st.integers(-5, 4), max_size=14), min_size=1, max_size=3))
@settings(deadline=None, database=None, max_examples=400)
def test_maximal_segments_match_reference(sequences):
    scores = sum(sequences, [])
    offsets = lengths_to_offsets(list(map(len, sequences)))
    expected = [
        (row, *segment)
        for row in range(len(sequences))
        for segment in reference_segments(scores, *offsets[row : row + 2])
    ]
    assert (
        list(zip(*find_maximal_segments(np.array(scores, float), offsets), strict=True))
        == expected
    )


def test_classifies_held_out_documents_and_locates_toxic_passages(spark):
    rng = random.Random(4)

    def generate_document(is_toxic):
        words = generate_text(rng, rng.randint(30, 200)).split() + rng.choices(
            TOXIC_WORDS, k=4 * is_toxic
        )
        return " ".join(rng.sample(words, len(words)))

    # Many near-duplicates of a toxic document must not cause its benign words to be scored as toxic.
    benign_text = generate_text(rng, 150, "de")
    training_examples = [
        (i % 5 == 0, generate_document(i % 5 == 0)) for i in range(500)
    ]
    training_examples += [
        (True, f"{benign_text} zorp zorp copy{i}") for i in range(200)
    ]
    training_examples += [(False, None), (None, "zorp")]
    labels = [
        (doc_id, is_toxic if is_toxic is None else int(is_toxic))
        for doc_id, (is_toxic, _) in enumerate(training_examples)
    ]
    training_df = documents(spark, enumerate(text for _, text in training_examples))
    model = train_toxicity_model(
        training_df,
        create_dataframe(
            spark, [*labels, labels[0], (None, 1), (9999, 1)], LABEL_SCHEMA
        ),
    )

    toxic_passage = "ZORP, дурбак: snarfle grobnik"
    long_text = f"🎬 {generate_text(rng, 30_000)} {toxic_passage}! {generate_text(rng, 30_000)} {toxic_passage}"
    cases = [
        (True, long_text),
        (False, benign_text),
        (False, generate_text(rng, 60_000)),
        *((False, text) for text in EDGE_CASE_TEXTS),
    ]
    cases += [
        (is_toxic, generate_document(is_toxic)) for is_toxic in (True, False) * 40
    ]
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    predictions = collect_dicts(
        score_toxicity(documents(spark, rows * 2), model).orderBy("doc_id")
    )
    assert predictions[::2] == predictions[1::2] and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert [row["score"] >= 0.5 for row in predictions[::2]] == [
        is_toxic for is_toxic, _ in cases
    ]
    assert [
        long_text[passage["start"] : passage["end"]]
        for passage in predictions[0]["passages"]
    ] == [toxic_passage] * 2


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity_model(
        documents(spark, []), create_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert (
        0
        < score_toxicity(documents(spark, [(None, "zorp")]), model).first().score
        < 0.5
    )
