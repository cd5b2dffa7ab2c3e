"""Test code lengths against a reference PPM coder, and language predictions on unseen texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from reelsync.llm.language_id import identify_languages, train_language_model
from reelsync.llm.texts import TextBatch
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text

LABELLED_TEXT_SCHEMA = "lang string, text string"


def reference_bits(training_texts, text, order):
    def iter_contexts(sample):
        data = b"\xff" * order + (sample or "").encode()
        for position in range(order, len(data)):
            yield [
                data[position - depth : position] for depth in range(order, -1, -1)
            ], data[position]

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        step for sample in training_texts for step in iter_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for byte_counts in filter(None, map(context_counts.get, contexts)):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training():
    rng = random.Random(5)
    rows = [
        (language, generate_text(rng, 60, language))
        for language in SYLLABLES
        for _ in range(20)
    ]
    return [
        *rows,
        rows[0],
        (None, "unlabelled"),
        *(("en", text) for text in EDGE_CASE_TEXTS),
    ]


@pytest.mark.parametrize("order", [1, 4])
def test_code_lengths_match_reference_coder(spark, training, order):
    model = train_language_model(
        documents(spark, training, LABELLED_TEXT_SCHEMA), order
    )
    texts = [*EDGE_CASE_TEXTS, "ther schön ново qq", training[3][1]]
    for language, actual in zip(
        model.languages, model.code_lengths(TextBatch(pa.array(texts))).T, strict=True
    ):
        training_texts = [text for lang, text in training if lang == language]
        assert actual == pytest.approx(
            [reference_bits(training_texts, text, order) for text in texts]
        )


@pytest.mark.parametrize("max_cells", [900, 4_000_000])
def test_identifies_language_of_unseen_texts_regardless_of_block_size(
    spark, training, max_cells
):
    rng = random.Random(6)
    cases = [
        (language, generate_text(rng, num_words, language))
        for language in SYLLABLES
        for num_words in (8, 50)
    ]
    cases += [
        ("de", f"{generate_text(rng, 3000)} {generate_text(rng, 50_000, 'de')}"),
        cases[0],
    ]
    cases += [("und", text) for text in (None, "", "12 + 3 🎬")]
    model = train_language_model(
        documents(spark, training, LABELLED_TEXT_SCHEMA), max_cells=max_cells
    )
    predictions_df = identify_languages(
        documents(spark, cases, LABELLED_TEXT_SCHEMA), model, keep=["lang", "score"]
    )
    expected = [(language, language, float(language != "und")) for language, _ in cases]
    assert_rows_equal(predictions_df.select("lang", "lang_pred", "score"), expected)


def test_multi_block_model_scores_match_reference_coder(spark, training):
    rows = [
        *training[:20],
        *(("twin", text) for _, text in training[:20]),
        ("a", "on"),
        ("b", "an"),
        ("z", "in"),
    ]
    model = train_language_model(
        documents(spark, rows, LABELLED_TEXT_SCHEMA), max_cells=1500
    )
    texts = ["n", "on", "ther schön ново qq", training[3][1]]
    cases = [(None, text) for text in [*texts, texts[0], None, "12"]]
    predictions = identify_languages(
        documents(spark, cases), model, keep=["text", "row"]
    ).collect()
    assert Counter(row[:2] for row in predictions) == Counter(
        (text, "extra") for _, text in cases
    )
    for text, _, *result in predictions:
        if text not in texts:
            assert result == ["und", 0.0, None]
            continue
        bits = {
            language: reference_bits(
                [sample for lang, sample in rows if lang == language], text, 3
            )
            for language in model.languages
        }
        best_language = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** (bits[best_language] - code_length) for code_length in bits.values()
        )
        assert result[0] == best_language and result[1:] == pytest.approx(
            [score, bits[best_language] / len(text.encode())], rel=1e-9
        )
    assert any(block.parts > 1 for block in model.blocks) and any(
        block.end > block.first + 1 for block in model.blocks
    )


def test_breaks_ties_alphabetically_and_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "same")])
    tied_model = train_language_model(
        documents(spark, [("b", "same"), ("a", "same")], LABELLED_TEXT_SCHEMA)
    )
    assert_rows_equal(
        identify_languages(docs_df, tied_model).drop("bits_per_byte"), [(1, "a", 0.5)]
    )
    assert identify_languages(documents(spark, []), tied_model).isEmpty()
    assert_rows_equal(
        identify_languages(
            docs_df, train_language_model(documents(spark, [], LABELLED_TEXT_SCHEMA))
        ),
        [(1, "und", 0.0, None)],
    )
