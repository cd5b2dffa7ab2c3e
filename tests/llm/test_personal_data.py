"""Test format matching against reference regexes, tagger numerics, and tagger-only detections. All PII is synthetic."""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsync.llm.personal_data import (
    find_personal_data,
    find_format_spans,
    mask_personal_data,
    train_tagger,
)
from reelsync.llm.tagger import BEYOND, CORE_LENGTH, MARGIN, WINDOW, Tagger, viterbi
from tests.compare import assert_rows_equal, collect_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def luhn_sum(text):
    digits = [
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(re.findall("[0-9]", text)))
    ]
    return sum(digit - 9 * (digit > 9) for digit in digits)


def count_digits(text):
    return len(re.findall("[0-9]", text))


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda text: 16 <= count_digits(text) <= 19 and luhn_sum(text) % 10 == 0,
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= count_digits(text) <= 15),
}


FRAGMENTS = [
    *"a_.@+- (é🎬٣",
    "0",
    "1.",
    "255.",
    "256",
    "@b.c",
    "0000",
    "0" * 12,
    "+1 555",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20))
@settings(deadline=None, database=None, max_examples=1000)
def test_format_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    expected = [
        (kind, *match.span(), False)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert find_format_spans(pa.array([text, None])) == [expected, []]


def test_long_runs_take_linear_time():
    assert find_format_spans(
        pa.array(["a" * 500_000 + " @", "9" * 500_000 + ".1.1.1"])
    ) == [[], []]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(7)
    tagger = Tagger(*(param.astype(float) for param in Tagger.untrained(3, 4, 3, rng)))
    windows = rng.integers(46, 52, (3, 9))
    tags = rng.integers(3, size=(3, 9))
    loss, gradients = tagger.gradient(windows, tags)
    for name, gradient in gradients._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = tagger._replace(**{name: getattr(tagger, name) + delta})
        assert perturbed.gradient(windows, tags)[0] - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(8)
    scores = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 3, 4, 10])

    def find_best_path(emissions):
        paths = product(range(3), repeat=len(emissions))
        return max(
            paths,
            key=lambda path: emissions[range(len(emissions)), path].sum()
            + transitions[(0, *path), (*path, 0)].sum(),
        )

    expected = [
        tag
        for start, end in pairwise(offsets)
        for tag in find_best_path(scores[start:end])
    ]
    assert viterbi(scores, offsets, transitions).tolist() == expected


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(9)

    def generate_digits(count):
        return "".join(rng.choices("0123456789", k=count))

    def generate_pii():
        card_prefix = f"4{generate_digits(14)}"
        return rng.choice(
            [
                f"{generate_text(rng, 1)}.{generate_digits(2)}@mail{generate_digits(1)}.example.com",
                ".".join(str(rng.randrange(256)) for _ in range(4)),
                f"{card_prefix}{-luhn_sum(card_prefix + '0') % 10}",
                f"+1 ({generate_digits(3)}) 555-{generate_digits(4)}",
            ]
        )

    texts = [
        f"{generate_text(rng, 20)}, {generate_text(rng, 5)} {generate_pii()} {generate_text(rng, 9)}. {generate_text(rng, 20)}"
        for _ in range(800)
    ]
    return train_tagger(documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS])))


def test_skipping_high_confidence_characters_matches_full_viterbi(tagger):
    symbols = np.frombuffer(
        ("go 10.2.33.4 or 12 to a.1@b.example.com " * 30).encode()[: 3 * CORE_LENGTH],
        np.uint8,
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(symbols, MARGIN, constant_values=BEYOND), WINDOW
    )[::CORE_LENGTH]
    scores = (
        tagger.scores(windows)[MARGIN:-MARGIN]
        .transpose(2, 0, 1)
        .reshape(len(symbols), -1)
    )
    tags = tagger.tag(symbols)
    assert (
        tags.any()
        and (
            tags == viterbi(scores, np.array([0, len(symbols)]), tagger.transitions)
        ).all()
    )


def test_tagger_detects_format_variants_across_windows_without_false_positives(
    spark, tagger
):
    rng = random.Random(10)
    variants = {
        "(415) 555-0132": "phone",
        "10[.]2[.]33[.]4": "ip",
        "4111.1111.1111.1111": "card",
    }
    cases = [
        (
            f"{generate_text(rng, 200)[: CORE_LENGTH - 8]} {variant} {generate_text(rng, 9)}",
            [(kind, variant, True)],
        )
        for variant, kind in variants.items()
    ]
    cases += [
        (
            f"🎬 {generate_text(rng, 40_000)} ann@example.com",
            [("email", "ann@example.com", False)],
        )
    ]
    cases += [
        (text, [])
        for text in [
            *EDGE_CASE_TEXTS,
            "On 2020-01-05 we sold 1,200 of order 4111111111111112 for 3.50.",
        ]
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    actual = collect_dicts(
        find_personal_data(documents(spark, rows * 2), tagger).orderBy("doc_id")
    )
    assert actual[::2] == actual[1::2]
    for (text, expected), row in zip(cases, actual[::2], strict=True):
        assert [
            (span["kind"], text[span["start"] : span["end"]], span["learned"])
            for span in row["spans"]
        ] == expected


@pytest.mark.parametrize("doc_id", [5000, None])
def test_trains_tagger_when_only_one_document_contains_pii(spark, doc_id):
    rng = random.Random(28)
    rows = [
        *enumerate(generate_text(rng, 8) for _ in range(2000)),
        (doc_id, "write to ann@example.com today"),
    ]
    assert train_tagger(documents(spark, rows), max_documents=10, steps=2) is not None


def test_masking_merges_overlapping_spans_and_works_without_tagger(spark):
    assert (
        train_tagger(documents(spark, [])) is None
        and find_personal_data(documents(spark, []), None).isEmpty()
    )
    expected_by_text = {
        "é 10.0.0.1@example.com, +1 555 010 0199.": "é [EMAIL], [PHONE].",
        "": "",
        None: None,
    }
    masked_df = mask_personal_data(documents(spark, enumerate(expected_by_text)), None)
    assert_rows_equal(masked_df, enumerate(expected_by_text.values()))
