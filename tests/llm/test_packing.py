"""Test token IDs against the reference tokenizer, bin-packing plans against their bounds, and the packing round trip."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelsync.llm.cutting_stock import (
    solve_pricing_knapsack,
    plan_bins,
    round_solution,
    solve_relaxation,
)
from reelsync.llm.packing import pack_pieces, assemble_sequences
from reelsync.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    build_encoder,
    tokenize_into_pieces,
)
from tests.compare import assert_rows_equal, collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_null_and_duplicate_ids,
)

FRAGMENTS = [
    *"aJTİΣéßйÿ.,!'s1 \n\x1c\x85\u030c\u0308\u00a0🎬",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'LL",
]


@cache
def loaded(name):
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return Tokenizer.from_str(definition), build_encoder(definition)


def reference_token_ids(text, name=DEFAULT_TOKENIZER):
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    token_ids, offsets = loaded(name)[1](pa.array(texts, pa.string()))
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_pricing_knapsack_finds_optimal_configuration():
    rng = np.random.default_rng(15)
    for _ in range(30):
        lengths, prices, available = (
            rng.choice(np.arange(1, 31), 5, replace=False),
            np.zeros(31),
            np.full(31, 3),
        )
        prices[lengths] = rng.random(5) * lengths
        expected = max(
            prices[lengths] @ counts
            for counts in product(range(4), repeat=5)
            if lengths @ counts <= 30
        )
        actual = sum(
            prices[length] * count
            for length, count in solve_pricing_knapsack(prices, available)
        )
        assert actual == pytest.approx(expected)


@given(
    st.dictionaries(
        st.integers(1, 64), st.sampled_from([1, 2, 7, 1000, 10**11]), max_size=50
    )
)
@settings(deadline=None, database=None)
def test_plan_has_exactly_one_slot_per_item(demand):
    slots = Counter()
    for configuration, num_bins in plan_bins(
        np.array([demand.get(length, 0) for length in range(65)])
    ).items():
        assert sum(length * count for length, count in configuration) <= 64
        slots.update({length: count * num_bins for length, count in configuration})
    assert slots == demand


def test_linear_program_beats_best_fit_and_is_near_lower_bound():
    lengths = np.random.default_rng(16).integers(110, 215, 30_000)
    demand = np.bincount(lengths, minlength=513)
    lower_bound = math.ceil(lengths.sum() / 512)
    best_fit_bins = round_solution(Counter(), demand, 0).total()
    assert (
        lower_bound
        <= plan_bins(demand).total()
        <= 1.01 * lower_bound
        < 0.97 * best_fit_bins
    )
    assert sum(map(int, solve_relaxation(demand).values())) > 0.95 * lower_bound


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(17)
    texts = dict(
        enumerate(
            [
                *(generate_text(rng, rng.randrange(50)) for _ in range(200)),
                *EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
            ]
        )
    )
    texts |= dict.fromkeys(range(300, 400), texts[5]) | {500: generate_text(rng, 5000)}
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, with_null_and_duplicate_ids(texts)), 64),
        64,
    )
    sequence_rows = collect_dicts(assemble_sequences(packed_df))
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in sequence_rows
    }

    tokens_by_doc = defaultdict(list)
    for row in collect_dicts(packed_df.orderBy("piece")):
        assert row["start"] == len(tokens_by_doc[row["doc_id"]]) == 64 * row["piece"]
        tokens_by_doc[row["doc_id"]] += sequences[row["sequence_id"]][
            row["offset"] : row["offset"] + row["length"]
        ]
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(text), 1] for doc_id, text in texts.items()
    }
    lengths = list(map(len, sequences.values()))
    assert sum(lengths) == sum(map(len, tokens_by_doc.values()))
    assert max(lengths) <= 64 and len(lengths) <= 1.1 * sum(lengths) / 64


def test_handles_invalid_lengths_duplicate_rows_and_empty_input(spark):
    rows = [
        (1, 0, 5, 9),
        (1, 0, 5, 9),
        (2, 0, None, 9),
        (3, 0, 0, 9),
        (None, None, 11, 9),
    ]
    packed_df = pack_pieces(
        documents(spark, rows, "doc_id long, piece int, length long, offset long"), 10
    )
    expected = [
        (1, 0, 0),
        (1, 0, 5),
        (2, None, None),
        (3, None, None),
        (None, None, None),
    ]
    assert_rows_equal(packed_df.select("doc_id", "sequence_id", "offset"), expected)
    assert pack_pieces(tokenize_into_pieces(documents(spark, []), 64), 64).isEmpty()
