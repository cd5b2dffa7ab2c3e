"""Test the vectorized text helpers against pure Python reference implementations."""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsync.llm.arrays import (
    TimeMajorLayout,
    cut,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from reelsync.llm.tables import (
    SHUFFLE_CLEANUP,
    bounded_sample,
    freeing_shuffles,
    collect_top_by_weight,
    deduplicate_by_key,
    sum_over_partitions,
)
from reelsync.llm.texts import TextBatch
from tests.compare import assert_rows_equal, collect_sorted_tuples
from tests.llm.corpus import documents, with_null_and_duplicate_ids

batches = st.lists(
    st.none() | st.text("aAbB9é É\t\n.,«Жж映🎬\x00", max_size=40),
    min_size=1,
    max_size=6,
)


def assert_same_partition(hashes, words):
    assert (
        len(set(hashes.tolist()))
        == len(set(words))
        == len(set(zip(hashes.tolist(), words, strict=True)))
    )


@given(batches)
@settings(deadline=None, database=None)
def test_whitespace_tokenization_matches_reference(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in texts
    ]
    words = TextBatch(pa.array(["sliced off", *texts], pa.string())[1:]).spaced_words()
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert_same_partition(words.hashes, sum(expected, []))


@given(batches)
@settings(deadline=None, database=None)
def test_alphanumeric_tokens_and_spans_match_reference(texts):
    expected = [
        "".join(run)
        for text in texts
        for is_alnum, run in groupby(text or "", str.isalnum)
        if is_alnum
    ]
    batch = TextBatch(pa.array(texts, pa.string()))
    words = batch.plain_words()
    row_indices = offsets_to_parent_indices(words.offsets)
    spans = zip(
        row_indices,
        batch.code_points(row_indices, words.starts),
        batch.code_points(row_indices, words.ends),
        strict=True,
    )
    assert [texts[row_index][start:end] for row_index, start, end in spans] == expected
    assert_same_partition(words.hashes, [word.lower() for word in expected])


def test_chunking_and_time_major_layout():
    offsets, parent_indices = cut(lengths_to_offsets([5, 0, 2]), 3)
    assert (offsets.tolist(), parent_indices.tolist()) == ([0, 3, 5, 7], [0, 0, 2])
    layout = TimeMajorLayout(offsets)
    assert [layout.source[step].tolist() for step in layout.steps] == [
        [0, 3, 5],
        [1, 4, 6],
        [2],
    ]


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    texts = {1: "b", 2: None, 3: ""}
    deduplicated_df = deduplicate_by_key(
        documents(spark, [*with_null_and_duplicate_ids(texts), (2, None)])
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), texts.items())


def test_sample_and_top_k_are_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        collect_sorted_tuples(
            bounded_sample(spark.range(0, 5000, 1, num_partitions), 40)
        )
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 40
    )
    top_rows = collect_top_by_weight(
        spark.range(1000).selectExpr("id", "1 + id % 100 AS n"), "n", 12
    )
    assert top_rows["id"].to_pylist() == [*range(99, 1000, 100), 98, 198]


def test_shuffle_cleanup_config_is_reset_on_context_exit(spark):
    with freeing_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None


def test_arrays_are_summed_over_partitions(spark):
    def accumulate_counts(record_batches, acc):
        for batch in record_batches:
            np.add.at(acc.ravel(), batch["id"].to_numpy() % acc.size, 1)

    assert (
        sum_over_partitions(spark.range(0, 20_000, 1, 3), accumulate_counts, (2, 5000))
        == 2
    ).all()
