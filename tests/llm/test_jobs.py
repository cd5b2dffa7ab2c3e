"""Test the jobs on the sample tables, reusing the pure-Python references from the operator tests."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelsync.llm import jobs
from reelsync.llm.__main__ import main
from reelsync.llm.personal_data import PII_KINDS, find_format_spans
from tests.compare import assert_rows_equal, collect_dicts
from tests.llm.test_hidden_markov import tokenize
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_top_k import reference_top_k


def read_column_by_id(data_dir, table, key, value_column):
    return {
        row[key]: row[value_column]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "doc_id", "text")


def build_span_report(doc_id, spans, kinds):
    serialized = ",".join(":".join(map(str, span[:3])) for span in spans)
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


def test_language_model_scores(spark, sample_dir, texts):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    rows = collect_dicts(jobs.language_model_scores(spark, sample_dir))
    assert len(rows) == len(texts) and {row["train_tokens"] for row in rows} == {
        counts.total()
    }
    assert {row["doc_id"] for row in rows if row["held_out"]} == held_out_ids
    assert all(
        row["n_known"]
        == sum(token in counts for token in tokenize(texts[row["doc_id"]]))
        for row in rows
    )
    assert sum(
        row["score"] > row["base_score"] for row in rows if row["held_out"]
    ) > 0.9 * len(held_out_ids)


def test_span_reports(spark, sample_dir, texts, tmp_path):
    format_spans = find_format_spans(
        pq.read_table(f"{sample_dir}/documents.parquet")["text"].combine_chunks()
    )
    expected = [
        build_span_report(doc_id, spans, PII_KINDS)[:-1]
        for doc_id, spans in zip(texts, format_spans, strict=True)
    ]
    assert_rows_equal(
        jobs.personal_data_spans(spark, sample_dir).drop("spans", "n_added"), expected
    )

    main(["secret_spans", sample_dir, "--result", f"{tmp_path}/secrets"])
    expected = [
        build_span_report(doc_id, reference_spans(text), ["assign", "access", "hex"])
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/secrets"), expected)


def test_nearest_vectors(spark, sample_dir):
    embeddings = read_column_by_id(sample_dir, "embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in embeddings.items()
    }
    assert_rows_equal(
        jobs.nearest_vectors(spark, sample_dir),
        reference_top_k(vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5),
    )


def test_benchmark_leaks(spark, sample_dir, texts):
    items = read_column_by_id(sample_dir, "benchmark", "item_id", "text")
    verbatim_leaks = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    detected_leaks = {
        (row["doc_id"], row["item_id"])
        for row in collect_dicts(jobs.benchmark_leaks(spark, sample_dir))
    }
    assert (
        verbatim_leaks
        and verbatim_leaks <= detected_leaks
        and len(detected_leaks) < 1.5 * len(verbatim_leaks)
    )


def test_packed_pieces(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array([*reference_token_ids(text), 1], "<u4")
        pieces = enumerate(np.split(token_ids, range(4096, len(token_ids), 4096)))
        expected += [
            (doc_id, index, 4096 * index, len(piece), zlib.crc32(piece))
            for index, piece in pieces
        ]
    packed_df = jobs.packed_pieces(spark, sample_dir)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        packed_df.select("sequence_id").distinct().count()
        <= sum(row[3] for row in expected) / 4096 + 2
    )


def test_repeat_removal(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, removed_spans, deduplicated in reference_remove_repeats(
            texts, 100
        )
    ]
    assert_rows_equal(jobs.repeat_removal(spark, sample_dir), expected)
