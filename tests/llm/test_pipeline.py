"""Test the pipeline stages in order on a corpus with injected cases, and the job output columns. All data is synthetic."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest

import corpus_pipeline
from reelsync.llm import jobs
from reelsync.scratch import stage
from tests.compare import create_dataframe, collect_dicts
from tests.llm.corpus import documents, generate_text
from tests.llm.test_packing import reference_token_ids

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(random.Random(23), 30)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    create_dataframe(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    create_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def test_each_stage_makes_only_expected_changes(spark, corpus_dir):
    rng = random.Random(24)
    texts = {doc_id: generate_text(rng, 80) for doc_id in range(10, 40)} | {
        9: generate_text(rng, 6000),
        4: generate_text(rng, 20, "ru"),
    }
    texts |= {
        1: None,
        2: "",
        3: "12 + 3",
        41: texts[10],
        42: f"{texts[11]} more",
        43: f"{generate_text(rng, 60)} {BENCHMARK_TEXT}",
    }
    texts[44] = f"{generate_text(rng, 30)} ann@example.com {generate_text(rng, 30)}"
    unlabelled = {4: None, 12: None}
    rows = [
        (doc_id, text, unlabelled.get(doc_id, "en"), None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = input_df = documents(spark, [*rows, rows[3]], DOCUMENT_SCHEMA)

    for (_, stage_fn), dropped_ids in zip(
        corpus_pipeline.STAGES, [(1, 2, 3, 4), (41, 42), (43,), ()], strict=False
    ):
        docs_df = stage(stage_fn(spark, docs_df, corpus_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs_df.dtypes == input_df.dtypes and {
            row["doc_id"] for row in collect_dicts(docs_df)
        } == set(texts)
    texts[44] = texts[44].replace("ann@example.com", "[EMAIL]")
    actual = [
        (row["doc_id"], row["text"], row["lang"], row["n_chars"], row["score"])
        for row in collect_dicts(docs_df)
    ]
    assert sorted(actual) == sorted(
        (doc_id, text, "en", len(text), "extra") for doc_id, text in texts.items()
    )

    token_bytes = dict.fromkeys(texts, b"")
    for row in collect_dicts(
        corpus_pipeline.pack_into_sequences(spark, docs_df, corpus_dir).orderBy("piece")
    ):
        token_bytes[row["doc_id"]] += row["ids"]
    assert all(
        np.frombuffer(token_bytes[doc_id], "<u4").tolist()
        == [*reference_token_ids(text), 1]
        for doc_id, text in texts.items()
    )


def test_language_filter_keeps_clean_documents_with_a_hundred_languages(
    spark, corpus_dir
):
    # Synthetic corpus: one language with a large alphabet, plus 99 spurious labels with one line of noise each.
    rng = random.Random(26)
    letters = [*string.ascii_lowercase * 6, *map(chr, range(0x100, 0x2B0))]
    words = ["".join(rng.choices(letters, k=5)) for _ in range(400)]
    labelled = [(" ".join(rng.choices(words, k=80)), "main") for _ in range(100)]
    noise_chars = string.ascii_uppercase + string.digits + string.punctuation
    labelled += [
        ("".join(rng.choices(noise_chars, k=125)), f"stray{i}") for i in range(99)
    ]
    docs_df = documents(
        spark,
        [(doc_id, *row, None, None) for doc_id, row in enumerate(labelled)],
        DOCUMENT_SCHEMA,
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, corpus_dir)
    assert filtered_df.filter(
        "lang = 'main'"
    ).count() == 100 and filtered_df.count() == len(labelled)


@pytest.mark.parametrize(
    ("number", "kept"),
    [*enumerate([[], [1, 2], [None, 1, 2, 2], [None, 1, 2, 2], [1, 2]])],
)
def test_stage_handles_input_with_only_null_and_empty_texts(
    spark, corpus_dir, number, kept
):
    rows = [(None,) * 5, (1, *(None,) * 4), *[(2, "", None, None, None)] * 2]
    result_df = corpus_pipeline.STAGES[number][1](
        spark, documents(spark, rows, DOCUMENT_SCHEMA), corpus_dir
    )
    assert [row["doc_id"] for row in collect_dicts(result_df.orderBy("doc_id"))] == kept


@pytest.mark.parametrize(
    "function", [function for _, function in corpus_pipeline.STAGES[:-1]]
)
def test_extra_columns_pass_through_regardless_of_name(spark, corpus_dir, function):
    schema = f"{DOCUMENT_SCHEMA}, `meta.url` string, `a``b` string, rest string, before string, row string, count string"
    docs_df = create_dataframe(
        spark, [(1, "one two one two", "en", None, 15, *"uvwxyz")] * 2, schema
    )
    result_df = function(spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes and set(result_df.collect()) == set(
        docs_df.collect()
    )


def test_empty_corpus_produces_no_pieces(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()


def test_held_out_accuracy_on_the_sample(spark, sample_dir):
    def compute_accuracy(predictions_df, table, condition):
        labels_df = spark.read.parquet(f"{sample_dir}/{table}.parquet")
        return (
            predictions_df.filter("held_out")
            .join(labels_df, "doc_id")
            .selectExpr(f"avg(int({condition}))")
            .first()[0]
        )

    assert (
        compute_accuracy(
            jobs.document_languages(spark, sample_dir), "documents", "lang = lang_pred"
        )
        > 0.98
    )
    assert (
        compute_accuracy(
            jobs.toxicity_scores(spark, sample_dir), "labels", "toxic = predicted"
        )
        > 0.9
    )
