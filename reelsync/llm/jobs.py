"""Jobs that apply the operators to the corpus tables in a directory. Each job is a function of ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.decontamination import find_leaks
from reelsync.llm.hidden_markov import score_texts, train_markov_model
from reelsync.llm.jaccard_join import find_similar_components
from reelsync.llm.language_id import identify_languages, train_language_model
from reelsync.llm.packing import pack_pieces
from reelsync.llm.personal_data import PII_KINDS, find_personal_data, train_tagger
from reelsync.llm.repeats import RepeatIndex
from reelsync.llm.secret_scan import ENTROPY_KIND, SECRET_FORMATS, find_secrets
from reelsync.llm.tables import in_fold, read_corpus_table, load_balanced_documents
from reelsync.llm.tokenizing import tokenize_into_pieces
from reelsync.llm.top_k import quantize, search_top_k
from reelsync.llm.toxicity import score_toxicity, train_toxicity_model


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under hidden Markov and unigram models, with a seventh held out."""
    docs = load_balanced_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_markov_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return score_texts(docs, model).select(*columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages. A fifth of the labels is held out."""
    docs = load_balanced_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A quarter of the documents is held out."""
    docs = load_balanced_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans in each document, with counts and a digest of the rule-based matches."""
    docs = load_balanced_documents(spark, data_dir)
    rule_spans, learned_spans = (
        F.filter("spans", lambda span: span["learned"] == learned)
        for learned in (False, True)
    )
    report_columns = _build_span_report_columns(F.col("spans"), rule_spans, PII_KINDS)
    return find_personal_data(docs, train_tagger(docs)).select(
        "doc_id", *report_columns, F.size(learned_spans).alias("n_added")
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return search_top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination, returning one row per document and leaked item with the passage and evidence."""
    return find_leaks(
        load_balanced_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 4096,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        load_balanced_documents(spark, data_dir), capacity, tokenizer_path
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier text, with a digest of the deduplicated text."""
    deduplicated = RepeatIndex(
        load_balanced_documents(spark, data_dir)
    ).without_repeats()
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by the group's minimum document id."""
    return find_similar_components(load_balanced_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans in each document, with counts and a digest of those that match known formats."""
    rule_spans = F.filter("secrets", lambda span: span["kind"] != ENTROPY_KIND)
    report_columns = _build_span_report_columns(
        F.col("secrets"), rule_spans, [fmt.kind for fmt in SECRET_FORMATS]
    )
    return find_secrets(load_balanced_documents(spark, data_dir)).select(
        "doc_id", *report_columns
    )


def _build_span_report_columns(
    spans: Column, rule_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def serialize(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        F.sha2(serialize(rule_spans), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
