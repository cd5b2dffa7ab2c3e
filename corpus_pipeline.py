"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but
the last preserve their input columns. ``run`` materializes each result as Parquet and reads it back for the next
stage, so losing an executor only requires recomputing the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.decontamination import find_leaks
from reelsync.llm.jaccard_join import find_similar_components
from reelsync.llm.language_id import (
    UNDETERMINED,
    UNIFORM_BITS,
    identify_languages,
    train_language_model,
)
from reelsync.llm.packing import pack_pieces
from reelsync.llm.personal_data import mask_personal_data, train_tagger
from reelsync.llm.tables import deduplicate_by_key, read_corpus_table
from reelsync.llm.tokenizing import tokenize_into_pieces
from reelsync.operators.frames import repartition_if_small
from reelsync.scratch import stage

MIN_LANGUAGE_SCORE = 0.5
# Below this length, a few rare bytes can make a text incompressible even under its own language's model.
MIN_FOREIGN_TEXT_LENGTH = 32
TOKENS_PER_SEQUENCE = 4096


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, score below ``MIN_LANGUAGE_SCORE``, or that no language model compresses.

    The model is trained on the ``lang`` labels, and null labels are filled with the prediction. If no document is
    labeled, all documents containing a letter are kept. Duplicate rows are preserved, and other columns pass through.
    """
    model = train_language_model(repartition_if_small(docs))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        _nest_passthrough_columns(docs), model, keep=["rest", "text"]
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    is_foreign = (F.col("bits_per_byte") >= UNIFORM_BITS) & (
        F.octet_length("text") >= MIN_FOREIGN_TEXT_LENGTH
    )
    accepted_docs = predictions.filter(is_confident & ~is_foreign)
    rest_with_lang = F.col("rest").withField(
        "lang", F.coalesce("rest.lang", "lang_pred")
    )
    return _restore_columns(accepted_docs.withColumn("rest", rest_with_lang), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near duplicates.

    Texts without words never match and are kept. Rows with a null id are dropped, and rows that share an id are
    deduplicated to the one with the maximum text. Other columns pass through.
    """
    duplicates = find_similar_components(repartition_if_small(docs)).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return _exclude_documents(deduplicate_by_key(docs), duplicates)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table.

    Null and empty texts are kept. Rows that share an id, including a null id, are kept or dropped together.
    Other columns pass through.
    """
    return _exclude_documents(
        docs,
        find_leaks(
            repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
        ),
    )


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace email addresses, IP addresses, card numbers and phone numbers with placeholders, and update ``n_chars``.

    No rows are dropped, and null and empty texts are unchanged. Other columns pass through.
    """
    docs_with_length = _nest_passthrough_columns(docs).withColumn(
        "before", F.length("text")
    )
    masked = mask_personal_data(
        docs_with_length,
        train_tagger(repartition_if_small(docs)),
        keep=["rest", "before"],
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.length("text") != F.col("before"), F.length("text")
        ).otherwise(F.col("rest.n_chars"))
        masked = masked.withColumn("rest", F.col("rest").withField("n_chars", n_chars))
    return _restore_columns(masked, docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a sequence and an offset.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids)``.

    Packing uses only the piece lengths, and the texts are then retokenized, which is cheaper than storing and sorting
    the token ids. A null or empty text produces only the end token. Rows with a null id are dropped, rows that share
    an id are deduplicated to the one with the maximum text, and other columns are ignored. Use ``assemble_sequences``
    to concatenate the pieces of each sequence.
    """
    pieces = tokenize_into_pieces(repartition_if_small(docs), TOKENS_PER_SEQUENCE)
    placements = stage(
        pack_pieces(
            pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
            TOKENS_PER_SEQUENCE,
        )
    )
    return placements.join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private_details),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a ``rest`` struct to avoid name collisions with operator columns."""
    return repartition_if_small(docs).select(
        "text", F.struct("*").dropFields("text").alias("rest")
    )


def _restore_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Restore the columns of ``original_df``. Names are quoted so that dots are not parsed as field access."""
    return df.select("text", "rest.*").select(
        *(f"`{name.replace('`', '``')}`" for name in original_df.columns)
    )


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. Staging the ids lets Spark broadcast a small set instead of shuffling the text."""
    excluded_ids = stage(excluded_docs.select("doc_id").distinct())
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )
