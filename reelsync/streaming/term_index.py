"""Incrementally update the film term dictionary from a stream of edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.terms import POSTINGS_TYPE, postings
from reelsync.model import LONG, TEXT, struct_type
from reelsync.operators.analysis import FILM_TEXT_FIELDS
from reelsync.operators.frames import semi_join, union_all
from reelsync.operators.keyed import filter_newer_rows
from reelsync.plans.text.terms import get_latest_film_texts
from reelsync.scratch import resolve_output_folder, stage
from reelsync.sources.parquet import read_repartitioned
from reelsync.sources.tables import StoredTable
from reelsync.streaming.runner import replay_log, run_available_now

TERM_KEY = ["field", "term"]
FILM_TERMS_SCHEMA = struct_type(
    id=TEXT, change_id=LONG, **dict.fromkeys(FILM_TEXT_FIELDS, POSTINGS_TYPE)
)
TERM_COUNTS_SCHEMA = struct_type(
    field=TEXT, term=TEXT, doc_count=LONG, occurrences=LONG
)


class TermIndex:
    """Maintains each film's postings and the additive counts that make up the term dictionary.

    An edit subtracts the film's stored terms and adds its new ones. Only the net delta is written.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.films = StoredTable(
            spark, f"{state_dir}/film_terms", FILM_TERMS_SCHEMA, ["id"]
        )
        self.counts = StoredTable(
            spark,
            f"{state_dir}/term_counts",
            TERM_COUNTS_SCHEMA,
            additive=["doc_count", "occurrences"],
        )

    def initialize(self, films_df: DataFrame) -> None:
        """Index a snapshot of the film table, unless the index is already initialized."""
        if not self.counts.exists():
            stored_df = self.films.replace(
                _extract_postings(
                    films_df.withColumn("change_id", F.lit(None).cast(LONG))
                )
            )
            self.counts.replace(
                _aggregate_term_counts(_signed_term_counts(stored_df, 1))
            )

    def apply(self, changes_df: DataFrame, label: str) -> None:
        stored_df = self.films.read()
        edited_df = stage(
            _extract_postings(
                filter_newer_rows(
                    get_latest_film_texts(changes_df), stored_df, ["id"], "change_id"
                )
            )
        )
        deltas_df = _aggregate_term_counts(
            union_all(
                [
                    _signed_term_counts(edited_df, 1),
                    _signed_term_counts(semi_join(stored_df, "id", edited_df), -1),
                ]
            )
        )
        # Write the counts first, with the label, so a replay after a failure between the writes applies them only once.
        self.counts.append(deltas_df, label)
        self.films.upsert(edited_df)

    def dictionary(self) -> DataFrame:
        """Return the current document frequency and total occurrences per field and term."""
        return _aggregate_term_counts(self.counts.read())


def streaming_term_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all films, stream the edit log into that index, and return the term dictionary."""
    work_dir = resolve_output_folder(spark, output_dir)
    job = TermIndex(spark, work_dir)
    job.initialize(read_repartitioned(spark, data_dir, "film"))
    run_available_now(
        replay_log(spark, data_dir, "catalog_change", work_dir), job.apply, work_dir
    )
    return job.dictionary()


def _extract_postings(films_df: DataFrame) -> DataFrame:
    return films_df.select(
        "id", "change_id", *(postings(field).alias(field) for field in FILM_TEXT_FIELDS)
    )


def _signed_term_counts(films_df: DataFrame, sign: int) -> DataFrame:
    postings_df = films_df.unpivot(
        [], list(FILM_TEXT_FIELDS), "field", "postings"
    ).select("field", F.inline("postings"))
    return postings_df.select(
        *TERM_KEY,
        F.lit(sign).alias("doc_count"),
        (sign * F.col("frequency")).alias("occurrences"),
    )


def _aggregate_term_counts(counts_df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("doc_count", "occurrences"))
    return (
        counts_df.groupBy(*TERM_KEY)
        .agg(*sums)
        .filter("doc_count != 0 OR occurrences != 0")
    )
