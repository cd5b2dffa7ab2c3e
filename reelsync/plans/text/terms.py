"""Inverted index for all three document types, with its term dictionary and incremental updates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelsync.functions.fields import coalesce_empty_array
from reelsync.functions.terms import POSTINGS_TYPE, postings
from reelsync.functions.word_breaks import located_terms
from reelsync.model import ENTITIES, FILM, INDEXES, INT, PERSON, TEXT, struct_type
from reelsync.operators.analysis import (
    FILM_TEXT_FIELDS,
    serialize_entries,
    explode_serialized_entries,
    unpivot_film_texts,
    inverse_document_frequency,
    explode_terms,
)
from reelsync.operators.catalog import Catalog
from reelsync.operators.documents import build_documents
from reelsync.operators.frames import semi_join, repartition_if_small, union_tagged
from reelsync.operators.keyed import get_latest_per_key
from reelsync.operators.ordering import explode_with_ordinals
from reelsync.operators.relations import (
    film_members,
    get_members_with_ordinals,
    get_role_titles,
)
from reelsync.scratch import resolve_output_folder, scratch_scope, stage
from reelsync.session import run_concurrently
from reelsync.sources.parquet import read_catalog, read_repartitioned, read_table
from reelsync.sources.tables import StoredTable, publish

POSTING_KEY = ["film_id", "field", "term"]
FILM_POSTING_SCHEMA = struct_type(
    film_id=TEXT, field=TEXT, term=TEXT, positions=ArrayType(INT)
)


def term_index_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each index's term table, with term frequencies and positions per document and field."""
    catalog = read_catalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)

    def build_index(index_name: str) -> DataFrame:
        with scratch_scope(spark):
            return publish(
                build_index_postings(catalog, index_name), folder, f"terms/{index_name}"
            )

    return union_tagged("index_name", run_concurrently(spark, build_index, ENTITIES))


def term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings for every document without writing an output table."""
    catalog = read_catalog(spark, data_dir)
    return union_tagged(
        "index_name",
        run_concurrently(
            spark, lambda name: build_index_postings(catalog, name), ENTITIES
        ),
    )


def server_exact_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all terms with positions matching the search server's analyzer, and offsets for highlighting."""
    catalog = read_catalog(spark, data_dir)
    terms_by_index = run_concurrently(
        spark, lambda name: build_index_postings(catalog, name, located_terms), ENTITIES
    )
    return union_tagged("index_name", terms_by_index)


def member_term_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-member postings for each film's genre, actor, writer and director names.

    This lets a query require all its terms to match the same member. Each name is analyzed once, not once per credit.
    """

    def analyze_names(df: DataFrame) -> DataFrame:
        return df.select(
            "member_id",
            serialize_entries(postings("name"), POSTINGS_TYPE.elementType).alias(
                "terms"
            ),
        )

    with scratch_scope(spark):
        members_df = get_members_with_ordinals(
            read_catalog(spark, data_dir), analyze_names
        )
        terms_df = members_df.select("film_id", "path", "ordinal", "member_id", "terms")
        return publish(
            explode_serialized_entries(terms_df, "terms", POSTINGS_TYPE.elementType),
            output_dir,
            "member_terms",
        )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term dictionary: document frequency, total occurrences and IDF per index, field and term."""
    catalog = read_catalog(spark, data_dir)
    field_key = ["index_name", "field"]
    term_counts_df = union_tagged(
        "index_name", {name: _count_document_terms(catalog, name) for name in ENTITIES}
    )
    aggregates = F.count("*").alias("doc_count"), F.sum("frequency").alias(
        "occurrences"
    )
    stats_df = stage(term_counts_df.groupBy(*field_key, "term").agg(*aggregates))

    doc_counts_df = stats_df.filter(F.col("term").isNull()).select(
        *field_key, F.col("doc_count").alias("documents")
    )
    idf = inverse_document_frequency(F.col("documents"), F.col("doc_count"))
    # Safe to broadcast: there is only one row per declared text field.
    joined_df = stats_df.filter(F.col("term").isNotNull()).join(
        F.broadcast(doc_counts_df), field_key
    )
    return joined_df.withColumn("idf", idf).drop("documents")


def term_index_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the stored film postings and return the postings that changed.

    The first run initializes the table from the snapshot.
    """
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/film_postings",
        FILM_POSTING_SCHEMA,
        POSTING_KEY,
    )
    if not table.exists():
        table.replace(
            explode_terms(
                unpivot_film_texts(read_repartitioned(spark, data_dir, "film"))
            )
        )
    edits_df = stage(
        get_latest_film_texts(read_table(spark, data_dir, "catalog_change"))
    )
    diff_df = stage(
        diff_postings(
            semi_join(table.read(), "film_id", edits_df),
            explode_terms(unpivot_film_texts(edits_df)),
        )
    )
    is_removed = F.col("action") == "remove"
    table.upsert(diff_df.filter(~is_removed), removed=diff_df.filter(is_removed))
    return diff_df


def build_index_postings(
    catalog: Catalog, index_name: str, analyzer: Callable[..., Column] = postings
) -> DataFrame:
    """Return one row per entry that ``analyzer`` emits for an index's texts, with the text's ``(id, field, ordinal)``.

    ``ordinal`` is the text's position in an array field. Member names are analyzed once, before the join to credits.
    """
    terms = analyzer("text", is_unstemmed_field()).alias("terms")
    texts_df = _get_scalar_field_texts(catalog, index_name).select(
        "id", "field", F.lit(0).alias("ordinal"), terms
    )
    if index_name == PERSON:
        roles_df = explode_with_ordinals(
            _get_array_field_texts(catalog, PERSON)
            .groupBy("id", "field", "text")
            .count(),
            ["text"],
            ["id"],
        )
        texts_df = texts_df.union(
            roles_df.select("id", "field", "ordinal", analyzer("text"))
        )
    # inline_outer stops Spark from evaluating the analyzer a second time just to filter out empty arrays.
    postings_df = texts_df.select(
        "id", "field", "ordinal", F.inline_outer("terms")
    ).filter(F.col("term").isNotNull())
    if index_name != FILM:
        return postings_df
    entry_type = texts_df.schema["terms"].dataType.elementType

    def analyze_names(df: DataFrame) -> DataFrame:
        return df.dropna().select(
            "member_id", serialize_entries(analyzer("name"), entry_type).alias("terms")
        )

    members_df = get_members_with_ordinals(catalog, analyze_names, with_ids=False)
    members_df = members_df.select(
        "film_id", F.concat("path", F.lit("_names")).alias("field"), "ordinal", "terms"
    )
    return postings_df.union(
        explode_serialized_entries(members_df, "terms", entry_type)
    )


def is_unstemmed_field() -> Column:
    return F.col("field").isin(
        *(name for index in INDEXES.values() for name in index.unstemmed_fields)
    )


def get_latest_film_texts(changes_df: DataFrame) -> DataFrame:
    """Return the latest title and description of each film in the change log."""
    edits_df = changes_df.filter(F.col("entity") == FILM).select(
        "id", "change_id", *FILM_TEXT_FIELDS
    )
    return get_latest_per_key(edits_df, ["id"], "change_id")


def diff_postings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the postings to ``add``, ``remove`` or ``update`` to turn ``old_df`` into ``new_df``."""
    old_positions = F.col("before")
    positions = F.col("positions")
    joined_df = old_df.select(*POSTING_KEY, positions.alias("before")).join(
        new_df, POSTING_KEY, "full"
    )
    action = (
        F.when(old_positions.isNull(), "add")
        .when(positions.isNull(), "remove")
        .otherwise("update")
    )
    changed_df = joined_df.filter(~old_positions.eqNullSafe(positions))
    return changed_df.select(
        *POSTING_KEY,
        action.alias("action"),
        coalesce_empty_array(positions).alias("positions"),
    )


def _count_document_terms(catalog: Catalog, index_name: str) -> DataFrame:
    """Return ``(id, field, term, frequency)`` per document, plus a null-term marker row for each field with terms."""

    def count_terms(texts_df: DataFrame) -> DataFrame:
        postings_df = texts_df.select(
            "id",
            "field",
            F.posexplode(postings("text", is_unstemmed_field())).alias(
                "place", "posting"
            ),
        )
        terms = F.when(
            F.col("place") == 0, F.array("posting.term", F.lit(None))
        ).otherwise(F.array("posting.term"))
        return postings_df.select(
            "id", "field", F.explode(terms).alias("term"), "posting.frequency"
        )

    scalar_counts_df = count_terms(_get_scalar_field_texts(catalog, index_name))
    if (elements_df := _get_array_field_texts(catalog, index_name)) is None:
        return scalar_counts_df
    array_counts_df = (
        count_terms(elements_df)
        .groupBy("id", "field", "term")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return scalar_counts_df.unionByName(array_counts_df)


def _get_scalar_field_texts(catalog: Catalog, index_name: str) -> DataFrame:
    """Return ``(id, field, text)`` for scalar text fields. Spark prunes the joins that only other fields need."""
    index = INDEXES[index_name]
    fields = [name for name in index.text_fields if index.schema[name].dataType == TEXT]
    return repartition_if_small(
        build_documents(catalog, index_name).select("id", *fields)
    ).unpivot("id", fields, "field", "text")


def _get_array_field_texts(catalog: Catalog, index_name: str) -> DataFrame | None:
    """Read array field texts directly from the link tables, to avoid collecting a whole cast into one row."""
    if index_name == FILM:
        members_df = film_members(catalog).filter(F.col("name").isNotNull())
        elements_df = members_df.select(
            "film_id", F.concat("path", F.lit("_names")), "name"
        )
    elif index_name == PERSON:
        roles_df = semi_join(get_role_titles(catalog), "person_id", catalog.person)
        elements_df = roles_df.select("person_id", F.lit("roles"), "role")
    else:
        return None
    return elements_df.toDF("id", "field", "text")
