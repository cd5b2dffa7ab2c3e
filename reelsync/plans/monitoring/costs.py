"""Metrics for the document rebuilds that edits trigger, including redundant writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.times import to_utc_date
from reelsync.model import ENTITIES, FILM, GENRE, INDEXES, PERSON
from reelsync.operators.cascade import get_stale_document_ids
from reelsync.operators.catalog import Catalog
from reelsync.operators.changes import deduplicate_changes, get_latest_edits
from reelsync.operators.digests import digest
from reelsync.operators.documents import build_films
from reelsync.operators.frames import semi_join, union_all
from reelsync.operators.relations import member_entity
from reelsync.operators.skew import find_hot_keys, join_salted
from reelsync.scratch import COMPRESSION, stage
from reelsync.session import run_concurrently
from reelsync.sources.parquet import read_catalog, read_table

FILMS_BY_FEED = {"direct_films": FILM, "via_persons": PERSON, "via_genres": GENRE}


def effective_film_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film documents that logged edits add or change, with the changed fields; other writes are no-ops."""
    catalog = read_catalog(spark, data_dir)
    edits = stage(
        get_latest_edits(read_table(spark, data_dir, "catalog_change")),
        compression=COMPRESSION,
    )
    stale_ids = get_stale_document_ids(catalog, edits, ENTITIES, FILM)
    versions = [catalog, catalog.edited(edits)]
    old_docs, new_docs = run_concurrently(
        spark, lambda version: build_films(version, stale_ids), versions
    ).values()

    is_new = F.col("old").isNull()
    fields = sorted(INDEXES[FILM].schema.names)
    field_diffs = F.array(
        *(
            F.when(~is_new & ~F.col(name).eqNullSafe(F.col(f"old.{name}")), name)
            for name in fields
        )
    )
    baseline = old_docs.select(
        F.col("id").alias("old_id"), F.struct(*fields).alias("old")
    )
    # Both versions are already partitioned by the id digest, so joining on it avoids another shuffle.
    diffs = new_docs.join(baseline, digest("id") == digest("old_id"), "left").select(
        F.col("id").alias("film_id"),
        F.when(is_new, "added").otherwise("changed").alias("action"),
        F.array_compact(field_diffs).alias("changed_fields"),
    )
    return diffs.filter((F.col("action") == "added") | (F.size("changed_fields") > 0))


def cascade_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films to rebuild and the link rows to read when each person or genre is edited."""
    catalog = read_catalog(spark, data_dir)
    link_counts = stage(
        semi_join(catalog.links.groupBy("film_id").count(), "film_id", catalog.film)
    )
    member_films = join_salted(
        _get_film_member_links(catalog).distinct(),
        link_counts,
        "film_id",
        hot=find_hot_keys(catalog.links, "film_id"),
    )
    costs = member_films.groupBy("entity", "id").agg(
        F.count("*").alias("films"), F.sum("count").alias("link_rows")
    )
    return (
        catalog.stamps(PERSON, GENRE)
        .drop("updated_at")
        .join(costs, ["entity", "id"], "left")
        .fillna(0)
    )


def write_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily film writes when feeds rebuild independently with writes deduplicated across feeds."""
    catalog = read_catalog(spark, data_dir)
    changes = deduplicate_changes(
        read_table(spark, data_dir, "catalog_change"), "entity", "id", "committed_at"
    )
    daily_edits = stage(
        changes.groupBy(
            to_utc_date(F.col("committed_at")).alias("day"), "entity", "id"
        ).count()
    )
    daily_totals = daily_edits.groupBy("day").agg(F.sum("count").alias("changes"))
    daily_totals = daily_totals.join(
        _count_affected_films_per_day(catalog, daily_edits), "day", "left"
    ).fillna(0)
    return daily_totals.withColumn(
        "saved_writes", sum(map(F.col, FILMS_BY_FEED)) - F.col("distinct_films")
    )


def _count_affected_films_per_day(
    catalog: Catalog, daily_edits: DataFrame
) -> DataFrame:
    """Count the distinct films affected each day by the ``(day, entity, id)`` edits, per feed and across all feeds.

    Edit days are encoded as one bitmask per 64-day block, so the join does not duplicate links for each day.
    """
    masks = daily_edits.groupBy(
        "entity", "id", F.floor(F.unix_date("day") / 64).cast("int").alias("block")
    ).agg(F.bit_or(F.expr("shiftleft(1L, pmod(unix_date(day), 64))")).alias("days"))
    masks = stage(masks)
    direct_edits = masks.filter(F.col("entity") == FILM).withColumnRenamed(
        "id", "film_id"
    )
    affected = union_all(
        [
            direct_edits,
            join_salted(_get_film_member_links(catalog), masks, "id", also=["entity"]),
        ]
    )

    mask_cols = {
        name: F.when(F.col("entity") == feed, F.col("days"))
        for name, feed in FILMS_BY_FEED.items()
    }
    mask_cols["distinct_films"] = F.col("days")
    films = affected.groupBy("film_id", "block").agg(
        *(F.bit_or(mask).alias(name) for name, mask in mask_cols.items())
    )
    bits = semi_join(films, "film_id", catalog.film).withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    counts = (F.sum(F.getbit(name, "bit")).alias(name) for name in mask_cols)
    return bits.groupBy(
        F.date_from_unix_date(F.col("block") * 64 + F.col("bit")).alias("day")
    ).agg(*counts)


def _get_film_member_links(catalog: Catalog) -> DataFrame:
    """Return ``(entity, id, film_id)`` for each link from a film to a person or genre."""
    return catalog.links.select(member_entity(), "member_id", "film_id").toDF(
        "entity", "id", "film_id"
    )
