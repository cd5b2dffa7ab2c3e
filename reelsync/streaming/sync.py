"""Incrementally update all three indexes from a stream of catalog edits."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync import scratch
from reelsync.model import (
    CATALOG_SCHEMAS,
    ENTITIES,
    ENTITY_TABLES,
    FILM,
    LOG_SCHEMAS,
    PERSON,
)
from reelsync.operators.busy import HotKeys
from reelsync.operators.cascade import (
    get_affected_indexes,
    get_stale_document_ids,
    with_changed_person_credits,
)
from reelsync.operators.catalog import Catalog
from reelsync.operators.documents import build_documents, build_films, get_film_links
from reelsync.operators.relations import member_entity
from reelsync.operators.sieves import apply_bloom_filter, with_bloom_flag
from reelsync.operators.skew import is_small
from reelsync.scratch import COMPRESSION, resolve_output_folder
from reelsync.session import run_concurrently
from reelsync.sources.indexes import IndexStore
from reelsync.sources.parquet import check_schemas, read_catalog
from reelsync.sources.tables import StoredTable
from reelsync.streaming.runner import replay_log, run_available_now

# The data staged by each batch consists largely of ids.
stage = partial(scratch.stage, compression=COMPRESSION)


class StreamingSync:
    """Applies each row's latest edit to a catalog snapshot and rebuilds the documents affected by a batch."""

    def __init__(
        self,
        spark: SparkSession,
        open_snapshot: Callable[[], Catalog],
        indexes: IndexStore,
        state_dir: str,
    ):
        self.spark = spark
        self.open_snapshot = open_snapshot
        self.indexes = indexes
        self.edits = StoredTable(
            spark, f"{state_dir}/edits", LOG_SCHEMAS["catalog_change"], ["entity", "id"]
        )
        # Edits never change links, so the hot keys are computed once and reused for all batches.
        self._busy = HotKeys(open_snapshot)

    def apply(self, changes_df: DataFrame, label: str) -> None:
        # The merge drops duplicate and stale deliveries. The label ensures a replayed batch gets the same edits.
        new_edits_df = self.edits.merge(
            changes_df.filter(F.col("entity").isin(*ENTITIES)), "change_id", label=label
        )
        feeds = [
            row.entity for row in new_edits_df.select("entity").distinct().collect()
        ]
        snapshot = self.open_snapshot()
        hot_keys = None if snapshot.has_indexes else self._busy
        scoped_catalog = (
            with_changed_person_credits(snapshot, new_edits_df)
            if PERSON in feeds
            else snapshot
        )

        def upsert_index(index_name: str) -> None:
            stale_ids_df = get_stale_document_ids(
                scoped_catalog, new_edits_df, feeds, index_name, hot_keys
            )
            if index_name == FILM:
                links_df = get_film_links(
                    snapshot.focused("film", stale_ids_df), stale_ids_df
                )
                documents_df = build_films(
                    snapshot.edited(
                        self._edits_of_films(snapshot, stale_ids_df, links_df)
                    ),
                    stale_ids_df,
                    hot_keys,
                    links_df,
                )
            else:
                # A person or genre becomes stale only through its own edit, which replaces the snapshot row.
                edited_catalog = _with_empty_table(
                    scoped_catalog, ENTITY_TABLES[index_name]
                ).edited(new_edits_df)
                documents_df = build_documents(
                    edited_catalog, index_name, stale_ids_df, hot_keys
                )
            self.indexes.upsert(index_name, documents_df)

        run_concurrently(self.spark, upsert_index, get_affected_indexes(feeds))

    def _edits_of_films(
        self, snapshot: Catalog, film_ids_df: DataFrame, links_df: DataFrame
    ) -> DataFrame:
        """Prefilter the stored edits for these films and their members, so that no batch copies the whole history."""
        if snapshot.has_indexes or is_small(film_ids_df):
            required_keys_df = film_ids_df.select(
                F.lit(FILM).alias("entity"), "id"
            ).union(links_df.select(member_entity(), "member_id"))
            return stage(
                apply_bloom_filter(
                    self.edits.read(), ["entity", "id"], required_keys_df
                )
            )
        # A large film set is joined with all member names anyway, so filtering member edits is not worth a scan.
        edits_df = with_bloom_flag(self.edits.read(), ["id"], film_ids_df, "_outdated")
        return stage(
            edits_df.filter(F.col("_outdated") | (F.col("entity") != FILM)).drop(
                "_outdated"
            )
        )


def streaming_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the edit log into the indexes, cascading person and genre edits to films; return the stored documents."""
    check_schemas(spark, data_dir, [*CATALOG_SCHEMAS, "catalog_change"])
    work_dir = resolve_output_folder(spark, output_dir)
    indexes = IndexStore(spark, f"{work_dir}/indexes")
    sync = StreamingSync(
        spark, partial(read_catalog, spark, data_dir), indexes, work_dir
    )
    run_available_now(
        replay_log(spark, data_dir, "catalog_change", work_dir), sync.apply, work_dir
    )
    return indexes.read_all()


def _with_empty_table(catalog: Catalog, table_name: str) -> Catalog:
    return catalog.overlaid(lambda name, df: df.limit(0) if name == table_name else df)
