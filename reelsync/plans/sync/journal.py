"""Journal-based sync of link edits and deletes, which the change feeds miss because ``updated_at`` is unchanged."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.fields import map_lookup
from reelsync.functions.ids import encode_id, decode_id
from reelsync.model import (
    CATALOG_SCHEMAS,
    CREDIT_TABLES,
    ENTITIES,
    ENTITY_TABLES,
    FILM,
    GENRE,
    INDEXES,
    LINK_TABLES,
    LINK_TARGETS,
    LOG_SCHEMAS,
    LONG,
    PERSON,
    TEXT,
    struct_type,
)
from reelsync.operators.cascade import get_changed_ids, get_affected_film_ids
from reelsync.operators.catalog import Catalog
from reelsync.operators.documents import build_documents
from reelsync.operators.frames import empty_frame, union_all, union_tagged
from reelsync.operators.sieves import (
    apply_bloom_filter,
    with_bloom_flag,
    bloom_anti_join,
)
from reelsync.operators.skew import (
    find_hot_keys,
    is_small,
    join_salted,
    semi_join_links,
)
from reelsync.scratch import (
    COMPRESSION,
    resolve_output_folder,
    scratch_scope,
    stage,
    stage_with_metrics,
)
from reelsync.session import run_concurrently
from reelsync.sources.cursors import Positions
from reelsync.sources.indexes import IndexStore, WriteResult
from reelsync.sources.parquet import check_schemas, read_catalog, read_table
from reelsync.sources.tables import StoredTable

LINKS, DELETES = "links", "deletes"
REMOVED = "removed"
REBUILT = "rebuilt"
KEPT = "kept"
DOCUMENT_KEY = ["index_name", "id"]
JOURNAL_ENTRY_SCHEMA = LOG_SCHEMAS["catalog_journal"]
OUTCOME_SCHEMA = struct_type(index_name=TEXT, id=TEXT, outcome=TEXT)


class JournalSync:
    """Applies the journal to a catalog and rewrites the documents affected by new entries.

    Link edits and deletes each have a cursor, the highest processed ``entry_id``, which is saved after all writes.
    Every step is idempotent, so the next run can safely replay an interrupted one. The source catalog may or may not
    already reflect the entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_source: Callable[[], Catalog],
        indexes: IndexStore,
        state_dir: str,
    ):
        self.spark = spark
        self.open_source = open_source
        self.indexes = indexes
        self.cursors = Positions(spark, f"{state_dir}/cursors")
        self.link_edits = StoredTable(
            spark,
            f"{state_dir}/link_edits",
            JOURNAL_ENTRY_SCHEMA,
            ["table_name", "left_id", "right_id"],
        )
        self.deleted_rows = StoredTable(
            spark,
            f"{state_dir}/deleted_rows",
            JOURNAL_ENTRY_SCHEMA,
            ["table_name", "left_id"],
        )
        self.outcomes = StoredTable(
            spark, f"{state_dir}/outcomes", OUTCOME_SCHEMA, DOCUMENT_KEY
        )

    def catalog(self) -> Catalog:
        """Return the source catalog with all ingested link edits and deletes applied."""
        catalog = self.open_source()
        for table, overlay in (
            (self.link_edits, _apply_link_edits),
            (self.deleted_rows, _apply_deletes),
        ):
            catalog = (
                catalog.overlaid(partial(overlay, table.read()))
                if table.exists()
                else catalog
            )
        return catalog

    def sync_links(self, journal: DataFrame) -> dict[str, WriteResult]:
        """Process new link edits, rebuilding the film and person of each credit and the owner of any other link."""
        table = F.col("table_name")
        is_edit = F.col("action").isin("add", "remove") & F.col("right_id").isNotNull()
        with scratch_scope(self.spark):
            entries, max_entry_id = self._pending(
                journal, LINKS, is_edit & table.isin(*LINK_TABLES)
            )
            if max_entry_id is None:
                return {}
            self.link_edits.merge(entries, "entry_id")
            owners = entries.select(
                F.when(table == "person_role", PERSON).otherwise(FILM), "left_id"
            )
            persons = entries.filter(table.isin(*CREDIT_TABLES.values())).select(
                F.lit(PERSON), "right_id"
            )
            affected = (
                owners.union(persons)
                .toDF("entity", "id")
                .withColumn("id", encode_id("id"))
                .distinct()
            )
            affected = stage(
                affected.withColumn("id", decode_id("id")), compression=COMPRESSION
            )
            write_results = self._rebuild(affected, (FILM, PERSON))
        self.cursors.save({LINKS: max_entry_id})
        return write_results

    def sync_deletes(self, journal: DataFrame) -> dict[str, WriteResult]:
        """Process new deletes: remove the deleted rows' documents and rebuild every document that lost a link.

        ``outcomes`` records both. It is written first, so a replay retains the removals of an interrupted run.
        """
        entity_by_table = {table: entity for entity, table in ENTITY_TABLES.items()} | {
            "role_type": "role_type"
        }
        is_delete = (F.col("action") == "delete") & F.col("table_name").isin(
            *entity_by_table
        )
        with scratch_scope(self.spark):
            entries, max_entry_id = self._pending(journal, DELETES, is_delete)
            if max_entry_id is None:
                return {}
            deleted = entries.select(
                map_lookup(entity_by_table, F.col("table_name")).alias("entity"),
                F.col("left_id").alias("id"),
            )
            affected = union_tagged(
                "outcome",
                {REMOVED: deleted, REBUILT: self._owners_of_links_to(deleted)},
            )
            # "removed" sorts after "rebuilt", so max() gives it precedence.
            affected = affected.groupBy(F.col("entity").alias("index_name"), "id").agg(
                F.max("outcome").alias("outcome")
            )
            affected = stage(affected, compression=COMPRESSION)
            stored_keys = apply_bloom_filter(
                self.indexes.read_all().select(*DOCUMENT_KEY),
                DOCUMENT_KEY,
                affected.select(*DOCUMENT_KEY),
            )
            outcomes = self.outcomes.upsert(
                stored_keys.join(affected, DOCUMENT_KEY)
            ).toDF("entity", "id", "outcome")
            to_remove, to_rebuild = (
                outcomes.filter(F.col("outcome") == outcome)
                for outcome in (REMOVED, REBUILT)
            )
            self.deleted_rows.merge(entries, "entry_id")
            run_concurrently(
                self.spark,
                lambda name: self.indexes.delete(
                    name, get_changed_ids(to_remove, name)
                ),
                ENTITIES,
            )
            write_results = self._rebuild(to_rebuild, (FILM, PERSON))
        self.cursors.save({DELETES: max_entry_id})
        return write_results

    def _pending(
        self, journal: DataFrame, cursor_name: str, predicate: Column
    ) -> tuple[DataFrame, int | None]:
        """Return the entries after the cursor that match ``predicate`` and their max ``entry_id``, in one scan."""
        if (saved_entry_id := self.cursors.saved().get(cursor_name)) is not None:
            predicate &= F.col("entry_id") > saved_entry_id
        entries, metrics = stage_with_metrics(
            journal.filter(predicate), last=F.max("entry_id")
        )
        return entries, metrics["last"]

    def _owners_of_links_to(self, deleted: DataFrame) -> DataFrame:
        """Return ``(entity, id)`` for the films and persons whose documents depend on a link to a deleted row."""
        catalog = self.open_source()
        if self.link_edits.exists():
            catalog = catalog.overlaid(
                partial(_apply_link_edits, self.link_edits.read())
            )
        films = get_changed_ids(deleted, FILM)
        roles = get_changed_ids(deleted, "role_type")
        links = [
            semi_join_links(
                apply_bloom_filter(
                    catalog.focused("film", films).credits, ["film_id"], films
                ),
                "film_id",
                films,
            ),
            semi_join_links(
                catalog.focused("role_type", roles).table("person_role"),
                "role_id",
                roles,
            ),
        ]
        owners = {
            FILM: get_affected_film_ids(catalog, deleted, (PERSON, GENRE)),
            PERSON: union_all(links).selectExpr("person_id AS id"),
        }
        return union_tagged(
            "entity", {entity: rows.select("id") for entity, rows in owners.items()}
        )

    def _rebuild(
        self, affected: DataFrame, index_names: Collection[str]
    ) -> dict[str, WriteResult]:
        catalog = self.catalog()

        def upsert(name: str) -> WriteResult:
            return self.indexes.upsert(
                name, build_documents(catalog, name, get_changed_ids(affected, name))
            )

        return run_concurrently(self.spark, upsert, index_names)


def link_change_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync link edits: rebuild both film and person of an edited credit, and the owners of genre and role links.

    Returns the documents written by this run, with the saved journal cursor.
    """
    sync = _create_journal_sync(spark, data_dir, output_dir)
    write_results = sync.sync_links(read_table(spark, data_dir, "catalog_journal"))
    documents = {
        name: empty_frame(spark, INDEXES[name].schema) for name in (FILM, PERSON)
    }
    documents |= {name: result.documents for name, result in write_results.items()}
    saved_entry_id = F.lit(sync.cursors.saved().get(LINKS)).cast(LONG)
    return union_tagged("index_name", documents).withColumn(
        "saved_entry_id", saved_entry_id
    )


def delete_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate deletes: remove the documents of deleted rows, and rebuild every document that embeds one.

    Missing indexes are first built in full. Returns the current state of every document indexed before the deletes,
    with its ``outcome``: removed, rebuilt or kept.
    """
    sync = _create_journal_sync(spark, data_dir, output_dir)
    catalog, indexes = sync.catalog(), sync.indexes
    missing_indexes = [
        name for name, table in indexes.tables.items() if not table.exists()
    ]
    run_concurrently(
        spark,
        lambda name: indexes.replace(name, build_documents(catalog, name)),
        missing_indexes,
    )
    sync.sync_deletes(read_table(spark, data_dir, "catalog_journal"))

    outcomes = sync.outcomes.read()
    is_removed = F.col("outcome") == REMOVED
    stored_docs = indexes.read_flagged("outcome", outcomes.filter(~is_removed))
    stored_docs = stored_docs.withColumn(
        "outcome", F.when(F.col("outcome"), REBUILT).otherwise(KEPT)
    )
    return union_all([stored_docs, outcomes.filter(is_removed)])


def _create_journal_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> JournalSync:
    check_schemas(spark, data_dir, [*CATALOG_SCHEMAS, "catalog_journal"])
    base_dir = resolve_output_folder(spark, output_dir)
    indexes = IndexStore(spark, f"{base_dir}/indexes")
    return JournalSync(
        spark,
        partial(read_catalog, spark, data_dir),
        indexes,
        f"{base_dir}/state/journal",
    )


def _apply_link_edits(edits: DataFrame, name: str, rows: DataFrame) -> DataFrame:
    """Apply the latest edit of each link to a table: an add leaves exactly one matching row, a remove leaves none."""
    if name not in LINK_TABLES:
        return rows
    table_edits = (
        edits.filter(F.col("table_name") == name)
        .select("left_id", "right_id", "action")
        .toDF(*rows.columns, "action")
    )
    return bloom_anti_join(rows, table_edits.drop("action")).unionByName(
        table_edits.filter("action = 'add'").drop("action")
    )


def _apply_deletes(deleted: DataFrame, name: str, rows: DataFrame) -> DataFrame:
    """Filter out a table's deleted rows or, for a link table, the links that reference deleted rows."""

    def get_deleted_ids(table: str, column: str) -> DataFrame:
        return deleted.filter(F.col("table_name") == table).select(
            F.col("left_id").alias(column)
        )

    if name not in LINK_TABLES:
        return bloom_anti_join(rows, get_deleted_ids(name, "id"))
    deleted_ids = {
        column: get_deleted_ids(LINK_TARGETS[column], column) for column in rows.columns
    }

    def drop_orphans(links: DataFrame) -> DataFrame:
        valid_links = links
        for column, ids in deleted_ids.items():
            valid_links = join_salted(
                valid_links, ids, column, "left_anti", find_hot_keys(links, column)
            )
        return valid_links.select(*rows.columns)

    if all(map(is_small, deleted_ids.values())):
        return drop_orphans(rows)
    flagged = rows
    for column, ids in deleted_ids.items():
        flagged = with_bloom_flag(flagged, [column], ids, f"_{column}_gone")
    maybe_orphan = F.greatest(*(f"_{column}_gone" for column in deleted_ids))
    # Stage the Bloom filter false positives; otherwise every later use of the table would recompute the anti joins.
    return (
        flagged.filter(~maybe_orphan)
        .select(*rows.columns)
        .unionByName(stage(drop_orphans(flagged.filter(maybe_orphan))))
    )
