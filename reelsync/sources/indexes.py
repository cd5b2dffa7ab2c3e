"""Document table storage for the three indexes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.fields import to_document_json
from reelsync.model import INDEXES, TEXT, struct_type
from reelsync.operators.documents import serialize_documents
from reelsync.operators.frames import union_tagged
from reelsync.operators.validation import reject_reason, require_schema
from reelsync.scratch import stage_with_metrics
from reelsync.sources.search_server import (
    INDEXED,
    REJECTED,
    UNDELIVERED,
    DeliveryError,
    SearchServer,
    deliver,
)
from reelsync.sources.tables import QUARANTINED, StoredTable

REJECT_SCHEMA = struct_type(id=TEXT, reason=TEXT, document=TEXT)


@dataclass(frozen=True)
class WriteResult:
    """The documents stored by an index write, with the loaded and rejected counts."""

    documents: DataFrame
    loaded: int
    rejected: int


class IndexStore:
    """Manages a document table keyed by ID and a rejects table for each index. Every write is validated.

    If ``server`` is set, each write also sends the stored documents to it and fails if any are undelivered.
    """

    def __init__(
        self, spark: SparkSession, folder: str, server: SearchServer | None = None
    ):
        self.server = server
        self.tables = {
            name: StoredTable(
                spark, f"{folder}/{name}", index.schema, ["id"], wide=True
            )
            for name, index in INDEXES.items()
        }
        self.rejects = {
            name: StoredTable(spark, f"{folder}/rejects/{name}", REJECT_SCHEMA)
            for name in INDEXES
        }

    def read(self, index_name: str) -> DataFrame:
        return self.tables[index_name].read()

    def read_all(self, with_batch_no: bool = False) -> DataFrame:
        """Union the documents of all indexes, tagged with ``index_name``. Fields missing from an index are null."""
        return union_tagged(
            "index_name",
            {name: table.read(with_batch_no) for name, table in self.tables.items()},
        )

    def read_flagged(self, flag_col: str, keys_df: DataFrame) -> DataFrame:
        """Like ``read_all``, but append ``flag_col``, indicating whether the ``(index_name, id)`` is in ``keys_df``.

        The keys in ``keys_df`` must be unique.
        """
        id_dfs = {
            name: keys_df.filter(F.col("index_name") == name).select("id")
            for name in self.tables
        }
        df = union_tagged(
            "index_name",
            {
                name: self.tables[name].read(**{flag_col: ids})
                for name, ids in id_dfs.items()
            },
        )
        return df.select(*df.drop(flag_col).columns, flag_col)

    def replace(self, index_name: str, documents_df: DataFrame) -> WriteResult:
        """Overwrite the index with ``documents_df``."""
        return self._store(index_name, documents_df, self.tables[index_name].replace)

    def upsert(self, index_name: str, documents_df: DataFrame) -> WriteResult:
        """Insert or fully replace documents by ID, leaving the rest of the index unchanged."""
        return self._store(index_name, documents_df, self.tables[index_name].upsert)

    def delete(self, index_name: str, ids_df: DataFrame) -> None:
        """Delete documents by ID, from the server first. IDs must be distinct; unknown IDs are ignored."""
        if self.server:
            deletes_df = ids_df.select(
                F.lit(index_name).alias("index_name"),
                "id",
                F.expr("string(NULL) AS document"),
            )
            self._send(index_name, deletes_df)
        self.tables[index_name].delete(ids_df)

    def _store(
        self,
        index_name: str,
        documents_df: DataFrame,
        write: Callable[[DataFrame], DataFrame],
    ) -> WriteResult:
        index = INDEXES[index_name]
        require_schema(documents_df, index)
        reason = reject_reason(index)
        observation = Observation()
        observed_df = documents_df.observe(
            observation,
            F.count_if(reason.isNull()).alias("loaded"),
            F.count(reason).alias("rejected"),
        )
        # Write valid and rejected rows in one pass, so the rejects match the counts even if the source changes.
        result = WriteResult(
            write(observed_df.withColumn(QUARANTINED, reason)), **observation.get
        )
        if result.rejected:
            rejects_df = (
                self.tables[index_name]
                .set_aside()
                .withColumnRenamed(QUARANTINED, "reason")
            )
            self.rejects[index_name].append(
                rejects_df.withColumn(
                    "document", to_document_json(*documents_df.columns)
                )
            )
        return (
            self._forward(index_name, result)
            if self.server and result.loaded
            else result
        )

    def _forward(self, index_name: str, result: WriteResult) -> WriteResult:
        rejected_count = self._send(
            index_name, serialize_documents({index_name: result.documents})
        )
        return WriteResult(
            result.documents,
            result.loaded - rejected_count,
            result.rejected + rejected_count,
        )

    def _send(self, index_name: str, documents_df: DataFrame) -> int:
        """Send documents to the server, append any it rejects to the rejects table, and return the rejected count."""
        outcome = F.col("outcome")
        failed_df, metrics = stage_with_metrics(
            deliver(documents_df, self.server).filter(outcome != INDEXED),
            rejected=F.count_if(outcome == REJECTED),
            undelivered=F.count_if(outcome == UNDELIVERED),
            example=F.max(
                F.when(outcome == UNDELIVERED, F.concat_ws(" ", "status", "reason"))
            ),
        )
        if undelivered := metrics["undelivered"]:
            raise DeliveryError(
                f"{undelivered} {index_name} documents did not reach the search server: {metrics['example']}"
            )
        if metrics["rejected"]:
            self.rejects[index_name].append(
                documents_df.join(failed_df, ["index_name", "id"])
            )
        return metrics["rejected"]
