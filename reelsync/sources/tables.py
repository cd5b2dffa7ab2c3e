"""Parquet tables that support overwrite, append and upsert."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from reelsync import files
from reelsync.functions.ids import encode_id
from reelsync.model import LONG, TEXT, TIMESTAMP, struct_type
from reelsync.operators.frames import empty_frame
from reelsync.operators.keyed import get_latest_per_key, filter_newer_rows
from reelsync.operators.sieves import (
    MAX_FILTER_BITS,
    ROW_LOCATION_COLUMNS,
    filter_by_row_locations,
    with_row_locations,
)
from reelsync.operators.skew import is_small
from reelsync.scratch import COMPRESSION, resolve_output_folder
from reelsync.sources.batches import FULL, Batch, BatchFolder

BATCH_NO = "_batch_no"
# Rows with a quarantine reason in this column are stored with their batch but excluded from table reads.
QUARANTINED = "_set_aside"
_DELETED = "_deleted"

# Minor compaction: once there are too many deltas, they are merged into one "folded" batch that supersedes them.
_DELTA, _FOLDED = "delta", "folded"
MAX_DELTAS = 32
# If the deltas have reached this fraction of the full batch's size by then, the whole table is compacted instead.
COMPACTION_SHARE = 0.25

Scan = Callable[[list[Batch]], DataFrame]


class StoredTable:
    """A merge-on-read table stored as one full batch plus subsequent deltas.

    Each write stores only its own rows, and the deltas are compacted every ``MAX_DELTAS`` writes. With a ``key``,
    reads return each key's row from the latest batch that contains it. Without one, the batches are unioned, and
    compaction sums the ``additive`` columns of otherwise identical rows.

    Writes with a ``label`` are idempotent: a retry returns the rows stored by the first write.

    Set ``wide`` when rows are much larger than their keys. Reads then shuffle only the keys and fetch the current
    rows from the files by row location.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        additive: Sequence[str] = (),
        wide: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.additive = list(additive)
        self.wide = wide
        self._folder = BatchFolder(spark, path)
        self._file_schema = struct_type(
            *schema, **{BATCH_NO: LONG, _DELETED: BooleanType(), QUARANTINED: TEXT}
        )

    def exists(self) -> bool:
        return self._folder.newest() is not None

    def read(self, with_batch_no: bool = False, **flags: DataFrame) -> DataFrame:
        """Return the current rows, optionally with the number of the batch that wrote each one.

        Each DataFrame in ``flags`` must hold distinct keys, and adds a boolean column marking the rows with those keys.
        """
        live_batches = self._live_batches()
        join_inputs = (
            [self._scan(live_batches[1:]), *flags.values()]
            if live_batches[1:]
            else flags.values()
        )
        if (
            self.wide
            and live_batches
            and not all(map(is_small, join_inputs))
            and self._files(live_batches).count() <= MAX_FILTER_BITS
        ):
            locations_df = self._present(
                live_batches,
                self._scan_places,
                {flag: self._packed(keys_df) for flag, keys_df in flags.items()},
            )
            df = filter_by_row_locations(
                with_row_locations(self._files(live_batches)).drop(QUARANTINED),
                locations_df,
                list(flags),
            )
        else:
            df = self._present(live_batches, self._scan, flags)
        return self._visible(df, with_batch_no)

    def spanning(self, df: DataFrame, column: str) -> DataFrame:
        """Return stored rows in ``df``'s range of an integer or timestamp column, skipping files outside that range."""
        is_timestamp = self.schema[column].dataType == TIMESTAMP
        value = F.unix_micros(column) if is_timestamp else F.col(column)
        bounds = [
            F.lit(bound).cast(LONG)
            for bound in df.agg(F.min(value), F.max(value)).first()
        ]
        return self.read().filter(
            F.col(column).between(
                *(map(F.timestamp_micros, bounds) if is_timestamp else bounds)
            )
        )

    def unseen(self, df: DataFrame, sequence_col: str) -> DataFrame:
        """Return the rows of ``df`` whose ``sequence_col`` value is not in the table yet."""
        return (
            df.join(self.spanning(df, sequence_col), sequence_col, "left_anti")
            if self.exists()
            else df
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows. Readers see the old rows until the write completes."""
        return self._visible(self._scan([self._write(self._marked(df), FULL)]))

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` to an unkeyed table and return the appended rows as stored."""
        return self._add_delta(self._marked(df), label)

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, label: str | None = None
    ) -> DataFrame:
        """Upsert whole rows from ``df``, delete the keys in ``removed``, and return the upserted rows as stored.

        Keys must be unique within one call.
        """
        changes = self._marked(df)
        if removed is not None:
            changes = changes.unionByName(
                self._marked(removed.select(*self.key).to(self.schema), deleted=True)
            )
        return self._add_delta(changes, label)

    def merge(self, df: DataFrame, version: str, label: str | None = None) -> DataFrame:
        """Upsert the row with the highest ``version`` per key, unless the stored version is equal or higher."""
        latest_df = get_latest_per_key(df.select(*self.schema.names), self.key, version)
        return self.upsert(
            (
                filter_newer_rows(latest_df, self.read(), self.key, version)
                if self.exists()
                else latest_df
            ),
            label=label,
        )

    def delete(self, keys_df: DataFrame) -> None:
        self.upsert(empty_frame(self.spark, self.schema), removed=keys_df)

    def compact(self) -> None:
        """Rewrite the table as a single batch, so that reads are plain scans again."""
        if len(self._live_batches()) > 1:
            self._write(
                self._summed(
                    self.read(with_batch_no=True).withColumn(_DELETED, F.lit(False))
                ),
                FULL,
            )

    def set_aside(self) -> DataFrame:
        """Return the rows quarantined by the latest write, with their reasons."""
        return self._files([self._folder.newest()]).filter(
            F.col(QUARANTINED).isNotNull()
        )

    def superseded(self) -> list[str]:
        """Return the batch directories that new readers no longer need. The table's owner must delete them."""
        live_batches = self._live_batches()
        latest_batch_no = live_batches[-1].number if live_batches else 0
        return [
            batch.path
            for batch in self._folder.started()
            if batch.number < latest_batch_no and batch not in live_batches
        ]

    def _add_delta(self, changes: DataFrame, label: str | None) -> DataFrame:
        batch = self._folder.newest(label) if label else None
        if batch is None:
            live_batches = self._live_batches()
            if len(live_batches) > MAX_DELTAS:
                self._merge_deltas(live_batches)
            batch = self._write(changes, _DELTA if live_batches else FULL, label)
        return self._visible(self._scan([batch]))

    def _merge_deltas(self, live_batches: list[Batch]) -> None:
        full_size, *delta_sizes = (
            files.get_directory_size(self.spark, batch.path) for batch in live_batches
        )
        if sum(delta_sizes) >= COMPACTION_SHARE * full_size:
            self.compact()
        else:
            self._write(
                self._summed(self._net_deltas(live_batches[1:], self._scan)), _FOLDED
            )

    def _summed(self, df: DataFrame) -> DataFrame:
        if not self.additive:
            return df
        grouped = df.groupBy(
            *(name for name in df.columns if name not in (*self.additive, BATCH_NO))
        )
        sums_df = grouped.agg(
            F.max(BATCH_NO).alias(BATCH_NO),
            *(F.sum(name).alias(name) for name in self.additive),
        )
        return sums_df.filter(" OR ".join(f"{name} != 0" for name in self.additive))

    def _write(self, df: DataFrame, kind: str, label: str | None = None) -> Batch:
        batch = self._folder.next(kind, label)
        if BATCH_NO not in df.columns:
            df = df.withColumn(BATCH_NO, F.lit(batch.number).cast(LONG))
        self._folder.write(batch, _parquet_writer(df))
        return batch

    def _live_batches(self) -> list[Batch]:
        """Return the latest full batch, followed by the batches that still apply on top of it."""
        live_batches = []
        for batch in self._folder.newest_first():
            live_batches.insert(0, batch)
            if batch.kind != _DELTA:
                break
        if not live_batches or live_batches[0].kind == FULL:
            return live_batches
        for full_batch in self._folder.newest_first(kind=FULL):
            if full_batch.number < live_batches[0].number:
                return [full_batch, *live_batches]
        raise RuntimeError(
            f"{self._folder.path} holds deltas, but the full batch under them is gone"
        )

    def _present(
        self, live_batches: list[Batch], scan: Scan, flags: Mapping[str, DataFrame]
    ) -> DataFrame:
        df = scan(live_batches[:1])
        deltas = live_batches[1:]
        if deltas:
            unchanged_df = (
                df.join(scan(deltas), self.key, "left_anti") if self.key else df
            )
            df = self._net_deltas(deltas, scan).unionByName(unchanged_df)
        for flag, keys_df in flags.items():
            joined_df = df.join(
                keys_df.select(*self.key, F.lit(True).alias(flag)), self.key, "left"
            )
            df = joined_df.select(*df.columns, F.col(flag).isNotNull().alias(flag))
        return df

    def _net_deltas(self, deltas: list[Batch], scan: Scan) -> DataFrame:
        df = scan(deltas)
        return (
            get_latest_per_key(df, self.key, BATCH_NO)
            if self.key and len(deltas) > 1
            else df
        )

    def _scan(self, batches: list[Batch]) -> DataFrame:
        return (
            self._files(batches).filter(F.col(QUARANTINED).isNull()).drop(QUARANTINED)
        )

    def _scan_places(self, batches: list[Batch]) -> DataFrame:
        df = with_row_locations(self._files(batches)).filter(
            F.col(QUARANTINED).isNull()
        )
        return self._packed(df.select(*self.key, BATCH_NO, *ROW_LOCATION_COLUMNS))

    def _packed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: encode_id(name)
                for name in self.key
                if self.schema[name].dataType == TEXT
            }
        )

    def _files(self, batches: list[Batch]) -> DataFrame:
        if not batches:
            return empty_frame(self.spark, self._file_schema)
        return self.spark.read.schema(self._file_schema).parquet(
            *(batch.path for batch in batches)
        )

    def _marked(self, df: DataFrame, deleted: bool = False) -> DataFrame:
        return df.select(
            *self.schema.names,
            *{QUARANTINED} & {*df.columns},
            F.lit(deleted).alias(_DELETED),
        )

    def _visible(self, df: DataFrame, with_batch_no: bool = False) -> DataFrame:
        active_df = df.filter(~F.col(_DELETED)).drop(_DELETED)
        return active_df if with_batch_no else active_df.drop(BATCH_NO)


def publish(
    df: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to plain Parquet as the latest version of table ``name`` and return the stored rows."""
    spark = df.sparkSession
    versions = BatchFolder(spark, f"{resolve_output_folder(spark, output_dir)}/{name}")
    path = versions.replace(_parquet_writer(df).partitionBy(*partition_by))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest complete version of a table written by ``publish``."""
    version = BatchFolder(spark, table_dir).newest()
    if version is None:
        raise FileNotFoundError(f"{table_dir} holds no complete version")
    return spark.read.parquet(version.path)


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("parquet").option("compression", COMPRESSION)
