"""Search server bulk files: newline-delimited JSON (NDJSON) with an action line before each document line."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.session import register_pickle_by_value
from reelsync.sources.batches import BatchFolder

DOCUMENTS_PER_FILE = 20_000
Batches = Iterator[pa.RecordBatch]
Split = tuple[str, int]
ACTION_SCHEMA = "index struct<_index: string, _id: string>"


class TruncatedBulkFile(ValueError):
    """Raised when a bulk file ends with an action line that has no document line."""


def format_bulk_pair() -> Column:
    """Format an ``(index_name, id, document)`` row as action and document lines, without a trailing newline.

    A null document produces a single delete action line, which is meant for live delivery only, not for files.
    """
    metadata = F.struct(F.col("index_name").alias("_index"), F.col("id").alias("_id"))
    index_action, delete_action = (
        F.to_json(F.struct(metadata.alias(action))) for action in ("index", "delete")
    )
    return F.coalesce(F.concat(index_action, F.lit("\n"), "document"), delete_action)


def write_bulk_files(
    documents_df: DataFrame, folder: str, documents_per_file: int = DOCUMENTS_PER_FILE
) -> str:
    """Write ``(index_name, id, document)`` rows as a new export in ``folder`` and return its path.

    Each action/document pair is a single Spark record, so pairs never span files and every file ends with a newline.
    """
    writer = documents_df.select(format_bulk_pair()).write.options(
        lineSep="\n", maxRecordsPerFile=documents_per_file
    )
    return BatchFolder(documents_df.sparkSession, folder).replace(writer.format("text"))


def find_latest_export(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed export, if any. It supersedes all earlier exports."""
    export = BatchFolder(spark, folder).newest()
    return export.path if export else None


def read_bulk_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read each pair of lines as ``(index_name, doc_id, body)``, where ``body`` is the raw document line.

    Lines are paired purely by position within the task that reads them, so documents are never shuffled. Large files
    are read in splits. A first pass counts the lines per split, so a trailing action can be carried over to the next.
    """
    register_pickle_by_value()
    lines_df = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file", "_metadata.file_block_start AS split", "value"
    )
    pairs_df = lines_df.mapInArrow(
        partial(_pair_bulk_lines, _find_split_boundary_actions(lines_df)),
        "action string, body string",
    )
    parsed_df = pairs_df.withColumn("action", F.from_json("action", ACTION_SCHEMA))
    return parsed_df.selectExpr(
        "action.index._index AS index_name", "action.index._id AS doc_id", "body"
    )


def _find_split_boundary_actions(lines_df: DataFrame) -> dict[Split, str]:
    """Map each split that starts with a document line to the preceding action line.

    At most one short line per split is collected to the driver.
    """
    splits_df = lines_df.mapInArrow(
        _summarize_splits, "file string, split long, lines long, last string"
    )
    window = Window.partitionBy("file").orderBy("split")
    totals_df = splits_df.withColumns(
        {"through": F.sum("lines").over(window), "next": F.lead("split").over(window)}
    )
    boundary_rows = (
        totals_df.filter(F.col("through") % 2 == 1)
        .select("file", "next", "last")
        .collect()
    )
    if truncated := [
        file for file, next_split, _ in boundary_rows if next_split is None
    ]:
        raise TruncatedBulkFile(
            f"{min(truncated)} ends between an action and its document"
        )
    return {(file, next_split): action for file, next_split, action in boundary_rows}


def _group_by_split(batches: Batches) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    """Group a task's lines by file split, preserving line order."""

    def iter_chunks() -> Iterator[tuple[Split, pa.Array]]:
        for batch in batches:
            run_ends = (
                pc.run_end_encode(batch[name]).run_ends.to_pylist()
                for name in ("file", "split")
            )
            for start, end in pairwise(sorted({0}.union(*run_ends))):
                yield (
                    batch["file"][start].as_py(),
                    batch["split"][start].as_py(),
                ), batch["value"][start:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _summarize_splits(batches: Batches) -> Batches:
    for (file, split), chunks in _group_by_split(batches):
        line_count = 0
        for lines in chunks:
            line_count += len(lines)
        yield pa.record_batch(
            {
                "file": [file],
                "split": [split],
                "lines": [line_count],
                "last": lines[-1:],
            }
        )


def _pair_bulk_lines(open_actions: Mapping[Split, str], batches: Batches) -> Batches:
    for split, chunks in _group_by_split(batches):
        unpaired = pa.array(
            [open_actions[split]] if split in open_actions else [], pa.string()
        )
        for chunk in chunks:
            lines = pa.concat_arrays([unpaired, chunk])
            paired_end = len(lines) - len(lines) % 2
            unpaired = lines[paired_end:]
            if paired_end:
                yield pa.record_batch(
                    {"action": lines[0:paired_end:2], "body": lines[1:paired_end:2]}
                )
