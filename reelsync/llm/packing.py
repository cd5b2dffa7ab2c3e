"""Bin-pack document pieces into as few training sequences as possible, without splitting them further."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsync.llm.arrays import lengths_to_offsets
from reelsync.llm.cutting_stock import Configuration, plan_bins
from reelsync.llm.tables import Batches, map_batches
from reelsync.model import LONG, struct_type
from reelsync.operators.ordering import with_row_number
from reelsync.scratch import stage

PLACEMENT_SCHEMA = struct_type(sequence_id=LONG, offset=LONG)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``(doc_id, piece, length)`` rows, filling sequences contiguously from 0.

    Only the length histogram is collected, and the resulting plan has a slot for every piece. Pieces of equal length
    are assigned slots in ``doc_id`` and ``piece`` order, so the result does not depend on partitioning.
    Rows whose length is null or outside ``[1, capacity]`` get a null placement. Duplicate rows get separate slots.
    Existing ``sequence_id`` and ``offset`` columns are overwritten, and all other columns are passed through.
    """
    inputs = pieces.drop(*PLACEMENT_SCHEMA.names)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length")).alias(
        "length"
    )
    pieces = stage(
        inputs.select(valid_length, "doc_id", "piece", F.struct("*").alias("row"))
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in (
        pieces.dropna(subset="length").groupBy("length").count().collect()
    ):
        demand[length] = count
    lengths, slots_per_bin, first_offsets, first_sequence_ids, bin_counts = (
        _build_slot_runs(plan_bins(demand))
    )
    first_slots = lengths_to_offsets(slots_per_bin * bin_counts)

    def assign_placements(batches: Batches) -> Batches:
        for batch in batches:
            slots = batch["slot"].to_numpy()
            run_indices = np.searchsorted(first_slots[:-1], slots, "right") - 1
            bin_indices, slot_indices = np.divmod(
                slots - first_slots[run_indices], slots_per_bin[run_indices]
            )
            batch = batch.append_column(
                "sequence_id", first_sequence_ids[run_indices] + bin_indices
            )
            yield batch.append_column(
                "offset",
                first_offsets[run_indices] + slot_indices * lengths[run_indices],
            )

    numbered = with_row_number(
        pieces, "slot", [F.asc_nulls_last("length"), "doc_id", "piece"], first=0
    )
    packed = map_batches(
        numbered, assign_placements, StructType([*numbered.schema, *PLACEMENT_SCHEMA])
    )
    return packed.select(
        "row.*",
        *(
            F.when(F.col("length") > 0, F.col(name)).alias(name)
            for name in PLACEMENT_SCHEMA.names
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with their ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = [
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    ]
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", *columns)
    )


def _build_slot_runs(plan: Counter[Configuration]) -> np.ndarray:
    """Return ``(length, slots per bin, first offset, first bin, bin count)`` runs by length, then an empty sentinel."""
    runs, first_bin = [], 0
    for configuration, bin_count in sorted(plan.items()):
        offset = 0
        for length, slots_per_bin in configuration:
            runs.append((length, slots_per_bin, offset, first_bin, bin_count))
            offset += length * slots_per_bin
        first_bin += bin_count
    return np.array([*sorted(runs), (0, 1, 0, 0, 0)], np.int64).T
