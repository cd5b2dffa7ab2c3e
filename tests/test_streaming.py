"""Test that streaming jobs recover from worst-case interruptions and still produce correct results."""

from __future__ import annotations

import shutil
from datetime import timedelta
from functools import partial
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelsync.model import LOG_SCHEMAS
from reelsync.sources.batches import BatchFolder
from reelsync.sources.indexes import IndexStore
from reelsync.sources.parquet import read_catalog
from reelsync.streaming.document_load import streaming_document_load
from reelsync.streaming.edit_bursts import EditBursts, streaming_edit_bursts
from reelsync.streaming.feed_progress import streaming_feed_progress
from reelsync.streaming.runner import replay_log, run_available_now
from reelsync.streaming.sync import StreamingSync, streaming_sync
from reelsync.streaming.term_index import streaming_term_index
from reelsync.streaming.write_acks import streaming_write_acks
from tests.compare import assert_rows_equal, create_dataframe, sql_rows
from tests.odd_catalog import at, make_change_row, generate_edge_case_tables, write_rows
from tests.plain_json import load_all
from tests.plain_text import dictionary_of

EDITED_FILMS_SQL = "FROM {{catalog_merge_changes}} WHERE entity = 'filmwork'"

# Each case: job, first and last table written per batch, reference SQL, and a function mapping its rows to the expected result.
STREAMING_CASES = [
    (streaming_sync, "edits", "filmwork", "FROM {{streaming_sync}}", list),
    (streaming_feed_progress, "deliveries", "hours", "FROM {{feed_progress}}", list),
    (streaming_edit_bursts, "counted_edits", "bursts", "FROM {{edit_bursts}}", list),
    (streaming_write_acks, "events", "write_states", "FROM {{write_acks}}", list),
    (streaming_document_load, "quarantine", "progress", "FROM index_write", load_all),
    (
        streaming_term_index,
        "term_counts",
        "film_terms",
        EDITED_FILMS_SQL,
        dictionary_of,
    ),
]


@pytest.mark.parametrize("files", [0, 1, 2, 3])
def test_resumed_replay_processes_new_files(spark, tmp_path, files):
    (log_dir := tmp_path / "catalog_change.parquet").mkdir()
    processed_ids = []
    for file_numbers in (range(files), [files]):
        for i in file_numbers:
            write_rows(
                log_dir / f"{i}.parquet",
                "catalog_change",
                [make_change_row(i, "genre", "g1", None)] * 2,
            )
        stream = replay_log(spark, str(tmp_path), "catalog_change", f"{tmp_path}/work")
        run_available_now(
            stream,
            lambda batch_df, _: processed_ids.extend(
                row.change_id for row in batch_df.collect()
            ),
            f"{tmp_path}/work",
        )
    assert sorted(processed_ids) == sorted([*range(files + 1)] * 2)


@pytest.mark.parametrize(
    ("files", "job", "first", "last", "sql", "result_of"),
    [(1 + i % 3, *case) for i, case in enumerate(STREAMING_CASES)],
    ids=[case[0].__name__ for case in STREAMING_CASES],
)
def test_stream_recovers_from_mid_batch_and_post_batch_failures_as_log_grows(
    spark, odd_dir, tmp_path, monkeypatch, files, job, first, last, sql, result_of
):
    tables = generate_edge_case_tables()
    original_write = BatchFolder.write
    ignore_logs = shutil.ignore_patterns(
        *(f"{log_name}.parquet" for log_name in LOG_SCHEMAS)
    )
    source_dir = Path(shutil.copytree(odd_dir, tmp_path / "source", ignore=ignore_logs))

    def write_log_files(file_numbers):
        for log_name, i in product(LOG_SCHEMAS, file_numbers):
            (source_dir / f"{log_name}.parquet").mkdir(exist_ok=True)
            write_rows(
                source_dir / f"{log_name}.parquet/{i}.parquet",
                log_name,
                tables[log_name][i :: files + 1],
            )

    def write_then_fail(folder, batch, writer):
        original_write(folder, batch, writer)
        if (folder.path.rsplit("/")[-1], batch.number) in ((first, 2), (last, 3)):
            raise OSError("stopped")

    monkeypatch.setattr(BatchFolder, "write", write_then_fail)
    for file_numbers in (range(files), [files]):
        write_log_files(file_numbers)
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(spark, str(source_dir), str(tmp_path))
    assert_rows_equal(
        job(spark, str(source_dir), str(tmp_path)), result_of(sql_rows(odd_dir, sql))
    )
    assert len(list((tmp_path / "checkpoint/commits").glob("[0-9]*"))) >= 3


def test_staged_row_count_is_independent_of_edit_history_size(
    spark, small_dir, tmp_path, monkeypatch
):
    staged_counts = []
    monkeypatch.setattr(
        "reelsync.streaming.sync.stage",
        lambda df: staged_counts.append(df.count()) or df,
    )
    edit_df = create_dataframe(
        spark,
        [make_change_row(1, "genre", "g2", None, title="Action")],
        LOG_SCHEMAS["catalog_change"],
    )
    for history_size in (10, 100_000):
        work_dir = f"{tmp_path}/{history_size}"
        job = StreamingSync(
            spark,
            partial(read_catalog, spark, small_dir),
            IndexStore(spark, work_dir),
            work_dir,
        )
        job.edits.replace(
            spark.range(history_size)
            .selectExpr("'person' AS entity", "string(id) AS id")
            .to(edit_df.schema)
        )
        job.apply(edit_df, "only")
        assert job.indexes.read_all().count() == 2
    assert staged_counts == [1, 1]


def test_batch_labels_are_unique_across_streams(spark, tmp_path):
    log_dir = tmp_path / "catalog_change.parquet"
    log_dir.mkdir()
    for change_id in range(3):
        write_rows(
            log_dir / f"{change_id}.parquet",
            "catalog_change",
            [make_change_row(change_id, "genre", "g1", None)],
        )
    labels = set()
    for work_dir in (f"{tmp_path}/one", f"{tmp_path}/other"):
        stream = replay_log(spark, str(tmp_path), "catalog_change", work_dir)
        run_available_now(stream, lambda _, label: labels.add(label), work_dir)
    assert len(labels) == 6


def test_late_arriving_edit_merges_two_bursts(spark, tmp_path):
    start = at("2025-01-01")
    gap = timedelta(minutes=5)
    job = EditBursts(spark, str(tmp_path))

    def apply_batch(label, *edits):
        rows = [
            make_change_row(change_id, "genre", "g1", start + offset)
            for change_id, offset in edits
        ]
        job.apply(create_dataframe(spark, rows, LOG_SCHEMAS["catalog_change"]), label)

    apply_batch("first", (1, 0 * gap), (3, 2 * gap))
    assert job.bursts.read().count() == 2
    apply_batch("second", (2, gap), (3, 2 * gap))
    assert_rows_equal(
        job.bursts.read(), [("genre", "g1", start, start + 2 * gap, 3, 3)]
    )
