"""Test stored tables against a dict-based reference model, and scratch directory handling."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelsync.model import LONG, TEXT, struct_type
from reelsync.scratch import new_folder, scratch_scope, stage
from reelsync.sources import tables
from reelsync.sources.tables import StoredTable
from tests.compare import assert_rows_equal, create_dataframe

ROW_SCHEMA = struct_type(id=LONG, version=LONG, value=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), ROW_SCHEMA, ["id"])


@pytest.mark.parametrize("share", [0, 1000], ids=["compacting", "folding"])
def test_write_sequence_matches_dict_reference(spark, table, monkeypatch, share):
    monkeypatch.setattr(tables, "COMPACTION_SHARE", share)
    monkeypatch.setattr(tables, "MAX_DELTAS", 3)
    rng, expected = random.Random(6), {}
    assert_rows_equal(table.read(), [])
    for (
        operation
    ) in "merge upsert delete merge upsert delete merge upsert compact merge replace delete".split():
        rows = {
            key: (key, rng.randrange(50), rng.choice([None, operation]))
            for key in rng.sample(range(12), 5)
        }
        df = create_dataframe(spark, rows.values(), ROW_SCHEMA)
        if operation == "merge":
            table.merge(df, "version")
            expected |= {
                key: row
                for key, row in rows.items()
                if key not in expected or row[1] > expected[key][1]
            }
        elif operation == "upsert":
            table.upsert(df)
            expected |= rows
        elif operation == "delete":
            table.delete(df)
            expected = {key: row for key, row in expected.items() if key not in rows}
        elif operation == "replace":
            table.replace(df)
            expected = rows
        else:
            table.compact()
        assert_rows_equal(table.read(), expected.values())
        assert not [
            folder
            for folder in table.superseded()
            for file in table.read().inputFiles()
            if folder in file
        ]


@pytest.mark.parametrize("share", [0, 1000], ids=["compacting", "folding"])
def test_additive_columns_are_summed_when_deltas_are_merged(
    spark, tmp_path, monkeypatch, share
):
    monkeypatch.setattr(tables, "COMPACTION_SHARE", share)
    monkeypatch.setattr(tables, "MAX_DELTAS", 2)
    counts_table = StoredTable(spark, str(tmp_path), ROW_SCHEMA, additive=["version"])
    for increment in (5, 1, -1, 2, 3, 1):
        counts_table.append(create_dataframe(spark, [(1, increment, None)], ROW_SCHEMA))
    total, row_count = counts_table.read().agg(F.sum("version"), F.count("*")).first()
    assert total == 11 and row_count <= 3


def test_failed_write_is_not_visible_and_does_not_block_later_writes(spark, table):
    table.replace(create_dataframe(spark, [(1, 1, "old")], ROW_SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).withColumns(
                {
                    "version": F.lit(2),
                    "value": F.expr("if(id = 8, raise_error('lost'), 'new')"),
                }
            )
        )
    table.upsert(create_dataframe(spark, [(2, 1, "next")], ROW_SCHEMA))
    assert_rows_equal(table.read(), [(1, 1, "old"), (2, 1, "next")])


def test_labelled_write_is_idempotent(spark, tmp_path):
    log_table = StoredTable(spark, str(tmp_path), ROW_SCHEMA)
    log_table.append(create_dataframe(spark, [(1, 1, "first")], ROW_SCHEMA), label="0")
    assert_rows_equal(
        log_table.append(
            create_dataframe(spark, [(1, 1, "replayed")], ROW_SCHEMA), label="0"
        ),
        [(1, 1, "first")],
    )
    log_table.append(create_dataframe(spark, [(1, 1, "first")], ROW_SCHEMA), label="1")
    assert_rows_equal(log_table.read(), [(1, 1, "first")] * 2)


def test_scratch_scope_removes_only_its_own_staged_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(stage(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(stage(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "stage")
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs://shared/"}
    )
    assert new_folder(configured_session, "stage").startswith(
        "hdfs://shared/reelsync-app/stage-"
    )
