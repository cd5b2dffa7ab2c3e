"""Test the CLI commands and settings file handling."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from reelsync.cli import discover_jobs, main
from reelsync.model import FILM, GENRE
from reelsync.sources.indexes import IndexStore
from reelsync.sources.tables import read_published
from tests.compare import assert_rows_equal
from tests.odd_catalog import make_change_row, write_rows


@pytest.fixture
def settings_file(small_dir, tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(f"""
        source = "{small_dir}"
        output = "{tmp_path}/indexes"
        state = "{tmp_path}/state"
        feeds = ["filmwork"]
        page_size = 2
        default_cursor = 2024-12-01T03:00:00+03:00
    """)
    return str(path)


def test_sync_then_compact(spark, settings_file, tmp_path, capsys):
    main(["sync", settings_file])
    main(["compact", settings_file])
    assert_rows_equal(
        IndexStore(spark, f"{tmp_path}/indexes").read(FILM).select("id"),
        [("f2",), ("f3",), ("f4",)],
    )
    assert [Path(line).name for line in capsys.readouterr().out.split()] == [
        "0000000001-full",
        "0000000002-delta",
    ]


def test_stream_reads_changes_from_directory(spark, settings_file, tmp_path):
    (tmp_path / "changes").mkdir()
    write_rows(
        tmp_path / "changes/first.parquet",
        "catalog_change",
        [make_change_row(1, GENRE, "g2", None, title="Action")],
    )
    main(["stream", settings_file, str(tmp_path / "changes")])
    films_df = IndexStore(spark, f"{tmp_path}/indexes").read(FILM)
    assert_rows_equal(
        films_df.select("id", "genres_names"), [("f2", ["Drama", "Action"])]
    )


def test_extract_and_journal_use_source_from_settings(spark, settings_file, tmp_path):
    main(["extract", settings_file])
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/indexes/changed_rows").select("id"),
        [("f2",), ("f3",), ("f4",)],
    )
    write_rows(
        tmp_path / "journal.parquet",
        "catalog_journal",
        [(1, None, "film_genre", "add", "f4", "g1")],
    )
    main(["journal", settings_file, str(tmp_path / "journal.parquet")])
    assert_rows_equal(
        IndexStore(spark, f"{tmp_path}/indexes")
        .read(FILM)
        .select("id", "genres_names"),
        [("f4", ["Drama"])],
    )


def test_run_job_with_arguments(spark, small_dir, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "genre_changes",
            small_dir,
            "--set",
            "since='2024-01-01'",
            "--set",
            "page_size=2",
            "--result",
            result_path,
        ]
    )
    assert_rows_equal(spark.read.parquet(result_path).select("id"), [("g1",), ("g2",)])


def test_jobs_command_lists_discovered_jobs(capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    assert {"film_index_build", "streaming_sync"} <= set(
        discover_jobs()
    ) and "read_catalog" not in discover_jobs()


@pytest.mark.parametrize(
    ("line", "complaint"),
    [("pagesize = 5", "pagesize"), ('server.url = "${NO_SUCH_URL}"', "NO_SUCH_URL")],
)
def test_invalid_settings_file_exits_with_error_message(
    settings_file, capsys, line, complaint
):
    Path(settings_file).write_text(Path(settings_file).read_text() + line)
    with pytest.raises(SystemExit):
        main(["sync", settings_file])
    assert complaint in capsys.readouterr().err
