"""Keep film, person and genre search indexes in sync with a relational catalog, and run jobs over them."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from reelsync import plans, streaming
from reelsync.model import LOG_SCHEMAS
from reelsync.plans.catalog.extract import extract_changes
from reelsync.plans.sync.journal import JournalSync
from reelsync.plans.sync.runner import Sync
from reelsync.session import build_session
from reelsync.settings import SyncSettings, load_settings
from reelsync.sources.indexes import IndexStore
from reelsync.streaming.runner import start, read_parquet_stream
from reelsync.streaming.sync import StreamingSync

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelsync").setLevel(logging.INFO)
    if arguments.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:<27}{inspect.getdoc(job).splitlines()[0]}")
    else:
        arguments.action(build_session(arguments.master), arguments)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in the job packages that require exactly ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    required == ["spark", "data_dir"]
                    and function.__module__ == module.name
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return jobs


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Sync the indexes with the catalog until no feed has pending changes."""
    sync = Sync(spark, arguments.settings)
    if arguments.follow:
        sync.follow(Event())
    else:
        sync.drain()


def _rebuild(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild all indexes from the full catalog and advance the cursors to the latest change."""
    Sync(spark, arguments.settings).rebuild()


def _resync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Reprocess a lookback window before each cursor to pick up late-committed changes."""
    Sync(spark, arguments.settings).resync(timedelta(days=arguments.days))


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Sync the indexes by streaming change log files from a directory."""
    settings = arguments.settings
    work_dir = f"{settings.state}/stream"
    sync = Sync(spark, settings)
    job = StreamingSync(spark, sync.open_catalog, sync.indexes, work_dir)
    changes = read_parquet_stream(
        spark, arguments.changes, "catalog_change", arguments.files_per_batch
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        settings.backoff.run(lambda: job.apply(batch, label))

    start(
        changes,
        process_batch,
        work_dir,
        settings.poll_seconds if arguments.follow else None,
    ).awaitTermination()


def _journal(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Apply new link changes and deletes from a directory of journal files to the indexes."""
    settings = arguments.settings
    sync = Sync(spark, arguments.settings)
    job = JournalSync(
        spark, sync.open_catalog, sync.indexes, f"{settings.state}/journal"
    )
    journal = spark.read.schema(LOG_SCHEMAS["catalog_journal"]).parquet(
        arguments.journal
    )
    settings.backoff.run(lambda: (job.sync_links(journal), job.sync_deletes(journal)))


def _extract(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the source rows that changed after the default cursor to changed_rows in the output directory."""
    extract_changes(spark, arguments.settings)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact each index into one batch and list the superseded directories. Do not run during a sync."""
    for table in IndexStore(spark, arguments.settings.output).tables.values():
        table.compact()
        for directory in table.superseded():
            print(directory)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one job on a directory of Parquet tables."""
    result = arguments.job(
        spark, arguments.data_dir, **tomllib.loads("\n".join(arguments.set))
    )
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show()


def _settings_in(path: str) -> SyncSettings:
    try:
        return load_settings(path)
    except KeyError as error:
        raise argparse.ArgumentTypeError(
            f"the environment variable {error} is not set"
        ) from error
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _job_named(name: str) -> Job:
    if job := discover_jobs().get(name):
        return job
    raise argparse.ArgumentTypeError(
        f"there is no job {name!r}; the command 'jobs' lists them"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelsync", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if action is not _run:
            subparser.add_argument(
                "settings", type=_settings_in, help="a TOML settings file"
            )
        return subparser

    sync_parser = add_command("sync", _sync)
    stream_parser = add_command("stream", _stream)
    for subparser in (sync_parser, stream_parser):
        subparser.add_argument(
            "--follow", action="store_true", help="keep waiting for further changes"
        )
    stream_parser.add_argument("changes", help="the folder to watch")
    stream_parser.add_argument("--files-per-batch", type=int)
    add_command("rebuild", _rebuild)
    add_command("resync", _resync).add_argument(
        "--days", type=float, required=True, help="the length of the window"
    )
    add_command("journal", _journal).add_argument(
        "journal", help="the Parquet file or folder of the journal"
    )
    add_command("extract", _extract)
    add_command("compact", _compact)

    commands.add_parser("jobs", help="List the jobs that 'run' takes.")
    run_parser = add_command("run", _run)
    run_parser.add_argument("job", type=_job_named)
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job argument, as TOML",
    )
    run_parser.add_argument(
        "--result",
        help="a new folder for the result as Parquet, instead of showing its first rows",
    )
    return parser
