"""Output versioned as numbered batch folders, so writes never modify data that a reader may be using."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from reelsync import files

# Batch kind for a full snapshot, which supersedes all earlier batches.
FULL = "full"

_ANNOUNCED = "_announced"
_FOLDER_NAME_PATTERN = re.compile(r"(\d{10})-([a-z]+)(?:-(.+))?")


class Batch(NamedTuple):
    """The output of a single write, in a folder named ``<number>-<kind>`` or ``<number>-<kind>-<label>``."""

    path: str
    number: int
    kind: str
    label: str | None


class BatchFolder:
    """A single-writer folder of batches. A batch is committed once Spark writes its ``_SUCCESS`` file.

    Each batch is registered before it is written, using a small marker file named after its number. The folder is
    therefore listed only once; later lookups just probe for the next marker, regardless of how many batches exist.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._started: list[Batch] | None = None
        self._complete: set[Batch] = set()
        self._lock = Lock()

    def next(self, kind: str, label: str | None = None) -> Batch:
        """Return the next batch to write, skipping batch numbers used by interrupted writes."""
        number = _next_batch_number(self.started())
        return self._batch(f"{number:010d}-{kind}" + (f"-{label}" if label else ""))

    def write(self, batch: Batch, writer: DataFrameWriter) -> None:
        files.write_text(
            self.spark,
            f"{self.path}/{_ANNOUNCED}",
            str(batch.number),
            batch.path.rpartition("/")[2],
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            batch.path
        )

    def replace(self, writer: DataFrameWriter) -> str:
        """Write a full batch and return its path."""
        batch = self.next(FULL)
        self.write(batch, writer)
        return batch.path

    def started(self) -> Sequence[Batch]:
        """Return all batches, including uncommitted ones, oldest first."""
        with self._lock:
            if self._started is None:
                names = filter(
                    _FOLDER_NAME_PATTERN.fullmatch,
                    files.list_names(self.spark, self.path),
                )
                self._started = list(map(self._batch, names))
            while files.exists(
                self.spark,
                marker := f"{self.path}/{_ANNOUNCED}/{_next_batch_number(self._started)}",
            ):
                self._started.append(self._batch(files.read_text(self.spark, marker)))
            return self._started

    def newest_first(
        self, label: str | None = None, kind: str | None = None
    ) -> Iterator[Batch]:
        """Yield committed batches, newest first, optionally filtered by label and kind."""
        for batch in reversed(self.started()):
            if label in (None, batch.label) and kind in (None, batch.kind):
                if batch in self._complete or files.exists(
                    self.spark, f"{batch.path}/_SUCCESS"
                ):
                    self._complete.add(batch)
                    yield batch

    def newest(self, label: str | None = None, kind: str | None = None) -> Batch | None:
        return next(self.newest_first(label, kind), None)

    def _batch(self, name: str) -> Batch:
        number, kind, label = _FOLDER_NAME_PATTERN.fullmatch(name).groups()
        return Batch(f"{self.path}/{name}", int(number), kind, label)


def _next_batch_number(batches: Sequence[Batch]) -> int:
    return batches[-1].number + 1 if batches else 1
