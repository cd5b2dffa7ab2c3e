"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelsync.model import TABLE_SCHEMAS
from reelsync.sources.parquet import table_path
from reelsync.sqltext import expand_subqueries


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame via Arrow, so that scanning it does not start Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect the rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_files_recursively(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[dict[str, Any]]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        table = connection.sql(sql).to_arrow_table()
    return table.column_names, table.to_pylist()


def sql_rows(data_dir: str, sql: str) -> list[dict[str, Any]]:
    """Return the rows of a query, which may reference a stored statement as ``{{name}}``."""
    return run_sql(data_dir, expand_subqueries(sql))[1]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Mapping[str, Any] | tuple]
) -> None:
    """Assert that ``df`` has the expected rows (dicts, or tuples in column order), with 1e-9 relative float tolerance."""
    expected_rows = [
        row if isinstance(row, tuple) else tuple(row[name] for name in df.columns)
        for row in expected
    ]
    actual_rows = [tuple(row.values()) for row in collect_dicts(df)]
    for got, want in zip(
        sorted(actual_rows, key=_sort_key),
        sorted(expected_rows, key=_sort_key),
        strict=False,
    ):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"\n got: {got!r:.2000}\nwant: {want!r:.2000}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for value in row
        if not isinstance(value, float)
    ]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_equal(got: Any, want: Any) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-15)
    return got == want
