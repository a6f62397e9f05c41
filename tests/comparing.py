"""Helpers for comparing Spark results with DuckDB queries or expected rows, and for inspecting query plans."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import by_hand, odd_tables
from triptych.sources.tables import SCHEMAS, get_table_path

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def get_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(get_table_path(data_dir, name))
        if path.exists():
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{parquet_glob}')")
    return conn


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return [
        repr(value) for value in row if not isinstance(value, float)
    ], rounded_floats


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floating-point error."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query over ``data_dir``."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(query)
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in actual.dtypes
        ]
        assert actual_schema == list(
            zip(expected.columns, map(str, expected.types))
        ), expected.types
        assert_rows_equal(actual, expected.fetchall())


def assert_predictions(
    responses_df: DataFrame, form_df: DataFrame, request_ids: Iterable[int]
) -> None:
    """Assert that the responses to the given edge-case requests match the reference implementation on ``form_df``."""
    rows = sorted(responses_df.collect())
    form_rows = [row.asDict() for row in form_df.collect()]
    assert [row.request_id for row in rows] == list(request_ids)
    null_fields = dict.fromkeys(
        [
            "status",
            "players1",
            "players2",
            "strength1",
            "strength2",
            "chance1",
            "chance2",
        ]
    )
    for row in rows:
        expected = by_hand.expected_prediction(
            odd_tables.REQUESTS[row.request_id - 1], odd_tables.PLAYERS, form_rows
        )
        assert {name: row[name] for name in null_fields} == pytest.approx(
            null_fields | expected
        )


def run_sql(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(query).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
