"""Test helpers for comparing results, inspecting query plans and simulating job crashes."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count, takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from tripmart.sources.tables import ParquetTable


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_column(df: DataFrame, column: Column | str) -> list:
    return [value for (value,) in collect_rows(df.select(column))]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets: null equals null, NaN equals NaN, and floats use a tolerance."""
    left, right = (
        _sort_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for position, (found, wanted) in enumerate(zip(left, right)):
        is_same = len(found) == len(wanted) and all(map(_is_same_value, found, wanted))
        assert (
            is_same
        ), f"row {position} of {len(left)} is {found}, but of {len(right)} expected it is {wanted}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the result of `sql` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected_table = connection.sql(sql).to_arrow_table()
    actual_table = actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert_same_rows(collect_rows(actual_table), collect_rows(expected_table))


class SimulatedCrash(Exception):
    """Raised to simulate a job's process being killed."""


@contextmanager
def stopping_at_commit(number: int, path_part: str = "") -> Iterator[None]:
    """Crash the enclosed job just before its `number`th matching commit, after the rows have been written."""
    original_commit = ParquetTable.commit
    attempts = count(1)

    def commit_or_crash(table: ParquetTable, *args, **kwargs) -> None:
        if path_part in table.path and next(attempts) == number:
            raise SimulatedCrash("stopped before a commit")
        original_commit(table, *args, **kwargs)

    with patch.object(ParquetTable, "commit", commit_or_crash), pytest.raises(
        Exception, match="stopped before"
    ):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the block, including writes and small fetches.

    The yielded list is populated when the block exits.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        return [latest.apply(index) for index in reversed(range(latest.size()))]

    spark.sql("SELECT 1").collect()
    baseline_id = get_recent_executions()[0].executionId()
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in takewhile(
            lambda e: e.executionId() > baseline_id, get_recent_executions()
        )
    ]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (1, value)

    rows = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    # Sort by non-float columns first so floating-point error cannot reorder rows that differ in those columns.
    return sorted(
        rows,
        key=lambda row: [
            sort_key(row[i])
            for i in sorted(range(len(row)), key=float_indices.__contains__)
        ],
    )


def _is_same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
