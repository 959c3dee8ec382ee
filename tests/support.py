"""Test helpers for comparing results, inspecting query plans and simulating job failures."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from starsift.operators.joins import BROADCAST_LIMIT_SETTING
from starsift.plans.catalog import sql_statements
from starsift.sources.landed import TABLES

STATEMENTS = sql_statements()

# Disable broadcast joins so that small tables use the same join strategies as large ones.
NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Vectored reads would bypass the file system's byte counters, and read-ahead would inflate them.
_EXACT_READS = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "io.file.buffer.size": "512",
    "fs.file.impl.disable.cache": "true",
}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(data_dir, statement: str):
    """Return a DuckDB relation for a SQL statement over the tables in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(statement)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only `columns`."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def nulls_first_key(row: tuple):
        return [(value is not None, value) for value in row]

    return sorted(map(tuple, rows), key=nulls_first_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, data_dir, query_name: str, statements=STATEMENTS
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the named SQL query."""
    relation = run_sql(data_dir, statements[query_name])
    types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, types))
    assert_same_rows(df.collect(), relation.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set session config values and unset them on exit. Previous values are not restored."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by `action`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def measure_file_io(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Return the bytes read and written by `action`, from Hadoop file system statistics."""
    file_system = spark._jvm.org.apache.hadoop.fs.FileSystem

    def get_io_totals() -> tuple[int, int]:
        counters = [
            (s.getBytesRead(), s.getBytesWritten())
            for s in file_system.getAllStatistics()
        ]
        return tuple(map(sum, zip(*counters)))

    with settings(spark, _EXACT_READS):
        baseline = get_io_totals()
        action()
    return tuple(end - start for end, start in zip(get_io_totals(), baseline))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject and expect a crash just before, or `after`, the given (1-based) call of a method."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(owner, method, inject_crash), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
