"""Tests for materializing the intermediate tables used by iterative operators."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import col

from starsift.llm.tables import materialize_bucketed, passing_tables
from tests.support import (
    NO_BROADCASTS,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_intermediate_table_is_deleted_after_next_write(spark):
    with passing_tables(spark) as save:
        first = save(spark.range(3))
        first_files = get_input_files(first)
        assert first_files and all(file.exists() for file in first_files)
        second = save(first.withColumn("id", col("id") + 1))
        assert collect_sorted_rows(second) == [(1,), (2,), (3,)]
        assert not any(file.exists() for file in first_files)
    assert not any(file.exists() for file in get_input_files(second))


def test_bucketed_tables_join_without_a_shuffle_and_leave_no_catalog_entry(spark):
    tables_before = spark.catalog.listTables()
    left, right = (materialize_bucketed(spark.range(n, n + 4), "id", 3) for n in (0, 2))
    with settings(spark, NO_BROADCASTS):
        joined = left.join(right, "id")
        assert "Exchange" not in get_physical_plan(joined) and collect_sorted_rows(
            joined
        ) == [(2,), (3,)]
    assert spark.catalog.listTables() == tables_before
