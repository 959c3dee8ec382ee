"""Builders for small test tables. All names, texts and replies in the tests are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources import schemas
from starsift.sources.landed import TABLES

_ids = count(1)

at = datetime.fromisoformat


def review(review_id: str = "r", **cells) -> dict:
    """Build a stored review row with an auto-incrementing storage ID."""
    defaults = {
        "storage_id": next(_ids),
        "app_id": "app",
        "reviewed_at": at("2024-01-01"),
    }
    return defaults | {"review_id": review_id} | cells


def sighting(review_id: str = "r", day: int = 1, **cells) -> dict:
    """Build a feed row fetched on `day` of September 2024, with an auto-incrementing record ID."""
    defaults = {"record_id": next(_ids), "app_id": "app", "lang": "id", "country": "id"}
    return (
        defaults
        | {"review_id": review_id, "fetched_at": datetime(2024, 9, day, 2)}
        | cells
    )


def calls(review_id: str, task: str, *replies: str | None, **cells) -> list[dict]:
    """Build one call log row per reply, in order. A `None` reply represents a failed call."""
    defaults = {
        "app_id": "app",
        "review_id": review_id,
        "task": task,
        "called_at": at("2024-09-01"),
    }
    return [
        defaults | {"call_id": next(_ids), "reply": reply} | cells for reply in replies
    ]


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_reviews_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.REVIEW, rows)


def make_feed_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.FEED, rows)


def write_data_folder(path: Path, **tables: list[dict]) -> str:
    """Write the given tables as Parquet files under `path`. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def write_landing_file(folder: Path, schema: StructType, rows: Iterable[dict]) -> None:
    """Write one Parquet file to a landing folder."""
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), folder / f"{next(_ids):08d}.parquet")
