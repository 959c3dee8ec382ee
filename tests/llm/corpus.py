"""Small test corpora. All texts, languages and addresses in them are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni ta ti".split(),
    "bb": "schö ber ach ung ein ver zu tz ü lich".split(),
    "cc": "жа ло ни ве ру ск да по ть ом".split(),
}

# Nulls, blanks, special characters, a duplicate row, a duplicate ID, and very long texts and words.
EDGE_CASE_ROWS = [
    (-3, None),
    (-2, ""),
    (-1, " \t\n\v\f\r"),
    (None, "no id here"),
    (None, None),
    (9001, "One"),
    (9002, "twice the same row"),
    (9002, "twice the same row"),
    (9002, "the same id, another text"),
    (9003, "ÉCOLE d'été \x00 😀 İstanbul 中文  <|endoftext|> x\r\n\n y "),
    (9004, "12345 !!! ..."),
    (9005, " ".join(f"w{i % 7001}" for i in range(30_000))),
    (2**63 - 1, "z" * 20_000),
]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column with a dotted name, and columns that may collide with an operator's own."""
    return df.withColumns({name: lit("mine") for name in (*names, "dotted.name")})


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def run_duckdb_query(query: str, **tables: DataFrame) -> list[tuple]:
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection.sql(query).fetchall()
