"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("ingest", "upkeep", "enrichment", "dashboard", "insights", "text", "live")


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_statements() -> dict[str, str]:
    """Return the DuckDB reference SQL for each query expressible in SQL, keyed by query name."""
    return {
        name: expand_sql(sql)
        for area in AREAS
        for name, sql in _read_sql_files(area).items()
    }


def expand_sql(sql: str) -> str:
    """Recursively replace each `$name` placeholder with the contents of `shared/name.sql`."""
    return re.sub(
        r"\$(\w+)",
        lambda match: expand_sql(_read_sql_files("shared")[match[1]]).rstrip(),
        sql,
    )


@cache
def _read_sql_files(folder: str) -> dict[str, str]:
    entries = sorted((resources.files(__package__) / folder).iterdir(), key=str)
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }
