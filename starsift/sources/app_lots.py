"""Hash clustering of stored keys to enable data skipping in lookups.

Rows are sorted by `key_place`: first by `app_lot`, one of a fixed number of app hash buckets, and
then by a hash of the key. Parquet stores min/max `key_place` statistics for each page, so the
amount of data read scales with the number of lookup keys:

- Small key sets are pushed down as `key_place` filters, so only candidate pages are read.
- Large key sets are first semi-joined against the narrow `key_place` column alone. Older files
  have few matches, so their other columns are still read only from candidate pages.
- If there are also many matches, only the buckets of other apps are skipped.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from starsift.operators.joins import Lookup, fits_broadcast

APP_BUCKETS = 1024

# Parquet options for files queried by `key_place`, which need no exact min/max for string columns.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "512",
    "parquet.columnindex.truncate.length": "1",
}

# Up to this size in bytes, a full scan is cheaper than page pruning.
MIN_SEARCH_BYTES = 1 << 20

# This setting caps the IN list size that Parquet can skip pages by, so lookups use multiple lists.
_LIST_LENGTH_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_MAX_LISTS = 16
_KEY_BITS, _BUCKET_BITS = 40, 13


def app_lot() -> Column:
    """Return the hash bucket for a row's `app_id`."""
    return pmod(xxhash64("app_id"), lit(APP_BUCKETS)).cast("int")


def key_place(key: Sequence[str], num_buckets: int = 1) -> Column:
    """Compute a row's sort key. In a table bucketed by `key`, each bucket has its own range."""
    bucket = pmod(F.hash(*key), lit(num_buckets)).cast("long") % (1 << _BUCKET_BITS)
    key_hash = shiftrightunsigned(xxhash64(*key), 64 - _KEY_BITS)
    return shiftleft(bucket * APP_BUCKETS + app_lot(), _KEY_BITS) + key_hash


def with_bucket_columns(
    rows: DataFrame, key: Sequence[str], num_buckets: int = 1
) -> DataFrame:
    """Add the `app_lot` and `key_place` columns."""
    return rows.withColumns(
        {"app_lot": app_lot(), "key_place": key_place(key, num_buckets)}
    )


class LookupKeys:
    """The distinct keys of a DataFrame, used to look up rows in much larger tables."""

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self._key, self._spark = key, rows.sparkSession
        metrics = {"lots": collect_set(app_lot())} if "app_id" in key else {}
        self._keys = Lookup(rows.select(*key).distinct(), count=count("*"), **metrics)

    def pick(
        self, table: DataFrame, table_bytes: int = 0, num_buckets: int = 1
    ) -> DataFrame:
        """Filter `table` to rows matching these keys, pruning on `key_place` if available."""
        if "key_place" in table.columns:
            table = table.filter(col("app_lot").isin(self._keys.measured["lots"]))
            if table_bytes > MIN_SEARCH_BYTES and fits_broadcast(
                self._spark, self._keys.size
            ):
                table = self._around_hits(table, num_buckets)
        return self._keys.keep_listed(table.drop("app_lot", "key_place"), self._key)

    def _around_hits(self, table: DataFrame, num_buckets: int) -> DataFrame:
        list_size = int(self._spark.conf.get(_LIST_LENGTH_SETTING))
        max_values = list_size * _MAX_LISTS
        hashes = self._keys.table.select(
            key_place(self._key, num_buckets).alias("key_place")
        )
        if self._keys.measured["count"] > max_values:
            hashes = table.select("key_place").join(
                broadcast(hashes), "key_place", "left_semi"
            )
        literals = [f"{value}L" for (value,) in hashes.limit(max_values + 1).collect()]
        if len(literals) > max_values:
            return table
        predicates = [
            f"key_place IN ({', '.join(batch)})"
            for batch in batched(literals, max(list_size, 1))
        ]
        return table.filter(" OR ".join([*predicates, "key_place IS NULL"]))
