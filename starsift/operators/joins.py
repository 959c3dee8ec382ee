"""Joins against derived tables whose size is only known at runtime.

Each table is measured first. If it fits within `spark.starsift.broadcastMaxBytes`, it is broadcast
and the other side is not shuffled. Otherwise both sides are shuffled, and adaptive query execution
(AQE) splits skewed partitions. AQE only does so if each side has its own shuffle and no downstream
step relies on the join's partitioning. Packing the join keys into one struct ensures both.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    log1p,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starsift.operators.lineage import checkpoint, materialize, save_with_metrics

BROADCAST_LIMIT_SETTING = "spark.starsift.broadcastMaxBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# A tier's rows and keys are broadcast as separate hash tables, about this many times its raw size.
_TIER_OVERHEAD = 3


class Lookup:
    """A lookup table that is checkpointed and measured once, for joins with much larger tables.

    Its `size` in bytes and any extra metrics in `measured` are collected during the write.
    """

    def __init__(self, table: DataFrame, **metrics: Column):
        size_expr = expr(f"sum({_size_in_bytes_sql(table.schema, '')})")
        self.table, self.measured = save_with_metrics(
            checkpoint, table, size=size_expr, **metrics
        )
        self.size: int = self.measured["size"] or 0

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Inner- or left-join `rows` to the lookup table, handling skewed keys in `rows`."""
        if self._fits_broadcast():
            return rows.join(broadcast(self.table), list(on), how)
        return skew_join(rows, self.table, on, how)

    def keep_listed(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Semi-join `rows` to the lookup table, assuming at most a few rows per key.

        With no skew to handle, input already bucketed or grouped by the key avoids another shuffle.
        """
        table = broadcast(self.table) if self._fits_broadcast() else self.table
        return rows.join(table, list(on), "left_semi").select(*rows.columns)

    def _fits_broadcast(self) -> bool:
        return fits_broadcast(self.table.sparkSession, self.size)


class TieredLookup:
    """A lookup table with one row per key, tiered by the estimated lookups in `frequency_col`.

    The most frequently used rows are broadcast, up to the size limit, and only misses are shuffled.
    This suits vocabularies, whose long tail is too large to broadcast but rarely needed.
    """

    def __init__(self, table: DataFrame, frequency_col: str):
        self.table = materialize(table)
        self._common = self.table.drop(frequency_col)
        self._rare = None
        total_bytes = 0
        tier = floor(4 * log1p(frequency_col))
        size_expr = expr(f"sum({_size_in_bytes_sql(table.schema, '')})")
        for tier_id, tier_bytes in sorted(
            self.table.groupBy(tier).agg(size_expr).collect(), reverse=True
        ):
            total_bytes += tier_bytes
            if not fits_broadcast(table.sparkSession, _TIER_OVERHEAD * total_bytes):
                self._common = self.table.filter(tier > tier_id).drop(frequency_col)
                self._rare = self.table.filter(tier <= tier_id).drop(frequency_col)
                break

    def join(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner-join `rows` to the table. Scans `rows` twice unless all tiers are broadcast."""
        matched = rows.join(broadcast(self._common), list(on))
        if self._rare is None:
            return matched
        unmatched = rows.join(
            broadcast(self._common.select(*on)), list(on), "left_anti"
        )
        return matched.unionByName(skew_join(unmatched, self._rare.hint("merge"), on))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def distinct_keys(rows: DataFrame, key_cols: Sequence[str]) -> Lookup:
    """Return a lookup of the distinct keys in `rows`."""
    return Lookup(rows.select(*key_cols).distinct())


def skew_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that lets AQE split skewed keys in `rows` across tasks."""
    join_key = struct(*on)
    keyed_other = (
        other.dropna(subset=list(on)).withColumn("join_key", join_key).drop(*on)
    )
    return rows.join(keyed_other, join_key == col("join_key"), how).drop("join_key")


def flag_matching(
    rows: DataFrame, other: DataFrame, on: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean `flag` column marking keys found in `other`. Both sides may be skewed."""
    keys = other.select(*on).distinct().withColumn(flag, lit(True))
    return skew_join(rows, keys, on, "left").withColumn(flag, isnotnull(flag))


def split_skewed_groups(
    rows: DataFrame, by: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into groups of at most `max_rows` and skewed groups (None if there are none).

    Groups are counted by key hash, so a collision may occasionally mark a small group as skewed.
    """
    hash_key = ["group_hash"]
    hashed = rows.withColumn("group_hash", xxhash64(*by))
    skewed_groups = Lookup(
        hashed.groupBy(hash_key).count().filter(col("count") > max_rows)
    )
    if skewed_groups.size == 0:
        return rows, None
    non_skewed, skewed = (
        skewed_groups.join(hashed, hash_key, how) for how in ("left_anti", "left_semi")
    )
    return non_skewed.drop(*hash_key), skewed.drop(*hash_key)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _size_in_bytes_sql(data_type: DataType, value_sql: str) -> str:
    """Build SQL estimating a value's in-memory size. An empty `value_sql` means the whole row."""
    if isinstance(data_type, StructType):
        prefix = f"{value_sql}." if value_sql else ""
        return " + ".join(
            [
                "8",
                *(
                    _size_in_bytes_sql(f.dataType, f"{prefix}`{f.name}`")
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _size_in_bytes_sql(data_type.elementType, "element")
        return f"16 + zeroifnull(aggregate({value_sql}, 0L, (size, element) -> size + {element_size}))"
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + zeroifnull(octet_length({value_sql}))"
    return "8"
