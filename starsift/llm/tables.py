"""Partition sizing, sampling, materialization and broadcast helpers for corpus operators."""

import math
import pickle
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from starsift import files
from starsift.operators.lineage import (
    materialize,
    save_with_metrics,
    save_table,
    scratch_folder,
)
from starsift.operators.ranking import first_per_key

# Number of discrete steps per halving of the sampling rate.
_STEPS_PER_HALVING = 16
_HASH_BUCKETS = 1 << 16


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a long, `text` as a string, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it differs from every lowercased column name."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` to the shared directory, computing aggregate metrics during the write."""
    return save_with_metrics(materialize, df, **metrics)


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize `df` to the shared directory, bucketed so that joins on `key` avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    # Bucketing requires a catalog table. The files and the DataFrame stay valid after it is dropped.
    try:
        writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(spark, scratch_folder(spark))
        )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` variant for loops that deletes each table once the next is written."""
    parent_dir = scratch_folder(spark)
    with ExitStack() as cleanup_stack:

        def save(df: DataFrame) -> DataFrame:
            with cleanup_stack.pop_all():
                table_dir = cleanup_stack.enter_context(
                    files.own_folder(spark, parent_dir)
                )
                return save_table(df, f"{table_dir}/rows")

        yield save


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a size-bounded model with its code, so executors don't need that code installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return df.sparkSession.sparkContext.broadcast(CloudpickleWrapper())


def estimate_partition_count(df: DataFrame, total_size: int, target_size: int) -> int:
    """Return enough partitions to meet `target_size` per partition and keep every core busy."""
    return max(
        math.ceil(total_size / target_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def collect_in_chunks(
    df: DataFrame,
    key_cols: Sequence[str],
    max_bytes: int,
    row_bytes: Column | None = None,
) -> Iterator[pa.Table]:
    """Collect all rows to the driver in one or more chunks of at most `max_bytes`.

    `row_bytes` defaults to the byte length of `text`. Chunks consist of whole hash buckets, so rows
    with the same key stay together. A chunk exceeds the limit only if a single bucket does.
    """
    bucket = pmod(xxhash64(*key_cols), lit(_HASH_BUCKETS))
    row_bytes = octet_length("text") if row_bytes is None else row_bytes
    bucket_sizes = df.groupBy(bucket).agg(F.sum(zeroifnull(row_bytes) + 8)).collect()
    first_bucket, chunk_bytes = 0, 0
    for bucket_id, size in sorted(bucket_sizes):
        if chunk_bytes and chunk_bytes + size > max_bytes:
            yield df.filter(bucket.between(first_bucket, bucket_id - 1)).toArrow()
            first_bucket, chunk_bytes = bucket_id, 0
        chunk_bytes += size
    yield df.filter(bucket >= first_bucket).toArrow()


def sample_texts(
    df: DataFrame, max_bytes: int, share_among: str | None = None
) -> DataFrame:
    """Deterministically sample whole rows up to `max_bytes` of `text`, or return all if they fit.

    Rows are hashed on `doc_id` and `text` into buckets of geometrically decreasing size. Buckets
    are measured exactly and selected from the smallest up while they fit. To stratify the sample,
    set `share_among` to a low-cardinality, non-null column; each stratum gets an equal byte budget.
    If none of a stratum's buckets fits, its shortest text is included anyway.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", "text"), 11) + 1) / float(1 << 53)
    bucket = floor(-log2(uniform) * _STEPS_PER_HALVING)
    stratum = col(share_among) if share_among else lit(0)
    bucket_key = xxhash64(stratum, bucket)
    # Apply a minimum size, since even an empty text has per-row overhead.
    size = F.sum(greatest(octet_length("text"), lit(64)))
    buckets = df.groupBy(
        bucket.alias("lot"), stratum.alias("stratum"), bucket_key.alias("tag")
    )
    buckets = buckets.agg(size.alias("size")).collect()
    stratum_budget = max_bytes / max(1, len({row.stratum for row in buckets}))
    used_bytes, selected_keys = Counter(), []
    for row in sorted(buckets, reverse=True):
        if used_bytes[row.stratum] + row.size <= stratum_budget:
            used_bytes[row.stratum] += row.size
            selected_keys.append(row.tag)
    if len(selected_keys) == len(buckets):
        return df
    sample = df.filter(bucket_key.isin(selected_keys))
    if missing_strata := {
        row.stratum for row in buckets if not used_bytes[row.stratum]
    }:
        shortest_first = [octet_length("text"), xxhash64(*df.columns)]
        fallback_df = df.filter(stratum.isin(*missing_strata))
        sample = sample.union(first_per_key(fallback_df, [stratum], shortest_first))
    return sample
