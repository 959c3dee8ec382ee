"""Batch sequences of similar length, using length buckets chosen to minimise padding."""

import math
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from starsift.llm.tables import select_id_and_text
from starsift.llm.texts import lengths_to_offsets
from starsift.llm.tokens import TextEncoder
from starsift.operators.joins import Lookup
from starsift.operators.lineage import materialize
from starsift.operators.ranking import number_rows


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the upper bounds of at most `n_buckets` length buckets that minimise total padding.

    `histogram` maps each length to its sequence count. Uses dynamic programming: at stage `k`,
    `cost[j]` is the minimum padded size of the `j` shortest lengths in `k` buckets. Ties go to the
    lower boundary.
    """
    lengths = sorted(histogram)
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths])
    cost = cum_counts * np.array([0, *lengths])
    backpointers = []
    for k in range(1, min(n_buckets, len(lengths))):
        next_cost, splits = cost.copy(), np.zeros(len(cost), int)
        for end in range(k + 1, len(cost)):
            totals = (
                cost[k:end] + (cum_counts[end] - cum_counts[k:end]) * lengths[end - 1]
            )
            splits[end], next_cost[end] = k + totals.argmin(), totals.min()
        cost = next_cost
        backpointers.append(splits)
    ends = accumulate(
        reversed(backpointers), lambda end, splits: splits[end], initial=len(lengths)
    )
    return sorted(lengths[end - 1] for end in ends if end)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Encode documents and assign them to batches of at most `batch_tokens`, including padding.

    Documents longer than `max_length` tokens are split into several sequences, not truncated.
    Returns one row per sequence: `doc_id`, `token_start` within the document, `n_tokens`, `bucket`,
    the bucket's `padded_length`, `batch_id`, `batch_row`, and the unpadded `ids` in the encoder's
    binary format.

    Within a bucket, sequences are shuffled by `seed`, independently of partitioning, and only the
    last batch may be partial. A null or empty text encodes to just the end token. Rows with a null
    or duplicate `doc_id` are packed like any other, and empty input produces no batches.
    """
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "There must be a bucket, and a batch must hold the longest sequence."
        )
    sequences = materialize(_encode_sequences(docs, encoder, max_length, seed))
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, n_buckets) or [max_length]

    bucket_sizes = np.zeros(len(boundaries), np.int64)
    for length, count in histogram.items():
        bucket_sizes[np.searchsorted(boundaries, length)] += count
    batch_sizes = batch_tokens // np.array(boundaries)
    batch_offsets = lengths_to_offsets(-(-bucket_sizes // batch_sizes))

    def lookup_by_bucket(values):
        return lit([int(value) for value in values]).cast("array<long>")[col("bucket")]

    bucket = sum((col("n_tokens") > boundary).cast("int") for boundary in boundaries)
    rank = col("rank")
    batch_size = lookup_by_bucket(batch_sizes)
    return _rank_in_bucket(sequences.withColumn("bucket", bucket)).select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets) + call_function("div", rank, batch_size)
        ).alias("batch_id"),
        (rank % batch_size).alias("batch_row"),
        "ids",
    )


def build_padded_batches(
    sequences: DataFrame, encoder: TextEncoder, pad_id: int
) -> DataFrame:
    """Collate `pack_documents` output into one row per batch: `lengths` and a padded `ids` matrix."""
    row_bytes = (col("padded_length") * encoder.dtype.itemsize).cast("int")
    padded_ids = rpad("ids", row_bytes, lit(np.array(pad_id, encoder.dtype).tobytes()))
    rows = sort_array(
        collect_list(struct("batch_row", "n_tokens", padded_ids.alias("ids")))
    )
    return (
        sequences.groupBy("batch_id", "padded_length")
        .agg(rows.alias("rows"))
        .select(
            "batch_id",
            "padded_length",
            col("rows.n_tokens").alias("lengths"),
            aggregate("rows.ids", lit(b""), lambda acc, row: concat(acc, row)).alias(
                "ids"
            ),
        )
    )


def _encode_sequences(
    docs: DataFrame, encoder: TextEncoder, max_length: int, seed: int
) -> DataFrame:
    itemsize = encoder.dtype.itemsize
    start = col("token_start")
    n_ids = (F.length("ids") / itemsize).cast("long")
    return (
        select_id_and_text(docs)
        .select("doc_id", encoder.ids("text").alias("ids"))
        .withColumn(
            "token_start", explode(sequence(lit(0), n_ids - 1, lit(max_length)))
        )
        .withColumn(
            "ids",
            substring("ids", (start * itemsize + 1).cast("int"), max_length * itemsize),
        )
        .withColumn("n_tokens", n_ids)
        .withColumn("draw", xxhash64(lit(seed), "doc_id", start, "ids"))
        .withColumn("copy", monotonically_increasing_id())
    )


def _rank_in_bucket(sequences: DataFrame) -> DataFrame:
    """Rank the rows of each bucket by their random sort key (`draw`), one key range per task.

    Duplicate rows share a sort key. If they skew a range, it is ranked across multiple tasks.
    """
    n_partitions = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_range = sequences.withColumn(
        "range", shiftright("draw", 63 - math.ceil(math.log2(n_partitions)))
    )
    keys = ["bucket", "range"]
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("range")) - col(
        "count"
    )
    offsets = Lookup(
        with_range.groupBy(keys).count().select(*keys, offset.alias("before"))
    )
    numbered = number_rows(
        offsets.join(with_range, keys), keys, ["draw", "doc_id", "token_start", "copy"]
    )
    return numbered.withColumn("rank", col("before") + col("row_no") - 1)
