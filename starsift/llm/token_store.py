"""Token ids in flat binary shards, with constant-time access by document.

A store is a directory that contains

- `shards/N.ids`: raw little-endian ids. Concatenating the shards gives all documents in order;
- `index/N.mph`: one partition of a minimal perfect hash of the `doc_id`s: the number of keys, the
  pilots, and a `SLOT_DTYPE` record per key with its fingerprint and the location of its ids. The
  keys themselves are not stored;
- `catalog`: a Parquet table of every document's location, from which the index is built;
- `manifest.json`: the id dtype and each shard's start offset. It is written last, so a store
  without one is incomplete.

Files are accessed through PyArrow, so the path may be any URI that PyArrow supports.
"""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    floor,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from starsift import files
from starsift.llm import perfect_hash
from starsift.llm.tables import select_id_and_text, estimate_partition_count
from starsift.llm.texts import lengths_to_offsets, pack_binary, slices, unpack_binary
from starsift.llm.tokens import SHARING_BYTES, TextEncoder
from starsift.operators.lineage import save_table

HEADER_DTYPE = np.dtype("<u8")
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)

_LOCATION_FIELDS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_TOKENS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A fully written store. `get` needs no Spark session, so training jobs can use it directly."""

    path: str
    dtype: str
    end_id: int
    shard_starts: list[int]
    index_parts: int

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        """Open the store at a URI or an absolute local path."""
        with _open_input(f"{path}/manifest.json") as file:
            return cls(**json.loads(file.read()) | {"path": path})

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids in four reads at any store size, or None if not found.

        The fingerprint check has a false positive rate of 1 in 2**32 for a missing `doc_id`.
        """
        key = np.array([doc_id])
        partition_id = perfect_hash.partition_ids(key, self.index_parts)[0]
        with _open_input(_index_path(self.path, partition_id)) as index:
            n_keys = int(_read_array(index, HEADER_DTYPE, 0)[0])
            if n_keys == 0:
                return None
            bucket = perfect_hash.bucket_ids(key, n_keys)[0]
            pilot = _read_array(
                index, perfect_hash.PILOT_DTYPE, bucket, skip=HEADER_DTYPE.itemsize
            )
            slot_index = perfect_hash.slot_indices(key, pilot, n_keys)[0]
            (slot,) = _read_array(
                index, SLOT_DTYPE, slot_index, skip=_slots_offset(n_keys)
            )
        if slot["fingerprint"] != perfect_hash.key_fingerprints(key)[0]:
            return None
        with _open_input(_shard_path(self.path, slot["shard"])) as shard:
            return _read_array(
                shard, np.dtype(self.dtype), slot["offset"], slot["n_tokens"]
            )

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Look up each distinct `doc_id` in the index and read it, skipping missing and null ids.

        Returns `doc_id`, `start` (the document's token offset in the store), `n_tokens`, and `ids`
        as little-endian unsigned 32-bit integers.
        """
        return self._read_places(self._locate(doc_ids))

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Read every document as in `fetch`, falling back to the catalog for unindexed ones."""
        catalog = spark.read.schema(_LOCATION_SCHEMA).parquet(f"{self.path}/catalog")
        indexed = self._locate(catalog)
        unindexed = catalog.join(
            _first_locations(catalog), ["shard", "offset"], "left_anti"
        )
        return self._read_places(indexed.unionByName(unindexed))

    def _locate(self, doc_ids: DataFrame) -> DataFrame:
        """Look up locations one index partition at a time, streaming the keys to tolerate skew."""
        path = self.path

        def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            load = lru_cache(maxsize=1)(
                lambda part: _load_index(_index_path(path, part))
            )
            for batch in batches:
                keys, parts = batch["doc_id"].to_numpy(), batch["part"].to_numpy()
                yield from (
                    _lookup_locations(keys[parts == p], *load(p))
                    for p in np.unique(parts)
                )

        keys = doc_ids.select(col("doc_id").cast("long")).dropna().distinct()
        partitioned = _with_index_partition(keys, self.index_parts).hint(
            "rebalance", "part"
        )
        return partitioned.sortWithinPartitions("part").mapInArrow(
            probe_index, _LOCATION_SCHEMA
        )

    def _read_places(self, locations: DataFrame) -> DataFrame:
        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shards, offsets, lengths = (
                    batch[name].to_numpy() for name in _LOCATION_FIELDS
                )
                for start, end in _coalesce_reads(shards, offsets, lengths):
                    bounds = lengths_to_offsets(lengths[start:end])
                    with _open_input(_shard_path(self.path, shards[start])) as shard:
                        ids = _read_array(
                            shard, np.dtype(self.dtype), offsets[start], bounds[-1]
                        )
                    columns = {
                        "doc_id": batch["doc_id"][start:end],
                        "start": self.shard_starts[shards[start]] + offsets[start:end],
                        "n_tokens": lengths[start:end],
                        "ids": pack_binary(ids.astype("<u4"), bounds),
                    }
                    yield pa.record_batch(columns)

        # Location rows are tiny compared to the ids they point to, so pin the partition count.
        read_block = floor(col("offset") / _TOKENS_PER_READ)
        return (
            locations.repartition(len(self.shard_starts), "shard", read_block)
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_tokens, "doc_id long, start long, n_tokens long, ids binary"
            )
        )


def write_token_store(
    docs: DataFrame,
    encoder: TextEncoder,
    path: str,
    text_bytes_per_shard: int = 32 << 20,
    keys_per_index_part: int = 1 << 20,
) -> TokenStore:
    """Tokenize every text in full and write a new store, in ascending order of `doc_id`.

    A null or empty text is stored as just the end id. Every row is stored, with null `doc_id`s
    last. Rows with a duplicate `doc_id` are ordered by text hash, and the index points to the
    first. Empty input produces an empty store. Raises `FileExistsError` if `path` is not empty.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty.")
    path = files.qualify_path(spark, path)
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = estimate_partition_count(docs, text_bytes, text_bytes_per_shard)
    catalog = save_table(
        _write_shards(docs, encoder, path, n_shards), f"{path}/catalog"
    )

    shard_stats = (
        catalog.groupBy("shard").agg(F.sum("n_tokens"), F.count("doc_id")).collect()
    )
    sizes = {shard: n_tokens for shard, n_tokens, _ in shard_stats}
    preceding_sizes = [sizes.get(shard, 0) for shard in range(max(sizes, default=0))]
    shard_starts = list(accumulate(preceding_sizes, initial=0))
    n_partitions = max(
        1, math.ceil(sum(n_keys for *_, n_keys in shard_stats) / keys_per_index_part)
    )
    _write_index(catalog, path, n_partitions)

    store = TokenStore(
        path, encoder.dtype.str, encoder.end_id, shard_starts, n_partitions
    )
    with _atomic_write(f"{path}/manifest.json") as manifest:
        manifest.write(json.dumps(asdict(store)).encode())
    return store


def _write_shards(
    docs: DataFrame, encoder: TextEncoder, path: str, n_shards: int
) -> DataFrame:
    """Write shards and return document locations. A total sort order makes retries idempotent."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in slices(batch["text"], SHARING_BYTES)
        )
        shard_id = TaskContext.get().partitionId()
        n_written = 0
        encode = encoder.for_task()
        with _atomic_write(_shard_path(path, shard_id)) as shard:
            for batch in chunks:
                ids, bounds = unpack_binary(encode(batch["text"]), encoder.dtype)
                shard.write(pa.py_buffer(ids))
                locations = [
                    np.full(len(batch), shard_id),
                    n_written + bounds[:-1],
                    np.diff(bounds),
                ]
                yield pa.record_batch(
                    [batch["doc_id"], *locations], ["doc_id", *_LOCATION_FIELDS]
                )
                n_written += len(ids)

    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    return (
        # Salt with the source partition id so that duplicate rows can be split across shards.
        docs.withColumns(
            {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        )
        .repartitionByRange(n_shards, *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", make_valid_utf8("text").alias("text"))
        .mapInArrow(write_shard, _LOCATION_SCHEMA)
    )


def _write_index(catalog: DataFrame, path: str, n_partitions: int) -> None:
    def write_partition(group_key: tuple, locations: pa.Table) -> pa.Table:
        _write_index_partition(locations, _index_path(path, group_key[0].as_py()))
        return locations.select(["part"])[:1]

    by_partition = _with_index_partition(
        _first_locations(catalog), n_partitions
    ).groupBy("part")
    written = by_partition.applyInArrow(write_partition, "part long")
    for partition_id in set(range(n_partitions)) - {
        row.part for row in written.collect()
    }:
        empty_table = pa.table(dict.fromkeys(catalog.columns, np.zeros(0, np.int64)))
        _write_index_partition(empty_table, _index_path(path, partition_id))


def _write_index_partition(locations: pa.Table, uri: str) -> None:
    keys = locations["doc_id"].to_numpy()
    pilots = perfect_hash.find_pilots(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slot_indices = _lookup_slot_indices(keys, pilots, len(keys))
    slots["fingerprint"][slot_indices] = perfect_hash.key_fingerprints(keys)
    for name in _LOCATION_FIELDS:
        slots[name][slot_indices] = locations[name].to_numpy()
    with _atomic_write(uri) as index:
        for section in (np.array([len(keys)], HEADER_DTYPE), pilots, slots):
            index.write(section.tobytes())


def _first_locations(catalog: DataFrame) -> DataFrame:
    first = F.min(struct(*_LOCATION_FIELDS)).alias("place")
    return (
        catalog.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(first)
        .select("doc_id", "place.*")
    )


def _with_index_partition(df: DataFrame, n_partitions: int) -> DataFrame:
    @arrow_udf("long")
    def get_partition_ids(keys: pa.Array) -> pa.Array:
        return pa.array(perfect_hash.partition_ids(keys.to_numpy(), n_partitions))

    return df.withColumn("part", get_partition_ids("doc_id"))


def _load_index(uri: str) -> tuple[np.ndarray, np.ndarray]:
    with _open_input(uri) as index:
        n_keys = int(_read_array(index, HEADER_DTYPE, 0)[0])
        n_pilots = perfect_hash.bucket_count(n_keys)
        pilots = _read_array(
            index, perfect_hash.PILOT_DTYPE, 0, n_pilots, skip=HEADER_DTYPE.itemsize
        )
        return pilots, _read_array(
            index, SLOT_DTYPE, 0, n_keys, skip=_slots_offset(n_keys)
        )


def _lookup_locations(
    keys: np.ndarray, pilots: np.ndarray, slots: np.ndarray
) -> pa.RecordBatch:
    keys = keys if len(slots) else keys[:0]
    candidates = slots[_lookup_slot_indices(keys, pilots, len(slots))]
    is_match = candidates["fingerprint"] == perfect_hash.key_fingerprints(keys)
    locations = {
        name: candidates[name][is_match].astype(np.int64) for name in _LOCATION_FIELDS
    }
    return pa.record_batch({"doc_id": keys[is_match], **locations})


def _lookup_slot_indices(
    keys: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    return perfect_hash.slot_indices(
        keys, pilots[perfect_hash.bucket_ids(keys, n_keys)], n_keys
    )


def _coalesce_reads(shards: np.ndarray, offsets: np.ndarray, lengths: np.ndarray):
    """Return the index ranges of contiguous documents that can be fetched in a single read."""
    is_boundary = (np.diff(shards) != 0) | (np.diff(offsets) != lengths[:-1])
    is_boundary |= np.diff(offsets // _TOKENS_PER_READ) != 0
    return pairwise([0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(shards)])


def _slots_offset(n_keys: int) -> int:
    return (
        HEADER_DTYPE.itemsize
        + perfect_hash.PILOT_DTYPE.itemsize * perfect_hash.bucket_count(n_keys)
    )


def _shard_path(path: str, shard_id: int) -> str:
    return f"{path}/shards/{shard_id:07d}.ids"


def _index_path(path: str, partition_id: int) -> str:
    return f"{path}/index/{partition_id:07d}.mph"


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int = 1, skip: int = 0
):
    size = dtype.itemsize
    return np.frombuffer(
        file.read_at(int(count) * size, skip + int(start) * size), dtype, count
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    # Hadoop formats local paths as `file:/...` without percent-encoding them.
    return FileSystem.from_uri(uri.removeprefix("file:"))


def _open_input(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file unique to this attempt, and rename it on success."""
    fs, path = _resolve_uri(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)
