"""Word shingle sets, and prefix-filter blocking keys that similar sets are guaranteed to share.

Order all shingles by ascending document frequency. If two sets share `p` percent of their shingles,
their prefixes, the first `100 - p` percent of each, overlap (Chaudhuri et al., 2006). Each set gets
the blocking keys (`cells`) of its prefix shingles. A shingle's key is derived from one of the
documents containing it, so near duplicates need only a few keys rather than one per shingle. A
shingle that occurs in a single document needs no key.

There are hundreds of shingles per document, so they are counted in packed arrays. Each block of
documents sends 32-bit hashes (`tags`) of its distinct shingles to hash buckets (`lot`), and each
bucket responds for the shared ones. Even a shingle found in a third of all documents costs only one
tag per block. Two shingles whose tags collide count as one more frequent shingle, which changes the
order but causes no false negatives.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, octet_length, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from starsift.llm.tables import estimate_partition_count
from starsift.llm.texts import (
    WHITE_SPACE_TABLE,
    Words,
    rebatch_by_size,
    to_list_array,
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_bounds,
    ngram_hashes,
    slices,
    to_struct_array,
    segment_sums,
    unpack_binary,
)

# Bytes of text per document block and per shingle hash bucket.
_BLOCK_BYTES, _LOT_BYTES = 8 << 20, 12 << 20

_DOCUMENT_SCHEMA = "doc_id long, text_hash long, n_shingles long, digest binary"
# One row holds a block's documents and, in `further`, each shingle's postings after the first.
_BLOCK_SCHEMA = (
    f"block long, documents array<struct<{_DOCUMENT_SCHEMA}>>, further binary"
)
_FREQUENCY_REQUEST_SCHEMA = f"{_BLOCK_SCHEMA}, lot long, first_entry long, tags binary, holders binary, repeats binary"

# `entry` indexes a block's distinct shingles, and `holder` indexes its documents.
_POSTING_DTYPE = np.dtype([("entry", "<u4"), ("holder", "<u2")])
_FREQUENCY_RESPONSE_DTYPE = np.dtype(
    [*_POSTING_DTYPE.descr, ("frequency", "<u4"), ("cell", "<u8")]
)


def shingle_sets(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's distinct shingles as packed 64-bit hashes, in ascending order.

    A text shorter than `shingle_words` yields one shingle. Null texts and texts without words
    yield none.
    """
    words = Words.of(texts, WHITE_SPACE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    offsets = lengths_to_offsets(counts)
    hashes = np.empty(offsets[-1], np.uint64)
    for width, ngrams in ngram_hashes(words.hashes(), shingle_words):
        lengths = counts * (widths == width)
        hashes[concat_ranges(offsets[:-1], lengths)] = mix64(
            ngrams[concat_ranges(words.bounds[:-1], lengths)]
        )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return pack_binary(
        hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))
    )


def compute_blocking_keys(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute `n_shingles`, `digest` and blocking keys (`cells`) for each document.

    `docs` has `doc_id`, `text_hash` and `text`. Equal shingle sets have the same 128-bit digest.
    Two sets with a Jaccard similarity of at least `min_percent` share a blocking key.
    """
    n_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    n_buckets = estimate_partition_count(docs, n_bytes, _LOT_BYTES)
    schema = to_arrow_schema(StructType.fromDDL(_FREQUENCY_REQUEST_SCHEMA))

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 24
        for block, rows in enumerate(
            rebatch_by_size(batches, _BLOCK_BYTES), first_block
        ):
            for columns in _build_frequency_requests(
                block, rows, shingle_words, n_buckets
            ):
                nulls = {
                    field.name: pa.nulls(len(columns["lot"]), field.type)
                    for field in schema
                }
                yield pa.record_batch(nulls | columns, schema=schema)

    return (
        # Sort so that a retried task produces the same blocks regardless of input row order.
        docs.sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(emit_requests, _FREQUENCY_REQUEST_SCHEMA)
        .groupBy("lot")
        .applyInArrow(_resolve_frequency_requests, f"{_BLOCK_SCHEMA}, answers binary")
        .groupBy("block")
        .applyInArrow(
            lambda rows: _select_prefix_keys(rows, min_percent),
            f"{_DOCUMENT_SCHEMA}, cells array<long>",
        )
        .withColumn("cells", array_distinct("cells"))
    )


def _build_frequency_requests(
    block: int, rows: pa.RecordBatch, shingle_words: int, n_buckets: int
) -> Iterator[dict]:
    """Yield the block's metadata row, then one request row per bucket that its shingles hash to."""
    texts = rows["text"]
    sets = pa.concat_arrays(
        [shingle_sets(texts[chunk], shingle_words) for chunk in slices(texts)]
    )
    hashes, offsets = unpack_binary(sets, np.uint64)
    documents = to_struct_array(
        doc_id=rows["doc_id"],
        text_hash=rows["text_hash"],
        n_shingles=np.diff(offsets),
        digest=[
            xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
    )
    doc_indices = np.repeat(np.arange(len(rows), dtype=np.uint64), np.diff(offsets))
    postings = np.sort(hashes << 16 | doc_indices)
    runs = run_bounds(postings >> 16)
    entries = postings[runs[:-1]]
    repeats = np.diff(runs) - 1
    extra_postings = np.empty(repeats.sum(), _POSTING_DTYPE)
    extra_postings["entry"] = np.repeat(np.arange(len(entries)), repeats)
    extra_postings["holder"] = postings[concat_ranges(runs[:-1] + 1, repeats)].astype(
        np.uint16
    )
    yield {
        "block": [block],
        "documents": pa.ListArray.from_arrays([0, len(rows)], documents),
        "further": [extra_postings.tobytes()],
        "lot": (mix64(np.array([block], np.uint64)) % np.uint64(n_buckets)).astype(
            np.int64
        ),
    }
    buckets = ((entries >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    bucket_offsets = run_bounds(buckets)
    yield {
        "block": np.full(len(bucket_offsets) - 1, block),
        "lot": buckets[bucket_offsets[:-1]],
        "first_entry": bucket_offsets[:-1],
        "tags": pack_binary((entries >> 16).astype("<u4"), bucket_offsets),
        "holders": pack_binary(entries.astype("<u2"), bucket_offsets),
        "repeats": pack_binary(
            repeats.clip(max=(1 << 16) - 1).astype("<u2"), bucket_offsets
        ),
    }


def _resolve_frequency_requests(rows: pa.Table) -> pa.Table:
    """Return the frequency and blocking key of the shared shingles in each request of a bucket."""
    tags, offsets = unpack_binary(rows["tags"].combine_chunks(), "<u4")
    doc_indices, repeats = (
        unpack_binary(rows[n].combine_chunks(), "<u2")[0]
        for n in ("holders", "repeats")
    )
    by_tag = np.sort(
        tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
    )
    positions = by_tag.astype(np.uint32)
    runs = run_bounds(by_tag >> 32)
    frequencies = np.diff(runs) + segment_sums(repeats[positions], runs)
    shared_runs = np.flatnonzero(frequencies > 1)
    lengths = runs[shared_runs + 1] - runs[shared_runs]
    positions = positions[concat_ranges(runs[shared_runs], lengths)]
    row_idx = np.searchsorted(offsets, positions, "right") - 1
    doc_keys = mix64(
        rows["block"].to_numpy().view(np.uint64)[row_idx] << 16 | doc_indices[positions]
    )

    responses = np.empty(len(positions), _FREQUENCY_RESPONSE_DTYPE)
    responses["entry"] = (
        rows["first_entry"].fill_null(0).to_numpy()[row_idx]
        + positions
        - offsets[row_idx]
    )
    responses["holder"] = doc_indices[positions]
    responses["frequency"] = np.repeat(
        frequencies[shared_runs].clip(max=(1 << 32) - 1), lengths
    )
    responses["cell"] = np.repeat(
        np.minimum.reduceat(doc_keys, lengths_to_offsets(lengths)[:-1]), lengths
    )
    order = np.argsort(positions)
    packed = pack_binary(responses[order], np.searchsorted(positions[order], offsets))
    return rows.select(["block", "documents", "further"]).append_column(
        "answers", packed
    )


def _select_prefix_keys(rows: pa.Table, min_percent: int) -> pa.Table:
    """Return a block's documents with the blocking keys of their prefix (rarest) shingles."""
    documents = rows["documents"].combine_chunks().flatten()
    responses, _ = unpack_binary(
        rows["answers"].combine_chunks(), _FREQUENCY_RESPONSE_DTYPE
    )
    extra_postings, _ = unpack_binary(rows["further"].combine_chunks(), _POSTING_DTYPE)
    by_entry = np.argsort(responses["entry"])
    extra_responses = responses[
        by_entry[np.searchsorted(responses["entry"][by_entry], extra_postings["entry"])]
    ]
    extra_responses["holder"] = extra_postings["holder"]
    postings = np.concatenate([responses, extra_responses])

    n_shared = np.bincount(postings["holder"], minlength=len(documents))
    min_overlap = -(-min_percent * documents.field("n_shingles").to_numpy() // 100)
    prefix_lengths = (n_shared - min_overlap + 1).clip(0, n_shared)
    postings = postings[prefix_lengths[postings["holder"]] > 0]
    postings = postings[
        np.lexsort([postings[name] for name in ("cell", "frequency", "holder")])
    ]
    prefixes = postings[
        concat_ranges(
            lengths_to_offsets(n_shared * (prefix_lengths > 0))[:-1], prefix_lengths
        )
    ]
    blocking_keys = to_list_array(
        prefixes["cell"].astype(np.int64), prefixes["holder"], len(documents)
    )
    return pa.Table.from_struct_array(documents).append_column("cells", blocking_keys)
