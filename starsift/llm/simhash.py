"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonring filtering.

The bits are split into a ring of `d + 1` segments. If two fingerprints differ in at most `d` bits,
there is a starting segment from which every chain of `n` segments differs in fewer than `n` bits,
its proportional share of `d + 1` (Qin and Xiao, 2018). Comparing only fingerprints with such a
chain therefore misses no matches. The chain's first two segments form the shuffle key, and the rest
prune a bucket's candidates before the full Hamming distance check.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starsift.llm.components import connected_components, merge_sets
from starsift.llm.tables import (
    select_id_and_text,
    materialize_with_metrics,
    estimate_partition_count,
    unique_column_name,
)
from starsift.llm.texts import WHITE_SPACE_TABLE, Words, concat_ranges, make_text_udf
from starsift.operators.joins import Lookup, skew_join
from starsift.operators.lineage import materialize

SEED = 42

# A chain's second segment differs in at most one bit, so at most one of its subsegments differs.
_SUBSEGMENTS = 4
_ROWS_PER_TASK = 1 << 18
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a whole text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half the XXH64 hashes of the space-joined shingles, including duplicates. A text shorter than
    `shingle_words` yields one shingle. Null texts and texts without words hash to zero.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, WHITE_SPACE_TABLE)
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        first_words = concat_ranges(words.bounds[:-1], counts)
        starts = words.offsets[first_words]
        ends = words.offsets[first_words + np.repeat(widths, counts)] - 1
        shingles = map(
            words.data.tobytes().__getitem__, map(slice, starts.data, ends.data)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_words)
        )
        return pa.array(_majority_bits(hashes, counts))

    return make_text_udf(lambda: compute_simhash, "long")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each document.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest `doc_id` in the connected component. Null and empty texts have fingerprint zero, which
    is linked like any other. Rows with a null `doc_id` are linked too, but a component with only
    such rows has a null id. Duplicate input rows each produce an output row.
    """
    return _assign_groups(docs, shingle_words, max_distance, tile_rows).select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving the input columns.

    The row with the smallest `doc_id` is kept, with nulls last. Ties are broken by a hash of the
    text, and then arbitrarily.
    """
    key_col = unique_column_name(docs, "identity")
    row_number_col = unique_column_name(docs, "place")
    # A string key lets the window and the join share a partitioning, so rows are shuffled once.
    representatives = (
        _assign_groups(docs, shingle_words, max_distance, tile_rows)
        .filter(col("identity") == col("leader"))
        .select(col("identity").cast("string").alias(key_col))
    )
    return (
        docs.withColumn(key_col, _row_key().cast("string"))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .join(representatives.distinct(), key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within `max_distance`.

    Each edge links a `node` to a smaller `root`. `fingerprints` has `n_fingerprints` distinct
    values of `fingerprint`. A bucket with more than `tile_rows` rows is split into slices, and each
    pair of slices is compared in its own tile. Tasks emit spanning trees rather than all pairs.
    """
    if not 0 <= max_distance < 64 // _SUBSEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {64 // _SUBSEGMENTS - 1}.")
    chains = _chain_masks(max_distance)
    simhash = col("fingerprint")
    keys = [
        struct(lit(start).alias("start"), _bucket(simhash, start, mask).alias("bucket"))
        for start, mask in _key_masks(chains)
    ]
    keyed = fingerprints.select(simhash, inline(array(*keys)))
    skewed_buckets = (
        keyed.groupBy("bucket")
        .agg(ceil(count("*") / tile_rows).alias("slices"))
        .filter(col("slices") > 1)
    )
    n_slices = coalesce("slices", lit(1))
    step = col("step")
    slice_id = pmod(xxhash64(simhash), n_slices)
    other_slice_id = (slice_id + step) % n_slices
    tiled = (
        Lookup(skewed_buckets)
        .join(keyed, ["bucket"], "left")
        .withColumn("step", explode(sequence(lit(1), greatest(n_slices - 1, lit(1)))))
        .withColumn(
            "tile",
            xxhash64(
                "bucket",
                least(slice_id, other_slice_id),
                greatest(slice_id, other_slice_id),
            ),
        )
    )
    n_groups = estimate_partition_count(
        fingerprints, n_fingerprints * len(keys), _ROWS_PER_TASK
    )
    # Tiles from skewed buckets are the expensive ones, so each is processed as its own group.
    group_key = when(n_slices > 1, col("tile")).otherwise(pmod("tile", lit(n_groups)))
    return (
        tiled.select(simhash, "start", "tile", group_key.alias("lot"))
        .groupBy("lot")
        .applyInArrow(lambda rows: _link_tiles(rows, chains), "node long, root long")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, row key (`identity`) and the group's minimum key (`leader`)."""
    columns = fingerprint("text", shingle_words).alias("fingerprint"), _row_key().alias(
        "identity"
    )
    hashed_docs = materialize(select_id_and_text(docs).select("doc_id", *columns))
    fingerprints, metrics = materialize_with_metrics(
        hashed_docs.groupBy("fingerprint").agg(F.min("identity").alias("first")),
        count=count("*"),
    )
    edges = link_fingerprints(fingerprints, metrics["count"], max_distance, tile_rows)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = fingerprints.join(roots, "fingerprint", "left")
    components = materialize(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = skew_join(components, representatives, ["root"]).select(
        "fingerprint", "leader"
    )
    return skew_join(hashed_docs, assignments, ["fingerprint"])


def _row_key() -> Column:
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text"),
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of `counts` hashes, return the bits that are set in more than half of them."""
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    votes = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(counts))
        .reshape(-1, 256)
        .astype(float)
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _chain_masks(max_distance: int) -> np.ndarray:
    """Return masks where `[start, n]` covers `n + 1` segments from `start`; `n` bits may differ."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    segments = np.array([part.sum() for part in np.array_split(bits, max_distance + 1)])
    return np.array(
        [np.roll(segments, -start).cumsum() for start in range(len(segments))]
    )


def _key_masks(chains: np.ndarray) -> list[tuple[int, int]]:
    """Return the (start, mask) pairs used to build shuffle keys.

    Two fingerprints with a viable chain from `start` are equal under at least one of its masks.
    """
    masks = set()
    for start, chain in enumerate(chains.tolist()):
        prefix_mask = chain[:2][-1]
        second_segment = [
            1 << bit for bit in range(64) if (prefix_mask - chain[0]) >> bit & 1
        ]
        masks |= {
            (start, prefix_mask - sum(second_segment[i::_SUBSEGMENTS]))
            for i in range(_SUBSEGMENTS)
        }
    return sorted(masks)


def _bucket(simhash: Column, start: int, mask: int) -> Column:
    signed_mask = lit(int(np.uint64(mask).view(np.int64))).cast("long")
    return xxhash64(lit(start), signed_mask, simhash.bitwiseAND(signed_mask))


def _link_tiles(rows: pa.Table, chains: np.ndarray) -> pa.Table:
    """Compare each tile's pairs by increasing row offset, merging matches with union-find."""
    rows = rows.sort_by("tile")
    fingerprints, starts, tiles = (
        rows[name].to_numpy() for name in ("fingerprint", "start", "tile")
    )
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    remaining_in_tile = (
        np.searchsorted(tiles, tiles, "right") - 1 - np.arange(len(tiles))
    )
    active = np.flatnonzero(remaining_in_tile)
    offset = 1
    while len(active):
        left = active
        diff_bits = bits[active] ^ bits[active + offset]
        # The last chain covers the whole ring, so it is the full Hamming distance check.
        for threshold in range(min(1, len(chains) - 1), len(chains)):
            viable = (
                np.bitwise_count(diff_bits & chains[starts[left], threshold])
                <= threshold
            )
            left, diff_bits = left[viable], diff_bits[viable]
        merge_sets(roots, node_indices[left], node_indices[left + offset])
        active = active[remaining_in_tile[active] > offset]
        offset = offset + 1
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})
