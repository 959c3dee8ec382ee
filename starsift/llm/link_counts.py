"""Shingle similarity self-join with exact per-document match counts, e.g. for rarity weighting.

Uses the same cells and R-trees as `jaccard`, but does not skip pairs that are already connected.
A pair that shares several cells is counted only in the cell with the smallest ID. Tasks emit
aggregated counts per set rather than individual pairs.

Identical sets add no extra cost. A cell of distinct near-duplicates has quadratic cost, distributed
over page-pair tiles, so prefer `find_near_duplicate_groups` when connected components are enough.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.llm.components import connected_components, merge_sets
from starsift.llm.count_tree import CountTree, count_vectors
from starsift.llm.jaccard import DistinctSets
from starsift.llm.texts import (
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    segment_sums,
    unpack_binary,
    rebatch_by_group,
)
from starsift.operators.joins import skew_join
from starsift.operators.lineage import materialize

_BYTES_PER_STEP = 8 << 20
_PROBES_PER_STEP = 1 << 20


def find_groups_with_link_counts(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    page_sets: int = 1024,
) -> DataFrame:
    """Return the result of `find_near_duplicate_groups` with an added `n_links` column.

    `n_links` is the number of other rows that each row matches, including exact duplicates,
    repeated rows and rows without a `doc_id`. It is zero if the text is null or has no words.
    """
    sets = DistinctSets(docs, shingle_words, min_percent)
    members, _ = sets.members(page_sets)
    set_details = sets.shingles_of(members).join(
        sets.table.select("node", "copies", "cells"), "node"
    )
    tile_counts = materialize(
        _count_in_tiles(_build_page_pair_tiles(members), set_details, min_percent)
    )
    roots = connected_components(
        tile_counts.filter(col("root") < col("node")).drop("partners")
    )
    match_counts = tile_counts.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = (col("copies") - 1 + zeroifnull("partners")).alias("n_links")
    link_counts = sets.table.join(match_counts, "node", "left").select(
        "digest", n_links
    )
    docs_with_counts = skew_join(sets.documents(roots), link_counts, ["digest"], "left")
    return docs_with_counts.withColumn("n_links", zeroifnull("n_links")).drop("digest")


class OverlapCounter:
    """Compute intersection sizes for batches of token set pairs.

    Each set is stored as its symmetric difference from the majority tokens (those in more than half
    of the sets), keeping only differences shared with another set. The cost of comparing
    near-duplicates therefore scales with their number of differences rather than their size.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        n_sets = len(offsets) - 1
        _, token_ids, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._width = max(len(token_counts), 1)
        base_keys = np.arange(n_sets + 1) * self._width
        majority_keys = (
            base_keys[:-1, None] + np.flatnonzero(2 * token_counts > n_sets)
        ).ravel()
        edits = np.setxor1d(
            np.repeat(base_keys[:-1], self.sizes) + token_ids,
            majority_keys,
            assume_unique=True,
        )
        self._n_edits = np.diff(edits.searchsorted(base_keys))
        self._edits = edits[
            np.minimum(token_counts, n_sets - token_counts)[edits % self._width] > 1
        ]
        self._bounds = self._edits.searchsorted(base_keys)

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of set indices in `left` and `right`."""
        starts = self._bounds[left]
        lengths = np.diff(self._bounds)[left]
        key_shifts = (right - left) * self._width
        shared_edits = np.zeros(len(left), np.int64)
        for batch_bounds in pairwise(run_bounds(lengths.cumsum() // _PROBES_PER_STEP)):
            batch = slice(*batch_bounds)
            probes = self._edits[concat_ranges(starts[batch], lengths[batch])]
            probes += np.repeat(key_shifts[batch], lengths[batch])
            hits = (
                self._edits.take(self._edits.searchsorted(probes), mode="clip")
                == probes
            )
            shared_edits[batch] = segment_sums(hits, lengths_to_offsets(lengths[batch]))
        sym_diff_sizes = np.where(
            left == right,
            0,
            self._n_edits[left] + self._n_edits[right] - 2 * shared_edits,
        )
        return (self.sizes[left] + self.sizes[right] - sym_diff_sizes) // 2


def _build_page_pair_tiles(members: DataFrame) -> DataFrame:
    """Assign each cell's members to tiles: one `tile` per page and one per pair of pages."""
    page = pmod(xxhash64("node"), col("pages"))
    other_page = col("other")
    return members.withColumn(
        "other", explode(sequence(lit(0), col("pages") - 1))
    ).select(
        xxhash64("cell", least(page, other_page), greatest(page, other_page)).alias(
            "tile"
        ),
        "cell",
        "node",
        # Cross-page tiles skip same-page pairs, which are counted in that page's own tile.
        when(page != other_page, page).otherwise(col("node")).alias("label"),
    )


def _count_in_tiles(
    tiles: DataFrame, set_details: DataFrame, min_percent: int
) -> DataFrame:
    """Return each matched `node` with its match count (`partners`) and minimum `root`, per tile."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, "tile", _BYTES_PER_STEP):
            tile_ranges = pairwise(run_bounds(rows["tile"].to_numpy()).tolist())
            tile_counts = np.hstack(
                [
                    _count_in_tile(rows[start:end], min_percent)
                    for start, end in tile_ranges
                ]
            )
            yield pa.record_batch(list(tile_counts), names=["node", "root", "partners"])

    earlier_cells = F.filter("cells", lambda cell: cell < col("cell")).alias(
        "earlier_cells"
    )
    return (
        skew_join(tiles, set_details, ["node"])
        .select("tile", "node", "label", "copies", "shingles", earlier_cells)
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(count_partition, "node long, root long, partners long")
    )


def _count_in_tile(rows: pa.RecordBatch, min_percent: int) -> np.ndarray:
    nodes, labels, copies = (
        rows[name].to_numpy() for name in ("node", "label", "copies")
    )
    tokens, offsets = unpack_binary(rows["shingles"], np.uint64)
    shingle_counter = OverlapCounter(tokens, offsets)
    earlier_cells = rows["earlier_cells"]
    cell_counter = OverlapCounter(
        earlier_cells.flatten().to_numpy(),
        lengths_to_offsets(earlier_cells.value_lengths().to_numpy()),
    )
    roots = np.arange(len(rows))
    match_counts = np.zeros(len(rows), np.int64)
    for pairs in CountTree(count_vectors(tokens, offsets)).close_pairs(
        min_percent, labels
    ):
        pairs = np.array(pairs)[:, cell_counter.between(*pairs) == 0]
        overlap = shingle_counter.between(*pairs)
        pairs = pairs[
            :,
            100 * overlap
            >= min_percent * (shingle_counter.sizes[pairs].sum(0) - overlap),
        ]
        np.add.at(match_counts, pairs.ravel(), copies[pairs[::-1]].ravel())
        merge_sets(roots, *pairs)
    return np.stack([nodes, nodes[roots], match_counts])[:, match_counts > 0]
