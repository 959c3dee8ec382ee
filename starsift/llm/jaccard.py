"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets are deduplicated, then assigned to cells (blocking keys) such that any two similar sets
share a cell. Each cell's count vectors are indexed in an R-tree, which is self-joined using the sum
of coordinate-wise minima as an overlap bound. Candidate pairs are verified on their shingles.

Tasks emit spanning trees and skip pairs that are already connected, so the cost of a hot cell of
near-duplicates is roughly linear rather than quadratic: it is first linked within small random
pages, and only the sets outside its largest component are then compared with all the others.
`link_counts` also verifies the skipped pairs, to count each document's matches.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.llm.components import connected_components
from starsift.llm.count_tree import CountTree, count_vectors
from starsift.llm.shingles import compute_blocking_keys, shingle_sets
from starsift.llm.tables import select_id_and_text, materialize_with_metrics
from starsift.llm.texts import (
    run_bounds,
    make_text_udf,
    unpack_binary,
    rebatch_by_group,
)
from starsift.operators.joins import Lookup, skew_join
from starsift.operators.lineage import materialize
from starsift.operators.ranking import first_per_key

# A set occupies one page slot per this many shingles, rounded up.
_SHINGLES_PER_PLACE = 512
_BYTES_PER_STEP = 8 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    page_sets: int = 1024,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles` (shingle set size) and `component_id`.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hashes. Two documents match if their intersection is at least `min_percent` of their union.
    `component_id` is the smallest `doc_id` in the connected component.

    A text with too few words forms a single shingle. A text that is null or has no words matches
    nothing. Rows with a null `doc_id` can match, but never supply the component ID. Duplicate rows
    each get a result. A task indexes up to about twice `page_sets` sets at a time; this setting
    does not affect the result.
    """
    sets = DistinctSets(docs, shingle_words, min_percent)
    return sets.documents(_link_sets(sets, min_percent, page_sets)).drop("digest")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    page_sets: int = 1024,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with the input columns.

    The row with the smallest `doc_id` is kept, nulls last. Ties are broken by a hash of the text,
    then arbitrarily. Rows without words are always kept.
    """
    sets = DistinctSets(docs, shingle_words, min_percent)
    duplicates = Lookup(sets.linked_rows(_link_sets(sets, min_percent, page_sets)))
    row_key = _row_key(col("doc_id").cast("long"), xxhash64(col("text").cast("string")))
    joined = duplicates.join(
        docs.select(row_key, struct("*").alias("row")), ["identity"], "left"
    )
    canonical = joined.filter("leads").dropDuplicates(["identity"])
    return joined.filter(isnull("leads")).unionByName(canonical).select("row.*")


class DistinctSets:
    """Deduplicated shingle sets that are match candidates, stored in `table` as graph nodes.

    Each node has a `digest`, its blocking keys (`cells`) and its document count (`copies`).
    """

    def __init__(self, docs: DataFrame, shingle_words: int, min_percent: int):
        if not 0 < min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100.")
        self._shingle_words = shingle_words
        self._texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
        self._rows = materialize(
            compute_blocking_keys(self._texts, shingle_words, min_percent)
        )
        node = monotonically_increasing_id().alias("node")
        self.table = materialize(
            self._rows.filter(size("cells") > 0)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("first_id"),
                count("*").alias("copies"),
                F.min(struct(_text_lookup_key(), "n_shingles", "cells")).alias("any"),
            )
            .select(node, "digest", "first_id", "copies", "any.*")
        )

    def members(self, page_sets: int) -> tuple[DataFrame, int]:
        """Return `node`, `cell` and `pages` rows for multi-set cells, and the maximum `pages`."""
        slots = ceil(col("n_shingles") / _SHINGLES_PER_PLACE).alias("places")
        members = self.table.select(
            "node", "source", slots, explode("cells").alias("cell")
        )
        cell_stats = (
            members.groupBy("cell")
            .agg(
                count("*").alias("sets"),
                ceil(F.sum("places") / page_sets).alias("pages"),
            )
            .filter(col("sets") > 1)
        )
        members, metrics = materialize_with_metrics(
            skew_join(members, cell_stats, ["cell"]), pages=zeroifnull(F.max("pages"))
        )
        return members, metrics["pages"]

    def shingles_of(self, members: DataFrame) -> DataFrame:
        """Compute the packed `shingles` of each `node` in `members`."""
        shingle_size = self._shingle_words
        shingle_udf = make_text_udf(
            lambda: lambda texts: shingle_sets(texts, shingle_size), "binary"
        )
        node_texts = Lookup(members.select("source", "node").distinct()).join(
            self._texts.select(_text_lookup_key(), "text"), ["source"]
        )
        deduplicated = first_per_key(
            node_texts.select("node", "text"), ["node"], ["node"]
        )
        return materialize(
            deduplicated.select("node", shingle_udf("text").alias("shingles"))
        )

    def documents(self, roots: DataFrame) -> DataFrame:
        """Map each `doc_id` to its `n_shingles`, `component_id` and `digest`, given node roots."""
        nodes = self.table.join(roots, "node", "left")
        root = coalesce("root", "node").alias("root")
        nodes = materialize(nodes.select("digest", "first_id", root))
        component_ids = nodes.groupBy("root").agg(F.min("first_id").alias("leader"))
        component_by_digest = skew_join(nodes, component_ids, ["root"]).select(
            "digest", "leader"
        )
        return skew_join(self._rows, component_by_digest, ["digest"], "left").select(
            "doc_id",
            "n_shingles",
            coalesce("leader", "doc_id").alias("component_id"),
            "digest",
        )

    def linked_rows(self, roots: DataFrame) -> DataFrame:
        """Return each matched row's `identity`; `leads` flags each component's canonical row."""
        row_key = col("identity")
        root = coalesce("root", "node").alias("root")
        nodes = self.table.join(roots, "node", "left").select("digest", root)
        rows = self._rows.groupBy(
            "digest", _row_key(col("doc_id"), col("text_hash"))
        ).count()
        rows = materialize(skew_join(rows, nodes, ["digest"]).drop("digest"))
        groups = rows.groupBy("root").agg(
            F.min(row_key).alias("first"), F.sum("count").alias("n")
        )
        duplicates = skew_join(rows, groups.filter(col("n") > 1), ["root"])
        return duplicates.select(row_key, (row_key == col("first")).alias("leads"))


def _row_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a composite row key that sorts null IDs last."""
    id_fields = doc_id.isNull().alias("no_id"), zeroifnull(doc_id).alias("id")
    return struct(*id_fields, text_hash.alias("text_hash")).alias("identity")


def _text_lookup_key() -> Column:
    """Build the join key used to look up a row's text."""
    return struct(zeroifnull("doc_id").alias("doc_id"), "text_hash").alias("source")


def _link_sets(sets: DistinctSets, min_percent: int, page_sets: int) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component."""
    members, max_pages = sets.members(page_sets)
    if not max_pages:
        return members.select("node", col("node").alias("root"))
    shingled = sets.shingles_of(members)
    roots = connected_components(
        _link_tiles(_build_initial_tiles(members), shingled, min_percent)
    )
    if max_pages == 1:
        return roots
    cross_tiles = _build_cross_component_tiles(
        members.filter(col("pages") > 1), roots, page_sets
    )
    return connected_components(
        roots.union(_link_tiles(cross_tiles, shingled, min_percent))
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign one `tile` per page. Large cells are hash-partitioned twice so their tiles overlap."""
    salt = explode(sequence(lit(1), least("pages", lit(2))))
    page = pmod(xxhash64("node", "cell", "deal"), col("pages"))
    return members.withColumn("deal", salt).select(
        xxhash64("cell", "deal", page).alias("tile"), "node", col("node").alias("label")
    )


def _build_cross_component_tiles(
    members: DataFrame, roots: DataFrame, page_sets: int
) -> DataFrame:
    """Pair each page outside a cell's largest component (its core) with the cell's other pages."""
    label, slots = col("label"), col("places")
    labelled = members.join(roots, "node", "left").withColumn(
        "label", coalesce("root", "node")
    )
    labelled = materialize(labelled.select("cell", "node", label, slots))
    cell_stats = (
        labelled.groupBy("cell", label)
        .agg(F.sum(slots).alias("places"))
        .groupBy("cell")
        .agg(
            F.max(struct(slots, label))["label"].alias("core"),
            ceil(F.max(slots) / page_sets).alias("core_pages"),
            ceil((F.sum(slots) - F.max(slots)) / page_sets).alias("stray_pages"),
        )
        .filter(col("stray_pages") > 0)
    )
    in_core = label == col("core")
    n_noncore = col("stray_pages")
    n_core = col("core_pages")
    node_hash = xxhash64("node")
    other_page = col("other")
    page = when(in_core, n_noncore + pmod(node_hash, n_core)).otherwise(
        pmod(node_hash, n_noncore)
    )
    n_other_pages = when(in_core, n_noncore).otherwise(n_noncore + n_core)
    tile = xxhash64("cell", least(page, other_page), greatest(page, other_page))
    return (
        skew_join(labelled, cell_stats, ["cell"])
        .withColumn("other", explode(sequence(lit(0), n_other_pages - 1)))
        .filter(page != other_page)
        .select(tile.alias("tile"), "node", label)
    )


def _link_tiles(tiles: DataFrame, shingled: DataFrame, min_percent: int) -> DataFrame:
    """Return edges between labels with the same connectivity as all similar pairs within tiles."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile", _BYTES_PER_STEP):
            tile_bounds = run_bounds(batch["tile"].to_numpy())
            labels = batch["label"].to_numpy()
            tokens, bounds = unpack_binary(batch["shingles"], np.uint64)
            edges = []
            for start, end in pairwise(tile_bounds.tolist()):
                sets = (
                    tokens[bounds[start] : bounds[end]],
                    bounds[start : end + 1] - bounds[start],
                )
                edges += _spanning_links(*sets, labels[start:end].copy(), min_percent)
            nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"node": nodes, "root": roots})

    return (
        skew_join(tiles, shingled, ["node"])
        .select("tile", "label", "shingles")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "node long, root long")
    )


def _spanning_links(
    tokens: np.ndarray, bounds: np.ndarray, labels: np.ndarray, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Verify the R-tree's candidate pairs, merging `labels` in place and yielding each merge."""
    sets = np.split(tokens, bounds[1:-1])
    for candidates in CountTree(count_vectors(tokens, bounds)).close_pairs(
        min_percent, labels
    ):
        for left, right in zip(*(side.tolist() for side in candidates)):
            if labels[left] != labels[right] and _is_similar(
                sets[left], sets[right], min_percent
            ):
                smaller, larger = sorted((labels[left], labels[right]))
                labels[labels == larger] = smaller
                yield larger, smaller


def _is_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    overlap = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return 100 * overlap >= min_percent * (len(left) + len(right) - overlap)
