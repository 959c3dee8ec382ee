"""Approximate nearest neighbours using greedy beam search over an NN-descent graph.

NN-descent (Dong, Charikar and Li, 2011) refines an initial graph on the principle that a neighbour
of a neighbour is likely a neighbour. Each iteration joins every node's forward and reverse
neighbours with their vectors, compares them pairwise, and proposes the closer pairs as edges.

The search keeps a beam of the nearest nodes found per query. Each hop joins the beam's new nodes
with the graph, and their neighbours with the vectors, until no beam changes. Both tables are
bucketed by node, so a hop shuffles only the rows it visits and no machine holds either in full.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    every,
    exists,
    explode,
    forall,
    lead,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.llm.tables import (
    materialize_bucketed,
    materialize_with_metrics,
    estimate_partition_count,
    passing_tables,
)
from starsift.llm.texts import concat_ranges
from starsift.operators.joins import Lookup, fits_broadcast, skew_join
from starsift.operators.lineage import materialize, save_with_metrics

_LINKS_SCHEMA = "node long, neighbour long, distance float"
_BYTES_PER_BLOCK = 128 << 20
_BYTES_PER_PAIR = 64
_CELLS_PER_STEP = 1 << 19
_PENDING_PROPOSALS = 1 << 20


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index. Identical vectors share one node, keyed by their smallest id."""

    members: DataFrame  # vec_id, node
    vectors: DataFrame  # node, vector
    adjacency: DataFrame  # node, neighbours
    entry_points: list[int]


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` (renamed to `vector`) for rows with an id and a valid vector.

    Vectors that are null, empty or all zeros, or have a null or non-finite component, are dropped.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        df.select(col("vec_id").cast("long"), "embedding")
        .filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda x: x != 0)
        )
        .withColumnRenamed("embedding", "vector")
    )


def build_graph(
    df: DataFrame,
    degree: int = 32,
    convergence_threshold: float = 0.25,
    n_entry_points: int = 32,
) -> NeighbourGraph:
    """Build a nearest-neighbour graph over the rows returned by `get_valid_vectors`.

    Iterates until the fraction of changed edges is at most `convergence_threshold`. Each node gets
    edges to the `degree` nearest neighbours found, plus at most `degree` reverse edges. Duplicate
    rows count once, and an id with several vectors uses the minimum. Vectors of different lengths
    are compared as if zero-padded.
    """
    spark = df.sparkSession
    valid_vectors = (
        get_valid_vectors(df).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    with passing_tables(spark) as save:
        valid_vectors, metrics = save_with_metrics(
            save,
            valid_vectors.withColumn("digest", _vector_digest("vector")),
            width=zeroifnull(F.max(size("vector"))),
        )
        nodes = valid_vectors.groupBy("digest").agg(F.min("vec_id").alias("node"))
        members, counts = materialize_with_metrics(
            skew_join(valid_vectors.drop("vector"), nodes, ["digest"]).drop("digest"),
            nodes=count_if(col("vec_id") == col("node")),
        )
        n_nodes = counts["nodes"]
        n_bytes = counts["nodes"] * 4 * metrics["width"]
        # With fewer buckets than shuffle partitions, joins would reshuffle the bucketed table.
        n_buckets = estimate_partition_count(
            df, n_bytes + n_nodes * 16 * degree, _BYTES_PER_BLOCK
        )
        n_buckets = max(n_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
        representatives = members.filter(col("vec_id") == col("node")).select("node")
        vectors = valid_vectors.select(col("vec_id").alias("node"), "vector")
        vectors = vectors.join(representatives, "node", "left_semi")
        vectors = materialize_bucketed(vectors, "node", n_buckets)

    random_groups = _random_candidate_groups(vectors, n_nodes, degree)
    n_blocks = estimate_partition_count(df, n_bytes * 2 * degree, _BYTES_PER_BLOCK)
    with passing_tables(spark) as save_edges, passing_tables(spark) as save_groups:
        edges, groups = spark.createDataFrame([], _LINKS_SCHEMA), random_groups
        while True:
            candidates = _local_join(groups, edges, vectors, n_blocks, degree)
            edges = _merge_edges(edges, candidates, degree)
            edges, metrics = save_with_metrics(
                save_edges, edges, new=count_if("new"), all=count("*")
            )
            if metrics["new"] <= convergence_threshold * metrics["all"]:
                break
            groups = save_groups(
                _add_reverse_edges(edges, degree).toDF("circle", "node", "new")
            )
        all_edges = (
            _add_reverse_edges(edges, degree)
            .drop("new")
            .union(_shortcut_edges(random_groups))
        )
        adjacency = all_edges.groupBy("node").agg(
            collect_set("neighbour").alias("neighbours")
        )
        adjacency = materialize_bucketed(adjacency, "node", n_buckets)

    entry_points = (
        vectors.select("node").orderBy(xxhash64("node")).limit(n_entry_points)
    )
    return NeighbourGraph(
        members, vectors, adjacency, [row.node for row in entry_points.collect()]
    )


def search(
    graph: NeighbourGraph, queries: DataFrame, k: int = 10, beam: int = 192
) -> DataFrame:
    """Find the approximate `k` nearest indexed rows for each valid query, excluding its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the Euclidean distance in double
    precision. Ties go to the smaller `vec_id`. Each search starts from the graph's entry points,
    and from the query's own node if it is indexed. A wider `beam` improves recall. Duplicate
    queries count once.
    """
    query_vectors = get_valid_vectors(queries).groupBy("vec_id").agg(F.min("vector"))
    query_vectors = Lookup(query_vectors.toDF("query_id", "wanted"))
    query_nodes = graph.members.withColumnRenamed("vec_id", "query_id")
    entry_points = array_append(
        lit(graph.entry_points).cast("array<long>"), col("node")
    )
    frontier = query_vectors.table.join(query_nodes, "query_id", "left").select(
        "query_id", explode(array_distinct(array_compact(entry_points))).alias("node")
    )
    nearest = _beam_search(graph, query_vectors, frontier, max(beam, k + 1), k + 1)

    # Among a node's identical vectors, only the smallest ids can appear in a query's top k.
    members = graph.members.withColumn("distance", lit(0))
    top_members = _top_k_nearest(members, "node", "vec_id", k + 1)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        skew_join(nearest, top_members.drop("distance"), ["node"])
        .filter(col("vec_id") != col("query_id"))
        .select(
            "query_id", rank.alias("rank"), "vec_id", col("distance").alias("score")
        )
        .filter(col("rank") <= k)
    )


def _beam_search(
    graph: NeighbourGraph, queries: Lookup, frontier: DataFrame, beam: int, k: int
) -> DataFrame:
    """Expand `frontier` until no beam changes, then return each query's `k` nearest nodes."""
    spark = frontier.sparkSession
    beams = spark.createDataFrame([], "query_id long, node long, distance double")
    with passing_tables(spark) as save_frontier, passing_tables(spark) as save_beams:
        while True:
            frontier, metrics = save_with_metrics(
                save_frontier, frontier, pairs=count("*")
            )
            scored = queries.join(
                _join_on_node(frontier, metrics["pairs"], graph.vectors), ["query_id"]
            ).select("query_id", "node", _distance("wanted", "vector"), lit(True))
            candidates = beams.withColumn("new", lit(False)).union(scored)
            nearest = _top_k_nearest(candidates, "query_id", "node", beam)
            beams, metrics = save_with_metrics(save_beams, nearest, new=count_if("new"))
            if not metrics["new"]:
                return materialize(_top_k_nearest(beams, "query_id", "node", k))
            frontier = _expand_frontier(beams, metrics["new"], graph.adjacency)


def _join_on_node(
    pairs: DataFrame, n_pairs: int, bucketed_table: DataFrame
) -> DataFrame:
    """Join `n_pairs` (`query_id`, `node`) pairs with a table bucketed by node.

    Broadcasts the pairs if they fit. Otherwise, filters the table to the visited nodes and uses a
    skew join to split hot keys.
    """
    pairs = pairs.select("query_id", "node")
    if fits_broadcast(pairs.sparkSession, n_pairs * _BYTES_PER_PAIR):
        return bucketed_table.join(broadcast(pairs), "node")
    join_keys = pairs.select("node").distinct()
    visited = bucketed_table.join(join_keys.hint("shuffle_hash"), "node", "left_semi")
    return skew_join(pairs, visited.hint("shuffle_hash"), ["node"])


def _expand_frontier(beams: DataFrame, n_new: int, adjacency: DataFrame) -> DataFrame:
    """Return the neighbours of each query's new beam nodes, excluding those already in its beam."""
    neighbours = _join_on_node(beams.filter("new"), n_new, adjacency).select(
        "query_id", explode("neighbours").alias("node"), lit(True).alias("outside")
    )
    beam_nodes = beams.select("query_id", "node", lit(False))
    pairs = neighbours.union(beam_nodes).groupBy("query_id", "node")
    return (
        pairs.agg(every("outside").alias("outside")).filter("outside").drop("outside")
    )


def _vector_digest(vector_col: str) -> Column:
    """Return a 128-bit hash of the vector, used for deduplication."""
    return struct(
        xxhash64(vector_col).alias("low"), xxhash64(lit(1), vector_col).alias("high")
    )


def _distance(left_col: str, right_col: str) -> Column:
    @arrow_udf("double")
    def euclidean(left: pa.Array, right: pa.Array) -> pa.Array:
        width = max(pc.max(side.value_lengths()).as_py() for side in (left, right))
        differences = _to_matrix(left, width).astype(np.float64) - _to_matrix(
            right, width
        )
        return pa.array(np.sqrt(np.square(differences).sum(axis=1)))

    return euclidean(left_col, right_col)


def _top_k_nearest(
    pairs: DataFrame, partition_col: str, tiebreak_col: str, k: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(partition_col).orderBy("distance", tiebreak_col)
    )
    return pairs.withColumn("rank", rank).filter(col("rank") <= k).drop("rank")


def _merge_edges(edges: DataFrame, candidates: DataFrame, degree: int) -> DataFrame:
    """Keep each node's `degree` shortest existing or candidate edges, flagging additions as `new`."""
    merged = (
        edges.withColumn("new", lit(False))
        .unionByName(candidates.withColumn("new", lit(True)))
        .repartition("node")
        .groupBy("node", "neighbour")
        .agg(F.min("distance").alias("distance"), every("new").alias("new"))
    )
    return _top_k_nearest(merged, "node", "neighbour", degree)


def _add_reverse_edges(edges: DataFrame, degree: int) -> DataFrame:
    """Add each node's `degree` shortest reverse edges. Hub edges are pruned before the shuffle."""
    reverse_edges = edges.select("neighbour", "node", "distance", "new").toDF(
        *edges.columns
    )
    return edges.union(_top_k_nearest(reverse_edges, "node", "neighbour", degree)).drop(
        "distance"
    )


def _random_candidate_groups(
    vectors: DataFrame, n_nodes: int, degree: int
) -> DataFrame:
    """Assign each node to a few random initial groups, which overlap to connect the graph."""
    n_groups = n_nodes // (8 * degree) + 1
    group_ids = [pmod(xxhash64(lit(seed), "node"), lit(n_groups)) for seed in range(4)]
    group_id = explode(array(*group_ids)).alias("circle")
    return vectors.select(group_id, "node", lit(True).alias("new"))


def _shortcut_edges(groups: DataFrame) -> DataFrame:
    """Link each node to the next one in its random group, so a search can escape a cluster."""
    window = Window.partitionBy("circle").orderBy(xxhash64("circle", "node"))
    return groups.select("node", lead("node").over(window).alias("neighbour"))


def _local_join(
    groups: DataFrame, edges: DataFrame, vectors: DataFrame, n_blocks: int, degree: int
) -> DataFrame:
    """Find edges within each group (`circle`) shorter than the source node's longest current edge.

    Groups are partitioned into blocks, and a vector is sent once to each block that needs it. A
    node's groups span many blocks, so each block emits only its top few candidates for that node.
    """
    is_full = count("*") >= degree
    radii = edges.groupBy("node").agg(when(is_full, F.max("distance")).alias("radius"))
    block = pmod(xxhash64("circle"), lit(n_blocks)).cast("int")
    groups = groups.withColumn("block", block)
    block_nodes = groups.toDF(*groups.columns).select("block", "node").distinct()
    points = block_nodes.join(vectors.join(radii, "node", "left"), "node")
    sides = [
        df.repartitionById(n_blocks, "block").groupBy("block")
        for df in (groups, points)
    ]
    top_k = degree // 2 + 1
    return (
        sides[0]
        .cogroup(sides[1])
        .applyInArrow(lambda a, b: _propose_edges(a, b, top_k), _LINKS_SCHEMA)
    )


def _propose_edges(groups: pa.Table, points: pa.Table, degree: int) -> pa.Table:
    points = points.sort_by("node")
    nodes = points["node"].to_numpy()
    radii = points["radius"].fill_null(np.inf).to_numpy()
    vectors = _to_matrix(points["vector"].combine_chunks())
    memberships = (
        groups.group_by(["circle", "node"])
        .aggregate([("new", "any")])
        .sort_by("circle")
    )
    sizes = np.unique(memberships["circle"].to_numpy(), return_counts=True)[1]
    members = _pad_rows(
        np.searchsorted(nodes, memberships["node"].to_numpy()), sizes, -1
    )
    new_flags = _pad_rows(memberships["new_any"].to_numpy(), sizes, False)

    top_k = _TopKNeighbours(radii, degree)
    batch_size = max(1, _CELLS_PER_STEP // members.shape[1] ** 2)
    for start in range(0, len(members), batch_size):
        batch = members[start : start + batch_size]
        is_new = new_flags[start : start + batch_size]
        distances = _pairwise_distances(vectors[batch])
        is_candidate = (
            distances < np.where(batch < 0, -1, top_k.radii[batch])[:, :, None]
        )
        # Skip pairs of old members, which have already been compared in this group.
        is_candidate &= (is_new[:, :, None] | is_new[:, None, :]) & (batch >= 0)[
            :, None, :
        ]
        is_candidate &= ~np.eye(batch.shape[1], dtype=bool)
        _keep_nearest(is_candidate, distances, degree)
        group, left, right = np.nonzero(is_candidate)
        top_k.offer(
            batch[group, left], batch[group, right], distances[group, left, right]
        )
    left, right, distances = top_k.trim()
    return pa.table(
        {"node": nodes[left], "neighbour": nodes[right], "distance": distances}
    )


def _keep_nearest(mask: np.ndarray, distances: np.ndarray, k: int) -> None:
    """Update `mask` in place to keep each member's `k` nearest candidates, including ties."""
    over_limit = np.count_nonzero(mask, axis=2) > k
    if over_limit.any():
        candidates = np.where(mask[over_limit], distances[over_limit], np.inf)
        mask[over_limit] = candidates <= np.partition(candidates, k - 1)[:, k - 1, None]


def _pairwise_distances(groups: np.ndarray) -> np.ndarray:
    # Centre on one member to preserve precision for small distances between large-norm vectors.
    centred = (groups - groups[:, :1]).astype(np.float32, copy=False)
    dot_products = centred @ np.ascontiguousarray(centred.transpose(0, 2, 1))
    squared_norms = dot_products.diagonal(axis1=1, axis2=2)
    return np.sqrt(
        np.abs(squared_norms[:, :, None] + squared_norms[:, None, :] - 2 * dot_products)
    )


def _to_matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    return _pad_rows(
        vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy(), 0, width
    )


def _pad_rows(
    values: np.ndarray, sizes: np.ndarray, fill_value, width: int = 0
) -> np.ndarray:
    """Split `values` into rows of the given sizes, padded into a matrix at least `width` wide."""
    width = max(width, sizes.max())
    if sizes.min() == width:
        return values.reshape(-1, width)
    matrix = np.full((len(sizes), width), fill_value, values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


class _TopKNeighbours:
    """Tracks the `degree` shortest distinct edges per point. Radii shrink as the lists fill."""

    def __init__(self, radii: np.ndarray, degree: int):
        self.radii = radii.copy()
        self.degree = degree
        self.pending = 0
        self.pairs, self.distances = [], []

    def offer(self, left: np.ndarray, right: np.ndarray, distances: np.ndarray) -> None:
        self.pairs.append((left << 32) + right)
        self.distances.append(distances)
        self.pending += len(left)
        if self.pending > _PENDING_PROPOSALS:
            self.trim()

    def trim(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs = np.concatenate(self.pairs)
        distances = np.concatenate(self.distances)
        order = np.argsort(pairs)
        order = order[np.diff(pairs[order], prepend=-1) > 0]
        # Non-negative floats keep their sort order when reinterpreted as integers.
        order = order[
            np.argsort((pairs[order] >> 32 << 32) + distances[order].view(np.int32))
        ]
        edge_counts = np.bincount(pairs[order] >> 32)
        ranks = concat_ranges(np.zeros_like(edge_counts), edge_counts)
        kth = order[ranks == self.degree - 1]
        top_k = order[ranks < self.degree]
        self.radii[pairs[kth] >> 32] = distances[kth]
        self.pairs, self.distances, self.pending = [pairs[top_k]], [distances[top_k]], 0
        return *np.divmod(pairs[top_k], 1 << 32), distances[top_k]
