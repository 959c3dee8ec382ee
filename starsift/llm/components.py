"""Connected components, computed in memory within a task or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, when

from starsift.llm.tables import materialize_with_metrics
from starsift.operators.joins import skew_join
from starsift.operators.lineage import materialize


def merge_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. `roots` maps each index to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its smallest reachable `root`, given edges from `node` to a smaller `root`.

    The smallest node of each component is omitted. This alternates the large-star and small-star
    steps of Kiveris et al. (2014), which never add edges and converge in few iterations, even on
    long chains. A node's neighbours are only aggregated to their minimum, never collected.
    """
    node = col("node")
    root = col("root")
    min_root = col("least")
    edges_df, metrics = materialize_with_metrics(
        edges_df.distinct(), unsettled=count("*")
    )
    while metrics["unsettled"]:
        parents_df = edges_df.groupBy(node.alias("root")).agg(
            F.min(root).alias("least")
        )
        large_star_df = skew_join(edges_df, parents_df, ["root"], "left").select(
            node,
            coalesce(min_root, root).alias("root"),
            min_root.isNotNull().alias("moved"),
        )
        large_star_df = materialize(large_star_df)
        min_roots_df = large_star_df.groupBy(node).agg(F.min(root).alias("least"))
        small_star_df = (
            skew_join(large_star_df, min_roots_df, ["node"])
            .groupBy(
                when(root == min_root, node).otherwise(root).alias("node"),
                min_root.alias("root"),
            )
            .agg(bool_or(col("moved") | (root != min_root)).alias("moved"))
        )
        edges_df, metrics = materialize_with_metrics(
            small_star_df, unsettled=count_if("moved")
        )
        edges_df = edges_df.drop("moved")
    return edges_df
