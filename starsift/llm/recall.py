"""Exact nearest-neighbour search, and the recall of graph search measured against it."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, size

from starsift.llm.neighbours import get_valid_vectors
from starsift.llm.tables import collect_in_chunks, broadcast_model
from starsift.operators.joins import flag_matching, union_all
from starsift.operators.ranking import top_per_group


def exact_search(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bytes_per_pass: int = 4 << 20,
) -> DataFrame:
    """Return the exact `k` nearest neighbours, with the same schema and semantics as `search`.

    Compares every query with every embedding, in size-bounded blocks, so it suits small query sets.
    """
    corpus_df, query_df = (
        get_valid_vectors(df).groupBy("vec_id").agg(F.min("vector").alias("vector"))
        for df in (embeddings, queries)
    )
    schema = "query_id long, vec_id long, score double"
    candidates = [
        corpus_df.mapInArrow(
            _make_block_search(broadcast_model(embeddings, block), k), schema
        )
        for block in collect_in_chunks(
            query_df, ["vec_id"], bytes_per_pass, 8 * size("vector")
        )
    ]
    ranked = top_per_group(union_all(candidates), ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", col("row_no").alias("rank"), "vec_id", "score")


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours found in `approximate`, or 1 if `exact` is empty."""
    flagged = flag_matching(exact, approximate, ["query_id", "vec_id"], "is_found")
    return flagged.agg(coalesce(avg(col("is_found").cast("int")), lit(1.0))).first()[0]


def _make_block_search(broadcast_queries: Broadcast, k: int) -> Callable:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast_queries.value
        for batch in filter(len, batches) if len(queries) else ():
            vector_arrays = batch["vector"], queries["vector"].combine_chunks()
            n_dims = max(
                pc.max(array.value_lengths()).as_py() for array in vector_arrays
            )
            vectors, query_vectors = (
                _to_padded_matrix(array, n_dims) for array in vector_arrays
            )
            ids, hits = batch["vec_id"].to_numpy(), []
            for query_id, query_vector in zip(
                queries["vec_id"].to_pylist(), query_vectors
            ):
                distances = np.sqrt(np.square(vectors - query_vector).sum(axis=1))
                order = np.lexsort([ids, distances])
                nearest = order[ids[order] != query_id][:k]
                hits.append(
                    (np.full(len(nearest), query_id), ids[nearest], distances[nearest])
                )
            columns = [np.concatenate(column) for column in zip(*hits)]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    return search_batches


def _to_padded_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    values = pc.list_slice(vectors, 0, n_dims, return_fixed_size_list=True).flatten()
    return values.cast(pa.float64()).fill_null(0).to_numpy().reshape(-1, n_dims)
