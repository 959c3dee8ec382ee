"""BM25 search over whole documents, using integer arithmetic so that ties are exact.

The index is partitioned by document: each shard is an inverted index of a few megabytes of text,
built by the task that reads it. Queries are broadcast to all shards in size-bounded blocks. Only
per-shard document frequencies of query terms and the top hits per query are shuffled.

With `N` non-empty documents and `L` terms in total, a term in `df` documents has the IDF weight
`floor(1000 ln((2N + 2) / (2 df + 1)))`. A document of `n` terms has the length norm
`m = 100 - b + (b n N) div L`. Each occurrence of a term in the query adds its weight times
`(10^9 tf) div (1000 tf + k1 m)`, with `b` in hundredths and `k1` in tenths.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    desc,
    explode,
    xxhash64,
    zeroifnull,
)

from starsift.llm.posting_lists import PostingList, top_k_documents
from starsift.llm.tables import collect_in_chunks, broadcast_model, select_id_and_text
from starsift.llm.texts import (
    PUNCTUATION_TABLE,
    Words,
    rebatch_by_size,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    slices,
    segment_sums,
    unique_counts,
    unpack_binary,
)
from starsift.operators.joins import Lookup, distinct_keys, union_all
from starsift.operators.lineage import scratch_folder
from starsift.operators.ranking import top_per_group

# A shard's `terms` are space-delimited. Its other binary columns are packed arrays of these dtypes.
_ARRAY_DTYPES = {
    "lengths": "<u4",
    "list_sizes": "<u4",
    "postings": "<u2",
    "frequencies": "<u4",
}
_SHARD_SCHEMA = ", ".join(
    ["n_documents long, n_terms long, doc_ids array<long>, terms binary"]
    + [f"{name} binary" for name in _ARRAY_DTYPES]
)


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded inverted index, with its counts of non-empty documents and term occurrences."""

    shards: DataFrame
    n_documents: int
    n_terms: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        """Load an index written by `build_index`."""
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        totals = [zeroifnull(F.sum(name)) for name in ("n_documents", "n_terms")]
        return cls(shards, *shards.agg(*totals).first())


def build_index(
    docs: DataFrame, path: str | None = None, shard_bytes: int = 8 << 20
) -> LexicalIndex:
    """Index all documents, writing to a new directory at `path` or to session scratch space.

    Text is split into terms on ASCII punctuation, control characters and whitespace, with A-Z
    lowercased. A null text has no terms, and duplicate rows are indexed as separate documents.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shard(batch.sort_by("doc_id"))
            for batch in rebatch_by_size(batches, shard_bytes)
        )

    path = path or scratch_folder(docs.sparkSession)
    select_id_and_text(docs).mapInArrow(build_shards, _SHARD_SCHEMA).write.parquet(path)
    return LexicalIndex.open(docs.sparkSession, path)


def combine_indexes(*indexes: LexicalIndex) -> LexicalIndex:
    """Union separately built indexes (e.g. one per crawl). Rankings match a single full index."""
    totals = sum(index.n_documents for index in indexes), sum(
        index.n_terms for index in indexes
    )
    return LexicalIndex(union_all(index.shards for index in indexes), *totals)


def remove_documents(
    index: LexicalIndex, deletes: DataFrame, path: str | None = None
) -> LexicalIndex:
    """Return a copy of the index as if it had been built without each `doc_id` in `deletes`.

    No text is read, and each shard receives only the IDs it contains. Unknown, duplicate and null
    IDs are ignored, and documents with a null ID are kept. The copy is written as in `build_index`.
    """

    def apply_deletes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        updated = (
            _remove_from_shard(shard, shard["gone"].flatten())
            for shard in _iter_shards(batches)
        )
        return (shard for shard in updated if shard["n_terms"][0].as_py())

    path = path or scratch_folder(deletes.sparkSession)
    ids = distinct_keys(deletes.select(col("doc_id").cast("long")), ["doc_id"])
    shards = index.shards.withColumn("shard", xxhash64("doc_ids"))
    matched = ids.join(
        shards.select("shard", explode("doc_ids").alias("doc_id")), ["doc_id"]
    )
    ids_by_shard = Lookup(
        matched.groupBy("shard").agg(collect_set("doc_id").alias("gone"))
    )
    ids_by_shard.join(shards, ["shard"], "left").mapInArrow(
        apply_deletes, _SHARD_SCHEMA
    ).write.parquet(path)
    return LexicalIndex.open(deletes.sparkSession, path)


def rank_documents(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_hundredths: int = 75,
    short_share: float = 0.125,
    bytes_per_pass: int = 4 << 20,
) -> DataFrame:
    """Return the top `k` documents per query (`item_id`, `text`) as `rank`, `doc_id` and `score`.

    Only positive scores are returned, so a query without known terms gets no rows. Ties are broken
    by ascending `doc_id`, nulls last. Query rows are deduplicated, and different texts with the
    same `item_id` (including null) are combined into one query.

    A posting list is short if it covers at most `short_share` of its shard's documents.
    `bytes_per_pass` limits the query bytes per index scan. Neither setting affects the result.
    """
    items = queries.select("item_id", col("text").cast("string")).distinct()
    results = []
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    for chunk in collect_in_chunks(items, ["item_id"], bytes_per_pass):
        block = _QueryBlock.of(chunk)
        weights = _compute_idf_weights(index, block.terms)
        scoring = _ScoringParams(
            weights, index.n_documents, index.n_terms, k1_tenths, b_hundredths
        )
        search = _make_searcher(
            broadcast_model(queries, (block, scoring)), k, short_share
        )
        results.append(index.shards.mapInArrow(search, schema))
    sort_order = [desc("score"), asc_nulls_last("doc_id")]
    ranked = top_per_group(union_all(results), ["item_id"], sort_order, k)
    return ranked.select("item_id", col("row_no").alias("rank"), "doc_id", "score")


@dataclass(frozen=True)
class _QueryBlock:
    """A batch of queries stored as sparse term counts.

    `chosen[bounds[q] : bounds[q + 1]]` holds query `q`'s indices into `terms`, and the same slice
    of `times` holds their counts.
    """

    item_ids: pa.Array
    terms: pa.Array
    chosen: np.ndarray
    times: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table) -> "_QueryBlock":
        ids = queries["item_id"].combine_chunks().dictionary_encode("encode")
        terms, term_ids, lengths = _encode_terms(queries["text"].combine_chunks())
        pairs, counts = unique_counts(
            np.repeat(ids.indices.to_numpy().astype(int), lengths) << 32 | term_ids
        )
        bounds = np.searchsorted(pairs >> 32, np.arange(len(ids.dictionary) + 1))
        return cls(ids.dictionary, terms, pairs.astype(np.uint32), counts, bounds)

    def lists_by_query(
        self, postings: dict[int, PostingList]
    ) -> Iterator[list[PostingList]]:
        """Yield each query's posting lists in a shard, scaling scores by query term frequency."""
        term_counts = list(zip(self.chosen.tolist(), self.times.tolist()))
        for start, end in pairwise(self.bounds.tolist()):
            matched = (
                (postings[term], n)
                for term, n in term_counts[start:end]
                if term in postings
            )
            yield [
                p if n == 1 else PostingList(p.documents, p.scores * n)
                for p, n in matched
            ]


@dataclass(frozen=True)
class _ScoringParams:
    """IDF weights for a query block's terms, plus corpus statistics and BM25 parameters."""

    weights: np.ndarray
    n_documents: int
    n_terms: int
    k1: int
    b: int

    def lists(self, shard: pa.RecordBatch, terms: pa.Array) -> dict[int, PostingList]:
        """Return the shard's scored posting lists, keyed by each term's index in `terms`."""
        lengths, sizes, postings, frequencies = (
            _unpack_array(shard, name) for name in _ARRAY_DTYPES
        )
        positions, term_ids = _find_terms(shard, terms)
        rows = concat_ranges(lengths_to_offsets(sizes)[positions], sizes[positions])
        documents = postings[rows].astype(np.int64)
        tf = frequencies[rows].astype(np.int64)
        # The product can overflow 64 bits in a large corpus, though the quotient can't.
        relative_lengths = (
            lengths.astype(object) * (self.b * self.n_documents) // max(self.n_terms, 1)
        )
        norms = 100 - self.b + relative_lengths.astype(np.int64)
        saturated_tf = 10**9 * tf // (1000 * tf + self.k1 * norms[documents])
        scores = np.repeat(self.weights[term_ids], sizes[positions]) * saturated_tf
        spans = starmap(slice, pairwise(lengths_to_offsets(sizes[positions]).tolist()))
        return {
            t: PostingList(documents[s], scores[s])
            for t, s in zip(term_ids.tolist(), spans)
        }


def _encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, the term ID of each occurrence, and each text's term count."""
    tokenized = [
        Words.of(texts[chunk], PUNCTUATION_TABLE)
        for chunk in [slice(0), *slices(texts)]
    ]
    encoded = pa.concat_arrays(
        [words.spellings() for words in tokenized]
    ).dictionary_encode()
    lengths = np.concatenate([words.counts for words in tokenized])
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), lengths


def _build_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms, term_ids, lengths = _encode_terms(batch["text"])
    occurrences = np.sort(term_ids << 16 | np.repeat(np.arange(len(batch)), lengths))
    bounds = run_bounds(occurrences)
    postings = occurrences[bounds[:-1]]
    arrays = lengths, np.bincount(postings >> 16), postings, np.diff(bounds)
    return _pack_shard(batch["doc_id"], terms, *arrays)


def _remove_from_shard(shard: pa.RecordBatch, deleted_ids: pa.Array) -> pa.RecordBatch:
    lengths, sizes, postings, frequencies = (
        _unpack_array(shard, name) for name in _ARRAY_DTYPES
    )
    doc_ids = shard["doc_ids"].flatten()
    terms = pc.split_pattern(shard["terms"], b" ").flatten()
    keep_doc = ~pc.is_in(doc_ids, deleted_ids).to_numpy(zero_copy_only=False)
    keep_posting = keep_doc[postings]
    new_indices = np.cumsum(keep_doc) - 1
    sizes = segment_sums(keep_posting, lengths_to_offsets(sizes))
    arrays = (
        lengths[keep_doc],
        sizes[sizes > 0],
        new_indices[postings[keep_posting]],
        frequencies[keep_posting],
    )
    return _pack_shard(
        doc_ids.filter(keep_doc), terms.take(np.flatnonzero(sizes)), *arrays
    )


def _pack_shard(
    doc_ids: pa.Array, terms: pa.Array, *arrays: np.ndarray
) -> pa.RecordBatch:
    """Serialize a shard as a single-row batch. `arrays` must be in `_ARRAY_DTYPES` order."""
    lengths = arrays[0]
    columns = {
        "n_documents": [int(np.count_nonzero(lengths))],
        "n_terms": [int(lengths.sum())],
        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
        "terms": pc.binary_join(pa.ListArray.from_arrays([0, len(terms)], terms), b" "),
    }
    for (name, dtype), values in zip(_ARRAY_DTYPES.items(), arrays):
        columns[name] = [values.astype(dtype).tobytes()]
    return pa.record_batch(columns)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _unpack_array(shard: pa.RecordBatch, name: str) -> np.ndarray:
    return unpack_binary(shard[name], _ARRAY_DTYPES[name])[0]


def _find_terms(
    shard: pa.RecordBatch, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching terms in the shard's dictionary and in `terms`."""
    shard_terms = pc.split_pattern(shard["terms"], b" ").flatten()
    term_ids = pc.index_in(shard_terms, terms).fill_null(-1).to_numpy()
    return np.flatnonzero(term_ids >= 0), term_ids[term_ids >= 0]


def _compute_idf_weights(index: LexicalIndex, terms: pa.Array) -> np.ndarray:
    """Compute each term's IDF weight from its corpus-wide document frequency."""
    terms_bc = broadcast_model(index.shards, terms)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(len(terms_bc.value), np.int64)
        for shard in _iter_shards(batches):
            positions, term_ids = _find_terms(shard, terms_bc.value)
            doc_freq[term_ids] += _unpack_array(shard, "list_sizes")[positions]
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freq), "holders": doc_freq[doc_freq > 0]}
        )

    dictionaries = index.shards.select("terms", "list_sizes")
    partial_counts = dictionaries.mapInArrow(count_doc_freqs, "term long, holders long")
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freq = np.zeros(len(terms), np.int64)
    doc_freq[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return np.floor(
        1000 * np.log((2 * index.n_documents + 2) / (2 * doc_freq + 1))
    ).astype(np.int64)


def _make_searcher(queries_bc: Broadcast, k: int, short_share: float) -> Callable:
    """Build a partition search function that prunes each shard by the running k-th best score."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, scoring = queries_bc.value
        top_scores = [[1] * k for _ in block.item_ids]
        for shard in _iter_shards(batches):
            doc_ids, hits = shard["doc_ids"].flatten(), []
            limits = len(doc_ids), k, int(short_share * len(doc_ids))
            for query, postings in enumerate(
                block.lists_by_query(scoring.lists(shard, block.terms))
            ):
                top_hits = top_k_documents(
                    postings, *limits, least=top_scores[query][-1]
                )
                top_scores[query] = heapq.nlargest(
                    k, top_scores[query] + [s for s, _ in top_hits]
                )
                hits += [(query, *hit) for hit in top_hits]
            query_indices, scores, doc_indices = (
                np.array(hits, np.int64).reshape(-1, 3).T
            )
            columns = [
                block.item_ids.take(query_indices),
                doc_ids.take(doc_indices),
                scores,
            ]
            yield pa.record_batch(columns, ["item_id", "doc_id", "score"])

    return search
