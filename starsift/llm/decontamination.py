"""Detect and remove benchmark contamination in training documents.

Texts are tokenized into words by lowercasing A-Z and splitting on non-alphanumeric ASCII
characters. Each n-gram of `window` words in a benchmark item is a window, and a shorter item is a
single window. The window hashes are broadcast and probed at every position of every document, and
each match is verified byte for byte. The documents are never shuffled.
"""

import math
import re
from collections.abc import Iterator
from typing import Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    arrow_udf,
    coalesce,
    col,
    sort_array,
)

from starsift.llm.tables import (
    collect_in_chunks,
    broadcast_model,
    select_id_and_text,
    unique_column_name,
)
from starsift.llm.texts import (
    PUNCTUATION_TABLE,
    Words,
    to_list_array,
    concat_ranges,
    ngram_hashes,
    slices,
    to_struct_array,
    segment_sums,
    unique_counts,
)
from starsift.operators.lineage import materialize

# Placeholder for a removed span. It counts as a word, so the text around it can't form a new match.
GAP_MARK = "[…]"

_SPANS_TYPE = "array<struct<first_word long, n_words long>>"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>, cut_text binary"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `n_hit`, and matched `spans` and `item_ids`.

    A word is a hit if any matching window covers it; spans use zero-based word offsets.
    `benchmark_df` has a `text` and an `item_id`, which is reported and sorted as a string. Its size
    is measured first, and if its text exceeds `bytes_per_pass`, it is broadcast in chunks, with one
    pass over the documents per chunk.

    A null text has no words. Duplicate documents each get a row, while items are deduplicated.
    Items with a null id produce hits but aren't listed. An empty benchmark produces no hits.
    """
    scanned_df, findings = _scan(
        select_id_and_text(docs_df), benchmark_df, window, bytes_per_pass, cut=False
    )
    fields = ("n_words", "n_hit", "spans", "item_ids")
    return scanned_df.select("doc_id", *[findings[name].alias(name) for name in fields])


def remove_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    max_hit_share: float = 0.0,
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Drop documents whose word hit ratio exceeds `max_hit_share`; remove matched spans elsewhere.

    By default any hit drops the document. Each removed span is replaced with `GAP_MARK`. Documents
    without hits, including null and empty texts, are unchanged, as are all columns except `text`.
    """
    scanned_df, findings = _scan(
        docs_df, benchmark_df, window, bytes_per_pass, cut=max_hit_share > 0
    )
    return (
        scanned_df.filter(findings["n_hit"] <= max_hit_share * findings["n_words"])
        .withColumn("text", coalesce(findings["cut_text"].cast("string"), "text"))
        .drop(findings)
    )


class WindowSet:
    """An inverted index from distinct windows, sorted by hash, to the items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        self.words = words = Words.of(items["text"].combine_chunks(), PUNCTUATION_TABLE)
        self.item_ids = items["item_id"].combine_chunks()
        lengths = np.minimum(words.counts, window)
        windows_per_item = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], windows_per_item)
        item_indices = np.repeat(
            np.arange(len(items), dtype=np.int32), windows_per_item
        )
        hashes = np.zeros(len(starts), np.uint64)
        for length, window_hashes in ngram_hashes(words.hashes(), window):
            length_mask = lengths[item_indices] == length
            hashes[length_mask] = window_hashes[starts[length_mask]]

        order = np.argsort(hashes, kind="stable")
        hashes, starts, self.holders = hashes[order], starts[order], item_indices[order]
        lengths = lengths[self.holders].astype(np.int32)
        dup_indices = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        is_first = np.ones(len(hashes), bool)
        is_first[dup_indices] = ~_equal(
            *(
                words.phrases(starts[i], lengths[i])
                for i in (dup_indices, dup_indices - 1)
            )
        )
        self.hashes = hashes[is_first]
        self.firsts = starts[is_first]
        self.lengths = lengths[is_first]
        self.holder_bounds = np.append(np.flatnonzero(is_first), len(is_first))
        self.used_lengths = set(unique_counts(self.lengths)[0].tolist())

        # Prefilter on the hashes' leading bits, which rejects most positions with a single lookup.
        bits = math.ceil(math.log2(8 * len(self.hashes) + (1 << 20)))
        self.shift = 64 - bits
        self.occupied = np.zeros(1 << bits, bool)
        self.occupied[self.hashes >> self.shift] = True

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and window index of every verified match."""
        positions = [np.zeros(0, np.int64)]
        window_indices = [np.zeros(0, np.int64)]
        for length, hashes in ngram_hashes(
            words.hashes(), max(self.used_lengths, default=0)
        ):
            if length not in self.used_lengths:
                continue
            starts = np.flatnonzero(
                self.occupied[(hashes >> self.shift).view(np.int64)]
            )
            starts = starts[
                starts + length
                <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
            ]
            low, high = (
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            starts, candidates = np.repeat(starts, high - low), concat_ranges(
                low, high - low
            )
            expected = self.words.phrases(
                self.firsts[candidates], self.lengths[candidates]
            )
            is_match = _equal(words.phrases(starts, length), expected)
            positions.append(starts[is_match])
            window_indices.append(candidates[is_match])
        return np.concatenate(positions), np.concatenate(window_indices)

    def items_met(
        self, doc_indices: np.ndarray, window_indices: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Return, for each text, the ids of the items that contain any of its matched windows."""
        doc_indices, window_indices = _distinct_pairs(doc_indices, window_indices)
        item_counts = (
            self.holder_bounds[window_indices + 1] - self.holder_bounds[window_indices]
        )
        item_indices = self.holders[
            concat_ranges(self.holder_bounds[window_indices], item_counts)
        ]
        doc_indices, item_indices = _distinct_pairs(
            np.repeat(doc_indices, item_counts), item_indices
        )
        return to_list_array(self.item_ids.take(item_indices), doc_indices, n_texts)


def _scan(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    bytes_per_pass: int,
    cut: bool,
) -> tuple[DataFrame, Column]:
    """Add a `_FINDINGS_SCHEMA` column to the documents; return the DataFrame and that column."""
    col_name = unique_column_name(docs_df, "findings")
    findings = col(col_name)
    spans = array().cast(_SPANS_TYPE)
    item_ids = array().cast("array<string>")
    items_df = benchmark_df.select(
        *[col(n).cast("string") for n in ("item_id", "text")]
    ).distinct()
    for pass_index, items in enumerate(
        collect_in_chunks(items_df, items_df.columns, bytes_per_pass)
    ):
        # Materialize between passes so that a task never holds more than one benchmark chunk.
        docs_df = materialize(docs_df) if pass_index else docs_df
        broadcast_windows = broadcast_model(docs_df, WindowSet(items, window))
        pass_findings = _make_scan_udf(broadcast_windows, cut)(
            col("text").cast("string"), spans
        )
        docs_df = docs_df.withColumn(
            col_name, pass_findings.withField("earlier_ids", item_ids)
        )
        all_ids = array_compact(
            array_union(findings["item_ids"], findings["earlier_ids"])
        )
        docs_df = docs_df.withColumn(
            col_name, findings.withField("item_ids", sort_array(all_ids))
        )
        spans = findings["spans"]
        item_ids = findings["item_ids"]
    return docs_df, findings


def _make_scan_udf(broadcast_windows: Broadcast, cut: bool):
    @arrow_udf(_FINDINGS_SCHEMA)
    def scan(batches: Iterator[Tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in slices(texts):
                yield _compute_findings(
                    texts[chunk], spans[chunk], broadcast_windows.value, cut
                )

    return scan.asNondeterministic()


def _compute_findings(
    texts: pa.Array, prev_spans: pa.ListArray, windows: WindowSet, cut: bool
) -> pa.Array:
    words = Words.of(texts, PUNCTUATION_TABLE)
    n_texts = len(texts)
    doc_indices = words.owners()
    positions, window_indices = windows.occurrences(words)
    is_hit = np.zeros(len(doc_indices), bool)
    is_hit[concat_ranges(positions, windows.lengths[window_indices])] = True
    prev_starts, prev_lengths = (
        field.to_numpy() for field in prev_spans.flatten().flatten()
    )
    doc_offsets = np.repeat(words.bounds[:-1], prev_spans.value_lengths().to_numpy())
    is_hit[concat_ranges(doc_offsets + prev_starts, prev_lengths)] = True

    hit_positions = np.flatnonzero(is_hit)
    span_starts = np.flatnonzero(
        np.diff(hit_positions + doc_indices[hit_positions], prepend=-2) > 1
    )
    span_doc_indices = doc_indices[hit_positions[span_starts]]
    spans = to_struct_array(
        first_word=hit_positions[span_starts] - words.bounds[span_doc_indices],
        n_words=np.diff(span_starts, append=len(hit_positions)),
    )
    spans = to_list_array(spans, span_doc_indices, n_texts)
    cleaned_texts = [None] * n_texts
    for i in set(span_doc_indices.tolist()) if cut else ():
        cleaned_texts[i] = _remove_spans(
            texts[i].as_buffer().to_pybytes(), spans[i].as_py()
        )
    return to_struct_array(
        n_words=words.counts,
        n_hit=segment_sums(is_hit, words.bounds),
        spans=spans,
        item_ids=windows.items_met(doc_indices[positions], window_indices, n_texts),
        cut_text=pa.array(cleaned_texts, pa.binary()),
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    word_ranges = [
        word.span()
        for word in re.finditer(rb"[^ ]+", text.translate(PUNCTUATION_TABLE))
    ]
    segments, offset = [], 0
    for span in spans:
        segments.append(text[offset : word_ranges[span["first_word"]][0]])
        offset = word_ranges[span["first_word"] + span["n_words"] - 1][1]
    return GAP_MARK.encode().join([*segments, text[offset:]])


def _equal(left: pa.Array, right: pa.Array) -> np.ndarray:
    return pc.equal(left, right).to_numpy(zero_copy_only=False)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(unique_counts((left << 32) + right)[0], 1 << 32)
