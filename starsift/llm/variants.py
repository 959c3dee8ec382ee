"""Group spelling variants by linking each word to a much more frequent one at edit distance 1.

These neighbors are found by scanning sorted lists of the vocabulary with a banded edit matrix. The
search can be distributed because two neighbors first differ at one position and match outside any
window around it. The positions of the shorter word are split into two windows, and each candidate
list holds the words that match outside one of them. If a list is too large for a task, its window
is halved again. Each pair is counted in exactly one list: the one covering its first difference.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    shiftright,
    struct,
    substring,
    when,
    zeroifnull,
)

from starsift.llm.sorted_scan import SortedWordLists
from starsift.llm.tables import materialize_with_metrics
from starsift.llm.texts import (
    WHITE_SPACE_TABLE,
    SPACE,
    Words,
    pack_binary,
    unpack_binary,
    rebatch_by_group,
)
from starsift.llm.word_counts import count_words
from starsift.operators.joins import skew_join, split_skewed_groups, union_all
from starsift.operators.lineage import materialize

# In UTF-8, this byte and a continuation byte encode the code points U+00C0 to U+00FF.
_LATIN_LEAD_BYTE = 0xC3
_BYTES_PER_BATCH = 4 << 20


def latin_words(texts: pa.Array) -> Words:
    """Extract runs of A-Z, a-z and U+00C0 to U+00FF as words, lowercasing A-Z."""
    data, offsets = unpack_binary(texts)
    is_lead = (data == _LATIN_LEAD_BYTE) & (np.roll(data, -1) >> 6 == 0b10)
    lowered = data | 0x20
    is_letter = (
        is_lead | np.roll(is_lead, 1) | (lowered >= ord("a")) & (lowered <= ord("z"))
    )
    return Words.of(
        pack_binary(np.where(is_letter, data, np.uint8(SPACE)), offsets),
        WHITE_SPACE_TABLE,
    )


def group_variants(
    docs: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: int = 2,
    max_list_words: int = 4096,
) -> DataFrame:
    """Group the `latin_words` with at least `min_length` code points and `min_count` occurrences.

    Returns one row per `word` with its `form`, `root`, count `n`, neighbor count `n_near`, and
    `form_n`. The form is the most frequent neighbor, with ties broken by code-point order, if that
    is at least `min_ratio` times as frequent; otherwise null. The root is the last word in the
    chain of forms.

    Null and empty texts have no words, invalid UTF-8 bytes end a word, and duplicate rows are all
    counted. `max_list_words` limits the size of the lists a task scans without affecting results.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form."
        )
    word, n = col("word"), col("n")
    counts = count_words(docs, lambda texts: latin_words(texts).spellings())
    counts = counts.select(word.cast("string"), col("count").alias("n"))
    vocabulary = materialize(
        counts.filter((F.length(word) >= min_length) & (n >= min_count))
    )
    form = when(col("best.n") >= min_ratio * n, col("best"))
    word_forms = materialize(
        vocabulary.join(
            find_similar_words(vocabulary, max_list_words), "word", "left"
        ).select(
            word,
            form["word"].alias("form"),
            n,
            zeroifnull("n_near").alias("n_near"),
            form["n"].alias("form_n"),
        )
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        word, "form", coalesce("root", word).alias("root"), n, "n_near", "form_n"
    )


def find_similar_words(vocabulary: DataFrame, max_list_words: int = 4096) -> DataFrame:
    """Return each word that has neighbors, with their count `n_near` and the most frequent, `best`.

    `vocabulary` must contain distinct rows of `word` and `n`.
    """
    width = col("end") - col("first")
    length_diff = F.length("word") - col("shorter")
    matches = (
        _build_candidate_lists(vocabulary, max_list_words)
        .select(
            "list",
            substring("word", col("first") + 1, width + length_diff).alias("inside"),
            width.alias("width"),
            (length_diff > 0).alias("is_longer"),
            "word",
            "n",
        )
        .repartition("list")
        .sortWithinPartitions("list", "inside")
        .mapInArrow(
            _scan_candidate_lists,
            "word string, n_near long, near_word string, near_n long",
        )
    )
    near_word = col("near_word")
    near_n = col("near_n")
    best = F.min(struct(-near_n, near_word.alias("word"), near_n.alias("n")))
    return matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best.alias("best")
    )


def _build_candidate_lists(vocabulary: DataFrame, max_words: int) -> DataFrame:
    """Return a row per word and candidate `list`, with the list's `shorter` length and window."""
    length = F.length("word")
    shorter = col("shorter")
    start = col("first")
    end = col("end")
    midpoint = shiftright(start + end, 1)
    halves = struct(start, midpoint.alias("end")), struct(midpoint.alias("first"), end)
    affixes = F.left("word", start), F.right("word", greatest(shorter - end, lit(0)))
    to_split = vocabulary.withColumn("shorter", explode(array(length, length - 1)))
    # The longer word may also differ just after the shorter one's last position.
    to_split = to_split.filter(shorter > 0).withColumns(
        {"first": lit(0), "end": shorter + 1}
    )
    final_lists = []
    while to_split is not None:
        halved = to_split.select("word", "n", shorter, inline(array(*halves)))
        keyed = halved.withColumn("list", concat_ws(" ", *affixes, shorter, start, end))
        # Lists with a single-position window are already bounded by the alphabet size.
        unskewed, to_split = split_skewed_groups(
            keyed.filter(end - start > 1), ["list"], max_words
        )
        final_lists += [unskewed, keyed.filter(end - start == 1)]
        to_split = None if to_split is None else materialize(to_split)
    return union_all(final_lists)


def _scan_candidate_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "list", _BYTES_PER_BATCH):
        is_boundary = pc.not_equal(batch["list"][1:], batch["list"][:-1]).to_numpy(
            zero_copy_only=False
        )
        lists = SortedWordLists(batch["inside"], np.append(True, is_boundary))
        # Words that match on the whole window first differ in a later one, and two longer words
        # are compared in the lists for their own length, so neither kind of pair is counted here.
        prefix_ids = np.cumsum(lists.shared[:-1] < batch["width"].to_numpy())
        is_longer = batch["is_longer"].to_numpy(zero_copy_only=False)
        by_count = pc.sort_indices(
            batch, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        ranks = np.argsort(by_count)
        n_near = np.zeros_like(ranks)
        best_ranks = np.full_like(ranks, len(batch))
        for left, right in lists.near_pairs():
            mask = (prefix_ids[left] != prefix_ids[right]) & ~(
                is_longer[left] & is_longer[right]
            )
            for words, neighbors in (
                (left[mask], right[mask]),
                (right[mask], left[mask]),
            ):
                np.add.at(n_near, words, 1)
                np.minimum.at(best_ranks, words, ranks[neighbors])
        matched = np.flatnonzero(n_near)
        best_matches = batch.take(by_count[best_ranks[matched]])
        columns = [
            batch["word"].take(matched),
            n_near[matched],
            best_matches["word"],
            best_matches["n"],
        ]
        yield pa.record_batch(columns, ["word", "n_near", "near_word", "near_n"])


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the `root` of each `word` with a form by pointer jumping, doubling the hops each pass."""
    pointers = word_forms.filter(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        joined = skew_join(pointers, pointers.toDF("root", "beyond"), ["root"], "left")
        pointers, metrics = materialize_with_metrics(joined, moved=count("beyond"))
        pointers = pointers.select("word", coalesce("beyond", "root").alias("root"))
        if not metrics["moved"]:
            return pointers
