"""Group typos and elongated spellings under a canonical word."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    bit_xor,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.functions.text import distinct_words
from starsift.operators.joins import skew_join
from starsift.operators.lineage import checkpoint

_PATTERN_KEY = ["head", "tail"]


def variant_groups(reviews: DataFrame, min_length: int = 4) -> DataFrame:
    """Link each word to its most frequent neighbour at edit distance 1, then resolve the root word.

    A parent must appear in strictly more reviews than its child, so links never form a cycle.
    """
    vocabulary = checkpoint(
        reviews.select(explode(distinct_words(col("content_original"))).alias("word"))
        .filter(length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("review_count"))
    )
    resolved = _resolve_canonical_words(_with_parents(vocabulary))
    group_sizes = resolved.groupBy("canonical_word").agg(
        F.count("*").alias("group_size")
    )
    return skew_join(resolved, group_sizes, ["canonical_word"]).select(
        "word", "review_count", "parent_word", "canonical_word", "hops", "group_size"
    )


def _with_parents(vocabulary: DataFrame) -> DataFrame:
    """Add `parent_word` without pairwise word comparisons.

    Each pattern replaces one letter with a wildcard or inserts a wildcard at one position. Two
    words share a pattern if and only if they are one edit apart, so a word's best neighbour is the
    top-ranked word of one of its patterns. There are two patterns per letter, so pattern rows carry
    only `standing`, the word's rank by descending frequency and then alphabetical order.
    """
    word, count = col("word"), col("review_count")
    sorted_words = vocabulary.orderBy(count.desc(), word)
    ranked = checkpoint(
        sorted_words.withColumn("standing", monotonically_increasing_id())
    )
    patterns = checkpoint(_wildcard_patterns(ranked))
    shared_patterns = (
        patterns.groupBy(*_PATTERN_KEY)
        .agg(F.min("standing").alias("best"), F.count("*").alias("words"))
        .filter(col("words") > 1)
    )
    best_matches = (
        patterns.join(shared_patterns, _PATTERN_KEY)
        .groupBy("standing")
        .agg(F.min("best").alias("best"))
    )
    words_by_rank = ranked.select(
        col("standing").alias("best"), struct(word, count).alias("parent")
    )
    parent_word = when(col("parent.review_count") > count, col("parent.word"))
    with_best_match = ranked.join(
        skew_join(best_matches, words_by_rank, ["best"]), "standing", "left"
    )
    return with_best_match.select(word, count, parent_word.alias("parent_word"))


def _wildcard_patterns(ranked: DataFrame) -> DataFrame:
    """Return each word's patterns as 64-bit hashes of the prefix and suffix around the wildcard.

    Each letter is hashed with its offset from the start (prefix) or end (suffix) of the word, and
    the hashes are combined with a cumulative XOR, so time and space are linear in word length.
    """
    letter = col("letter")
    position = col("place")
    hash_from_end = col("from_end")
    word_window = Window.partitionBy("standing").orderBy(position)
    preceding_frame = word_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = word_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = zeroifnull(bit_xor(xxhash64(letter, position)).over(preceding_frame))
    preceding_xor = zeroifnull(bit_xor(hash_from_end).over(preceding_frame))
    suffix_hash = bit_xor(hash_from_end).over(full_frame).bitwiseXOR(preceding_xor)
    # The wildcard precedes or replaces the letter. An empty sentinel covers insertion at the end.
    suffix_hashes = array(
        "tail", when(letter != "", col("tail").bitwiseXOR(hash_from_end))
    )
    letters = posexplode(array_append(split("word", ""), "")).alias("place", "letter")
    return (
        ranked.withColumn("length", length("word"))
        .repartition("standing")
        .select("standing", "length", letters)
        .withColumn("from_end", xxhash64(letter, col("length") - position))
        .withColumns({"head": prefix_hash, "tail": suffix_hash})
        .withColumn("tail", explode(array_compact(suffix_hashes)))
        .select("standing", *_PATTERN_KEY)
    )


def _resolve_canonical_words(vocabulary: DataFrame) -> DataFrame:
    """Add `canonical_word` and `hops` by pointer jumping, doubling the distance each iteration."""
    links = checkpoint(
        vocabulary.withColumns(
            {
                "canonical_word": coalesce("parent_word", "word"),
                "hops": isnotnull("parent_word").cast("int"),
                "settled": isnull("parent_word"),
            }
        )
    )
    while not links.filter(~col("settled")).isEmpty():
        next_links = links.select(
            col("word").alias("canonical_word"),
            struct("canonical_word", "hops", "settled").alias("onward"),
        )
        updated_links = (
            links.filter(~col("settled"))
            .join(next_links, "canonical_word")
            .withColumns(
                {
                    "canonical_word": col("onward.canonical_word"),
                    "hops": col("hops") + col("onward.hops"),
                    "settled": col("onward.settled"),
                }
            )
        )
        links = checkpoint(
            links.filter("settled").unionByName(updated_links.drop("onward"))
        )
    return links
