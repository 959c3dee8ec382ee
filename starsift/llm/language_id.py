"""Word-based language identification with backoff to character n-grams.

A word seen in any language during training is scored by its log relative frequency in each
language. An out-of-vocabulary word is scored by the mean over its known n-grams, using the longest
length with a match. A language that lacks the word or n-gram gets a fixed floor score. A text's
score is the mean over its words. This is the method of Jauhiainen, Lindén and Jauhiainen (2016).
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from starsift.llm.tables import broadcast_model, select_id_and_text, sample_texts
from starsift.llm.texts import (
    SPACE,
    Words,
    make_translation_table,
    mix64,
    concat_ranges,
    ngram_hashes,
    slices,
    to_struct_array,
    unique_counts,
    make_text_udf,
    unpack_binary,
)

UNDETERMINED = "und"

# The log10 relative frequency assigned to a word or n-gram that is unseen in a language.
SCORE_FLOOR = -7.0

_NON_LETTER_DELIMITERS = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)
_WORD_LEVEL = 0


@dataclass(frozen=True)
class Frequencies:
    """Sparse table of per-language scores above `SCORE_FLOOR`, keyed by word or n-gram hash."""

    keys: pd.Index
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> "Frequencies":
        """Build the table from a `count` per `key` and `language` index."""
        counts = counts.sort_by([("key", "ascending"), ("language", "ascending")])
        keys, languages, count = (
            counts[name].to_numpy() for name in ("key", "language", "count")
        )
        gains = np.log10(count / np.bincount(languages, count)[languages]) - SCORE_FLOOR
        unique_keys, starts = np.unique(keys, return_index=True)
        bounds = np.append(starts, len(keys)).astype(np.int32)
        return cls(
            pd.Index(unique_keys), bounds, languages, gains.clip(0).astype(np.float32)
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry index of each hash, or -1 if it is missing."""
        return self.keys.get_indexer(hashes.view(np.int64))

    def add_to(
        self, totals: np.ndarray, rows: np.ndarray, entries: np.ndarray, weights
    ) -> None:
        """Add each entry's weighted gains to its row of `totals`, one column per language."""
        sizes = self.bounds[entries + 1] - self.bounds[entries]
        positions = concat_ranges(self.bounds[entries], sizes)
        flat_indices = (
            np.repeat(rows * totals.shape[1], sizes) + self.languages[positions]
        )
        gains = self.gains[positions] * np.repeat(
            np.broadcast_to(weights, len(sizes)), sizes
        )
        totals += np.bincount(flat_indices, gains, totals.size).reshape(totals.shape)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model with per-language frequencies of words (level 0) and n-grams (level n)."""

    languages: list[str]
    levels: list[Frequencies]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `lang_pred`, `score` and `known_share` (fraction of known words)."""
        words = _tokenize_letters(texts)
        rows = words.owners()
        n_words = words.counts.clip(1)
        totals = np.zeros((len(texts), max(1, len(self.languages))))
        entries = self.levels[_WORD_LEVEL].find(words.hashes())
        is_known = entries >= 0
        self.levels[_WORD_LEVEL].add_to(totals, rows[is_known], entries[is_known], 1.0)

        oov = np.flatnonzero(~is_known)
        ngrams = _CharNgrams(words, oov, len(self.levels) - 1)
        unscored = np.arange(len(oov))
        for length in range(len(self.levels) - 1, 0, -1):
            word_idx, hashes = ngrams.grams(unscored, length)
            entries = self.levels[length].find(hashes)
            word_idx = word_idx[entries >= 0]
            entries = entries[entries >= 0]
            n_found = np.bincount(word_idx, minlength=len(oov))
            self.levels[length].add_to(
                totals, rows[oov[word_idx]], entries, 1 / n_found[word_idx]
            )
            unscored = unscored[n_found[unscored] == 0]

        means = totals / n_words[:, None]
        confidence = 1 / (10 ** (means - means.max(axis=1, keepdims=True))).sum(axis=1)
        confidence *= (
            1 - np.bincount(rows[oov[unscored]], minlength=len(texts)) / n_words
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        can_predict = has_letters.to_numpy(zero_copy_only=False) & bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(
                np.where(can_predict, means.argmax(axis=1), len(self.languages))
            ),
            score=np.where(can_predict, confidence, 0.0),
            known_share=np.bincount(rows[is_known], minlength=len(texts)) / n_words,
        )


def fit_language_identifier(
    docs: DataFrame, longest_gram: int = 5, max_training_bytes: int = 8 << 20
) -> LanguageIdentifier:
    """Fit a language identifier on the documents with non-null `text` and `lang`.

    Whole documents are sampled up to `max_training_bytes`, split equally among the languages. This
    also bounds the model size, at `longest_gram + 1` entries per byte. Every labelled language is
    included: if all of its texts exceed its byte budget, the shortest one is used.
    """
    examples = select_id_and_text(docs, col("lang").cast("string")).dropna(
        subset=["text", "lang"]
    )
    sample = sample_texts(examples, max_training_bytes, share_among="lang")

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in slices(texts):
                    yield from _count_words_and_ngrams(texts[chunk], lang, longest_gram)

    counts = (
        sample.select("lang", make_valid_utf8("text").alias("text"))
        .mapInArrow(count_features, "lang string, level long, key long, count long")
        .groupBy("lang", "level", "key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = counts["lang"].unique().sort()
    counts = counts.append_column("language", pc.index_in(counts["lang"], languages))
    levels = [
        counts.filter(pc.field("level") == level) for level in range(longest_gram + 1)
    ]
    return LanguageIdentifier(
        languages.to_pylist(), [Frequencies.of(level) for level in levels]
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Classify each document's full text, returning `doc_id`, `lang_pred`, `score`, `known_share`.

    `score`, from 0 to 1, is the per-word likelihood normalized across languages, times the fraction
    of words with any known letter, so a text in an unknown script scores 0. Ties go to the first
    language in sort order. A text that is null or has no letters is `und` with score 0, as is every
    text if the model has no languages. Duplicate rows each get a result.
    """
    model_bc = broadcast_model(docs, model)
    schema = "lang_pred string, score double, known_share double"
    prediction = make_text_udf(lambda: model_bc.value.identify, schema)(
        make_valid_utf8("text")
    )
    return select_id_and_text(docs, prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows in one of `languages` (default: all in the model) scoring at least `min_score`.

    The default threshold accepts a text split evenly between two languages. Texts without letters
    are always dropped.
    """
    languages = pa.array(
        model.languages if languages is None else list(languages), pa.string()
    )
    model_bc = broadcast_model(docs, model)

    def matches_language(texts: pa.Array) -> pa.Array:
        lang, score, _ = model_bc.value.identify(texts).flatten()
        return pc.and_(pc.is_in(lang, languages), pc.greater_equal(score, min_score))

    return docs.filter(
        make_text_udf(lambda: matches_language, "boolean")(make_valid_utf8("text"))
    )


class _CharNgrams:
    """Character n-gram hashes over the code points of selected words, padded with spaces."""

    def __init__(self, words: Words, word_indices: np.ndarray, max_length: int):
        text = " " + unpack_binary(words.phrases(word_indices, 1))[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.spaces = np.flatnonzero(code_points == SPACE)
        self.runs = dict(ngram_hashes(mix64(code_points.astype(np.uint64)), max_length))

    def grams(
        self, word_indices: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each n-gram, excluding space-only unigrams."""
        starts = self.spaces[word_indices]
        ends = self.spaces[word_indices + 1] + 1
        if length == 1:
            starts, ends = starts + 1, ends - 1
        counts = (ends - starts - length + 1).clip(0)
        return (
            np.repeat(word_indices, counts),
            self.runs[length][concat_ranges(starts, counts)],
        )


def _tokenize_letters(texts: pa.Array) -> Words:
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7F]+", " ")
    )
    return Words.of(normalized, _NON_LETTER_DELIMITERS)


def _count_words_and_ngrams(
    texts: pa.Array, lang: pa.Scalar, max_length: int
) -> Iterator[pa.RecordBatch]:
    words = _tokenize_letters(texts)
    word_indices = np.arange(words.bounds[-1])
    ngrams = _CharNgrams(words, word_indices, max_length)
    for level in range(max_length + 1):
        hashes = (
            words.hashes()
            if level == _WORD_LEVEL
            else ngrams.grams(word_indices, level)[1]
        )
        keys, counts = unique_counts(hashes.view(np.int64))
        labels = {
            "lang": pa.repeat(lang, len(keys)),
            "level": np.full(len(keys), level),
        }
        yield pa.record_batch(labels | {"key": keys, "count": counts})
