"""Grade document quality using ordinal regression trained on rated examples.

A single weight vector over hashed text features gives each document a latent score `s`, and ordered
thresholds map it to grades: `P(grade > k) = sigmoid(s - thresholds[k])`. This is the
cumulative-logit model of McCullagh (1980). The features are the relative frequencies of words,
stems and word shapes such as `Aa` and `a!`, plus measures of repetition.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from starsift.llm.adam import Adam
from starsift.llm.tables import broadcast_model, select_id_and_text, sample_texts
from starsift.llm.texts import (
    PUNCTUATION_TABLE,
    WHITE_SPACE,
    Words,
    to_list_array,
    pack_binary,
    concat_ranges,
    ngram_hashes,
    to_struct_array,
    unique_counts,
    make_text_udf,
    unpack_binary,
)

# Words, stems and shapes each hash into 2**HASH_BITS features. Two more measure repetition.
HASH_BITS = 18
N_FEATURES = (3 << HASH_BITS) + 2

# A feature's value is the square root of its relative frequency, scaled so that 1/256 maps to 1.
_SCALE = 16.0
_STEM_BYTES = 4
_STEPS = 600
_EXAMPLES_PER_STEP = 512
_LEARNING_RATE = 0.2


def _byte_shape(byte: int) -> str:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return "a"
    if character.isalnum():
        return "A" if character.isupper() else "0"
    return " " if byte in WHITE_SPACE else character


_SHAPE_TABLE = "".join(map(_byte_shape, range(256))).encode()


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: shared weights, thresholds between adjacent grades, and training set size."""

    weights: np.ndarray
    thresholds: np.ndarray
    n_examples: int

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return `P(grade >= k)` per text and grade. Texts with no words get the lowest grade."""
        rows, features, values = text_features(texts)
        scores = np.bincount(rows, self.weights[features] * values, len(texts))
        has_words = (
            np.bincount(rows[features < 1 << HASH_BITS], minlength=len(texts)) > 0
        )
        tail_probs = _sigmoid(scores[:, None] - self.thresholds) * has_words[:, None]
        return np.column_stack([np.ones(len(texts)), tail_probs])


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_examples: int = 20_000,
    max_training_bytes: int = 32 << 20,
    sparsity: float = 0.02,
) -> QualityModel:
    """Fit a model to `ratings`, which assign each `doc_id` a `grade` from 0 to `n_grades - 1`.

    Trains on a deterministic sample of at most `max_examples` ratings, whose full texts total at
    most `max_training_bytes`. Null and out-of-range ratings are ignored, duplicates count once, and
    conflicting ratings for a document all count. With no examples, all grades are equally likely.
    `sparsity` scales the L1 penalty, which keeps the weights of uninformative words at zero.
    """
    sampled_ratings = (
        ratings.select(col("doc_id").cast("long"), col("grade").cast("long"))
        .filter(col("doc_id").isNotNull() & col("grade").between(0, n_grades - 1))
        .distinct()
        .join(select_id_and_text(docs).select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "grade")
        .limit(max_examples)
    )
    examples = (
        select_id_and_text(docs)
        .dropna(subset="text")
        .join(broadcast(sampled_ratings), "doc_id")
    )
    features_udf = make_text_udf(
        lambda: _feature_lists, "features array<int>, values array<float>"
    )
    sample = (
        sample_texts(examples, max_training_bytes)
        .select(
            xxhash64("text", "grade").alias("order"),
            "grade",
            features_udf("text").alias("of"),
        )
        .select("order", "grade", "of.*")
    )
    return _fit(sample.toArrow().combine_chunks(), n_grades, sparsity)


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Grade each document on its full text, returning one row per input row, including duplicates.

    Returns `doc_id`, `expected_grade`, `tail_probability` (the probability of `min_grade` or
    higher), and `keep`, which is true if that probability is at least `min_probability`. A text
    that is null or has no words gets grade 0.
    """
    model_broadcast = broadcast_model(docs, model)

    def grade_texts(texts: pa.Array) -> pa.Array:
        tail_probs = model_broadcast.value.tails(texts)
        return to_struct_array(
            expected_grade=tail_probs[:, 1:].sum(1),
            tail_probability=tail_probs[:, min_grade],
        )

    grade_udf = make_text_udf(
        lambda: grade_texts, "expected_grade double, tail_probability double"
    )
    return (
        select_id_and_text(docs, grade_udf("text").alias("grades"))
        .select("doc_id", "grades.*")
        .withColumn("keep", col("tail_probability") >= min_probability)
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `grade_documents` would flag as `keep`, preserving the input schema."""
    model_broadcast = broadcast_model(docs, model)

    def meets_threshold(texts: pa.Array) -> pa.Array:
        return pa.array(
            model_broadcast.value.tails(texts)[:, min_grade] >= min_probability
        )

    return docs.filter(make_text_udf(lambda: meets_threshold, "boolean")("text"))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format: text indices, feature indices and values."""
    words = Words.of(texts, PUNCTUATION_TABLE)
    shapes = _word_shapes(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    rows, features, values = [], [], []
    feature_groups = [
        (words, hashes),
        (words, words.hashes(_STEM_BYTES)),
        (shapes, shapes.hashes()),
    ]
    for group_index, (tokens, token_hashes) in enumerate(feature_groups):
        row, feature, counts = _count_hashes_per_text(
            tokens.owners(), token_hashes, HASH_BITS
        )
        rows.append(row)
        features.append(feature + (group_index << HASH_BITS))
        values.append(_SCALE * np.sqrt(counts / tokens.counts[row]))

    bigrams = dict(ngram_hashes(hashes, 2))[2]
    same_text = text_indices[1:] == text_indices[:-1]
    bigram_rows, _, counts = _count_hashes_per_text(
        text_indices[1:][same_text], bigrams[same_text], 32
    )
    repeated_bigrams = np.bincount(bigram_rows, counts - 1, len(texts))
    adjacent_repeats = np.bincount(
        text_indices[1:], same_text & (hashes[1:] == hashes[:-1]), len(texts)
    )
    for feature, repeat_counts in enumerate(
        (repeated_bigrams, adjacent_repeats), 3 << HASH_BITS
    ):
        rows.append(np.arange(len(texts)))
        features.append(np.full(len(texts), feature))
        values.append(_SCALE * repeat_counts / words.counts.clip(1))
    return np.concatenate(rows), np.concatenate(features), np.concatenate(values)


def loss_gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the summed negative log-likelihood w.r.t. scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    cdf_lower = _sigmoid(cutpoints[grades] - scores)
    cdf_upper = _sigmoid(cutpoints[grades + 1] - scores)
    gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]
    cutpoint_grads = np.bincount(grades, cdf_lower + gap_term, len(cutpoints))
    cutpoint_grads -= np.bincount(grades + 1, 1 - cdf_upper + gap_term, len(cutpoints))
    return 1 - cdf_upper - cdf_lower, cutpoint_grads[1:-1]


def _fit(sample: pa.Table, n_grades: int, sparsity: float) -> QualityModel:
    """Minimise the L1-regularised loss in mini-batches, initialising from the grade frequencies."""
    grades = sample["grade"].to_numpy()
    all_weights = np.zeros(N_FEATURES, np.float32)
    cum_probs = np.cumsum(np.bincount(grades, minlength=n_grades) + 1) / (
        len(grades) + n_grades
    )
    thresholds = np.log(cum_probs[:-1] / (1 - cum_probs[:-1]))
    if len(grades) == 0:
        return QualityModel(all_weights, thresholds, len(grades))

    feature_lists = sample["features"].chunk(0)
    order = np.argsort(sample["order"].to_numpy())
    offsets = feature_lists.offsets.to_numpy()
    values = sample["values"].chunk(0).values.to_numpy()
    encoded = feature_lists.values.dictionary_encode()
    features = encoded.indices.to_numpy()
    weights = np.zeros(len(encoded.dictionary))
    weight_optimizer = Adam(weights)
    threshold_optimizer = Adam(thresholds)
    # Spurious correlation between a feature and the grades shrinks as 1 / sqrt(sample size).
    penalty = sparsity / np.sqrt(len(grades))
    rng = np.random.default_rng(0)
    for step in range(_STEPS):
        batch = rng.permutation(order)[:_EXAMPLES_PER_STEP]
        sizes = offsets[batch + 1] - offsets[batch]
        entries = concat_ranges(offsets[batch], sizes)
        rows = np.repeat(np.arange(len(batch)), sizes)
        batch_features = features[entries]
        batch_values = values[entries]
        scores = np.bincount(rows, weights[batch_features] * batch_values, len(batch))
        score_grads, threshold_grads = loss_gradients(scores, grades[batch], thresholds)
        weight_grads = np.bincount(
            batch_features, score_grads[rows] * batch_values, len(weights)
        )
        learning_rate = _LEARNING_RATE * (1 - step / _STEPS)
        weight_optimizer.step(weight_grads / len(batch), learning_rate, l1=penalty)
        threshold_optimizer.step(threshold_grads / len(batch), learning_rate)
        min_gaps = 0.01 * np.arange(len(thresholds))
        thresholds[:] = np.maximum.accumulate(thresholds - min_gaps) + min_gaps
    all_weights[encoded.dictionary.to_numpy()] = weights
    return QualityModel(all_weights, thresholds, len(grades))


def _feature_lists(texts: pa.Array) -> pa.Array:
    rows, features, values = text_features(texts)
    order = np.argsort(rows, kind="stable")
    return to_struct_array(
        features=to_list_array(
            features[order].astype(np.int32), rows[order], len(texts)
        ),
        values=to_list_array(values[order].astype(np.float32), rows[order], len(texts)),
    )


def _word_shapes(texts: pa.Array) -> Words:
    """Return word shapes: letters become `a` or `A`, digits `0`, and runs collapse to one character."""
    data, offsets = unpack_binary(texts)
    shapes = np.frombuffer(data.tobytes().translate(_SHAPE_TABLE), np.uint8)
    is_run_start = shapes != np.roll(shapes, 1)
    is_run_start[offsets[offsets < len(shapes)]] = True
    run_starts = np.flatnonzero(is_run_start)
    return Words.of(
        pack_binary(shapes[run_starts], np.searchsorted(run_starts, offsets)),
        _SHAPE_TABLE,
    )


def _count_hashes_per_text(text_indices: np.ndarray, hashes: np.ndarray, bits: int):
    """Count hashes per text, truncated to `bits` bits. Returns text indices, hashes and counts."""
    pairs, counts = unique_counts(
        (text_indices << bits) + (hashes >> (64 - bits)).view(np.int64)
    )
    return pairs >> bits, pairs & ((1 << bits) - 1), counts


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
