"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Initialization, priors and updates follow `pyspark.ml.clustering.LDA`. That estimator samples each
step's documents with replacement and runs inference one document at a time, which is slow for
millions of short documents. Here each step is a full pass, each task batches documents of similar
length, and Spark aggregates the sufficient statistics per theme and feature. The driver holds only
the fixed-size model.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col
from pyspark.sql.types import ArrayType, StructField, StructType

from starsift.sources.schemas import DOUBLE

# The learning rate at step `n` is `(n + LEARNING_OFFSET) ** -LEARNING_DECAY`.
LEARNING_OFFSET, LEARNING_DECAY = 0.01, 0.51

# A document has converged once the mean absolute change in its theme weights is at most this.
TOLERANCE = 1e-3

# float32 is precise enough for that tolerance when a document's values sum to at most this.
_LIGHT_MASS = 500

# Approximate size in bytes of each chunk of documents that a task processes.
_CHUNK_BYTES = 8 << 20

_VECTOR_COLUMNS = ["indices", "values"]


class ThemeModel(NamedTuple):
    """The theme-by-feature weight matrix (`amounts`) and the document-theme Dirichlet `prior`."""

    amounts: np.ndarray
    prior: np.ndarray


def fit_themes(
    documents: DataFrame, features: int, themes: int, steps: int, seed: int
) -> ThemeModel:
    """Fit the model to sparse vectors given as `indices` and `values`. Each step is a full pass."""
    weights = _init_theme_weights(documents.sparkSession, features, themes, seed)
    model = ThemeModel(weights, np.full(themes, 1 / themes))
    for step in range(1, steps + 1):
        model = _update_model(model, documents, step)
    return model


def infer_themes(documents: DataFrame, model: ThemeModel) -> DataFrame:
    """Replace each document's vector with its theme `mixture` (all zeros for a zero vector)."""
    word_weights = _expected_word_weights(model)
    prior = model.prior
    passthrough_schema = documents.drop(*_VECTOR_COLUMNS).schema

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            mixture, _, _ = _infer(chunk, word_weights, prior)
            offsets = np.arange(0, mixture.size + 1, len(mixture))
            mixture_array = pa.ListArray.from_arrays(offsets, mixture.T.ravel())
            yield from chunk.select(passthrough_schema.names).append_column(
                "mixture", mixture_array
            ).to_batches()

    output_schema = StructType(
        [*passthrough_schema, StructField("mixture", ArrayType(DOUBLE))]
    )
    return documents.mapInArrow(infer_partition, output_schema)


def _init_theme_weights(
    spark: SparkSession, num_features: int, num_themes: int, seed: int
) -> np.ndarray:
    """Use Spark LDA's random initialization so the same seed gives similar themes in both."""
    zeros = array_to_vector(array_repeat(col("id").cast(DOUBLE), num_features))
    empty_document = spark.range(1, numPartitions=1).select(zeros.alias("features"))
    return (
        LDA(k=num_themes, maxIter=0, seed=seed)
        .fit(empty_document)
        .topicsMatrix()
        .toArray()
        .T
    )


def _update_model(model: ThemeModel, documents: DataFrame, step: int) -> ThemeModel:
    """Return the updated model after one pass over the documents."""
    word_weights, prior, num_themes = (
        _expected_word_weights(model),
        model.prior,
        len(model.prior),
    )
    num_stats = model.amounts.size + num_themes + 1

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_stats)
        for chunk in _iter_chunks(batches):
            mixture, expected_counts, log_mixture_sums = _infer(
                chunk, word_weights, prior
            )
            sums += np.concatenate(
                [expected_counts.ravel(), log_mixture_sums, [mixture.any(axis=0).sum()]]
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "amount": sums[sums != 0]})

    partition_stats = documents.select(*_VECTOR_COLUMNS).mapInArrow(
        compute_partition_stats, "cell long, amount double"
    )
    totals = (
        partition_stats.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    sums = np.bincount(
        totals["cell"].to_numpy(), totals["amount"].to_numpy(), num_stats
    )
    expected_counts, log_mixture_sums, (num_docs,) = np.split(
        sums, [model.amounts.size, -1]
    )
    if not num_docs:
        return model
    expected_counts, learning_rate = (
        expected_counts.reshape(num_themes, -1),
        (step + LEARNING_OFFSET) ** -LEARNING_DECAY,
    )
    if step == 1:
        # Equalize the still-random theme sizes so an initially larger theme can't absorb the rest.
        theme_sizes = expected_counts.sum(axis=1, keepdims=True)
        expected_counts = expected_counts / theme_sizes * theme_sizes.mean()
    weights = (1 - learning_rate) * model.amounts + learning_rate * (
        expected_counts + 1 / num_themes
    )
    prior = model.prior + learning_rate * _newton_step(
        model.prior, log_mixture_sums / num_docs
    )
    return ThemeModel(weights, prior if (prior > 0).all() else model.prior)


def _newton_step(prior: np.ndarray, mean_log_mixture: np.ndarray) -> np.ndarray:
    """Return the Newton update for the Dirichlet prior, given the mean log mixture."""
    gradient = mean_log_mixture - _digamma(prior) + _digamma(prior.sum())
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    return (gradient - correction) / curvature


def _expected_word_weights(model: ThemeModel) -> np.ndarray:
    return np.exp(
        _digamma(model.amounts) - _digamma(model.amounts.sum(axis=1, keepdims=True))
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _infer(
    chunk: pa.Table, word_weights: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return mixtures (one column per document), expected counts and summed log mixtures."""
    list_arrays = [chunk[name].combine_chunks() for name in _VECTOR_COLUMNS]
    all_indices, all_values = (array.flatten().to_numpy() for array in list_arrays)
    lengths = list_arrays[0].value_lengths().to_numpy()
    offsets = lengths.cumsum() - lengths
    doc_totals = np.bincount(
        np.arange(len(lengths)).repeat(lengths), all_values, len(lengths)
    )
    length_buckets = np.where(doc_totals > 0, np.frexp(lengths | 3)[1], 0)
    mixture = np.zeros((len(prior), len(lengths)))
    expected_counts = np.zeros(word_weights.shape)
    log_mixture_sums = np.zeros(len(prior))
    for bucket in np.unique(length_buckets[length_buckets > 0]):
        rows = np.flatnonzero(length_buckets == bucket)
        # Pad shorter documents with zero-weight words.
        positions = np.arange(lengths[rows].max())[:, None]
        entries = offsets[rows] + np.minimum(positions, lengths[rows] - 1)
        indices, values = all_indices[entries], all_values[entries] * (
            positions < lengths[rows]
        )
        doc_word_weights = word_weights.take(indices, axis=1)
        dtype = np.float32 if doc_totals[rows].max() <= _LIGHT_MASS else np.float64
        gamma = _fit_document_mixtures(
            *[
                array.astype(dtype, copy=False)
                for array in (doc_word_weights, values, prior[:, None])
            ]
        )
        theme_factors, word_factors = _responsibility_factors(
            gamma, doc_word_weights, values
        )
        for theme, theme_counts in enumerate(expected_counts):
            contributions = (
                doc_word_weights[theme] * word_factors * theme_factors[theme]
            )
            theme_counts += np.bincount(
                indices.ravel(), contributions.ravel(), len(theme_counts)
            )
        mixture[:, rows] = gamma / gamma.sum(axis=0)
        log_mixture_sums += (_digamma(gamma) - _digamma(gamma.sum(axis=0))).sum(axis=1)
    return mixture, expected_counts, log_mixture_sums


def _fit_document_mixtures(
    doc_word_weights: np.ndarray, values: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit the variational gamma (theme, document) from word weights (theme, word, document)."""
    final_gamma = np.ones((len(prior), values.shape[1]))
    gamma, rows = final_gamma.astype(values.dtype), np.arange(values.shape[1])
    is_active = np.ones(len(rows), bool)
    while len(rows):
        theme_factors, word_factors = _responsibility_factors(
            gamma, doc_word_weights, values
        )
        previous_gamma, gamma = gamma, prior + theme_factors * np.einsum(
            "twd,wd->td", doc_word_weights, word_factors
        )
        exceeds_tolerance = abs(gamma - previous_gamma).sum(axis=0) > TOLERANCE * len(
            prior
        )
        (converged,) = (is_active & ~exceeds_tolerance).nonzero()
        if not len(converged):
            continue
        final_gamma[:, rows[converged]], is_active[converged] = (
            gamma[:, converged],
            False,
        )
        # Dropping converged documents copies the rest, so wait until enough have converged.
        if np.count_nonzero(is_active) < 0.7 * len(rows):
            rows, gamma, doc_word_weights, values, is_active = [
                array.compress(is_active, axis=-1)
                for array in (rows, gamma, doc_word_weights, values, is_active)
            ]
    return final_gamma


def _responsibility_factors(
    gamma: np.ndarray, doc_word_weights: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each document's theme factors and each word's value divided by its normalizer."""
    theme_factors = np.exp(_digamma(gamma))
    return theme_factors, values / (
        np.einsum("twd,td->wd", doc_word_weights, theme_factors) + 1e-30
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    # Apply four recurrence steps, combined into one fraction, then the asymptotic series.
    product, shifted = x * (x + 3), x + 3.5
    recurrence_sum = (4 * x + 6) * (product + 1) / (product * (product + 2))
    inv_square = 1 / (shifted * shifted)
    return (
        np.log(shifted)
        + inv_square * (1 / 24 - inv_square * (7 / 960 - inv_square * (31 / 8064)))
        - recurrence_sum
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    return (_digamma(x * 1.0001) - _digamma(x * 0.9999)) / (x * 0.0002)
