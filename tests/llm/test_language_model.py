"""Tests for the GRU against a NumPy reference, and for document scores against reference SQL."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from starsift.llm.gru import END_TOKEN, Network
from starsift.llm.language_model import model_corpus, score_documents
from starsift.llm.queries import document_likelihoods, read_sql, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    run_duckdb_query,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows


@pytest.fixture
def network():
    untrained = Network.untrained(np.ones(9), np.array([0, 3, 8, 9]), hidden=4)
    return untrained.with_weights(
        np.random.default_rng(1).normal(0, 0.7, len(untrained.weights))
    )


def compute_expected_scores(network, stream):
    layers = network.layers(network.weights)
    previous = END_TOKEN

    def softmax(weights, state):
        exp_logits = np.exp(weights @ np.append(state, 1))
        return exp_logits / exp_logits.sum()

    for symbol in stream:
        if previous == END_TOKEN:
            state = np.zeros(network.hidden)
        input_proj = layers.inputs[:, previous]
        hidden_proj = state @ layers.recurrent
        reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = network.class_of[symbol]
        previous = symbol
        start, end = network.class_bounds[class_id : class_id + 2]
        within_class_prob = softmax(layers.members[start:end], state)[symbol - start]
        yield math.log(softmax(layers.classes, state)[class_id] * within_class_prob)


def test_hidden_state_persists_across_windows_and_resets_between_documents(network):
    rng = np.random.default_rng(2)
    lengths = [0, 0, 1, 9000, *rng.integers(0, 40, 300)]
    stream = np.concatenate(
        [[*rng.integers(1, 9, n), END_TOKEN] for n in lengths]
    ).astype(np.uint16)
    expected = list(compute_expected_scores(network, stream))
    assert np.allclose(network.log_probabilities(stream), expected, rtol=1e-9)


def test_next_symbol_probabilities_sum_to_one(network):
    streams = [np.array([5, 8, symbol, END_TOKEN], np.uint16) for symbol in range(9)]
    assert sum(
        np.exp(network.log_probabilities(s)[2]) for s in streams
    ) == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    inputs, targets = rng.integers(0, 9, (2, 6, 3)).astype(np.uint16)
    window = inputs, targets, rng.random((6, 3)) < 0.8, rng.uniform(-1, 1, (3, 4))

    def loss(delta):
        return network.with_weights(network.weights + delta).window_gradient(*window)[0]

    expected = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert np.allclose(network.window_gradient(*window)[1], expected, atol=1e-6)


@pytest.mark.parametrize(
    "training, most",
    [("doc_id % 3 > 0", 1 << 22), ("doc_id % 3 > 0", 500), ("false", 9)],
)
def test_edge_case_counts_match_sql_for_any_shared_word_limit(spark, training, most):
    rng = random.Random(4)
    docs = documents(
        spark, [(n, generate_text(rng, 80)) for n in range(60)] + EDGE_CASE_ROWS
    )
    conflicting_docs = with_conflicting_columns(
        docs, "training", "row", "count", "score"
    )
    scores = score_documents(
        conflicting_docs, expr(training), max_shared_words=most
    ).collect()

    folds = docs.withColumn("held_out", ~expr(training))
    expected = run_duckdb_query(read_sql("unigram_scores"), documents_in_folds=folds)
    assert_same_rows(
        [row[:-1] for row in scores], [row[:1] + row[2:] for row in expected]
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_scores_match_per_token_reference_regardless_of_partitioning(spark):
    rng = random.Random(5)
    rows = [
        (n, generate_text(rng, 200) + " " + "y" * (30 + n % 6)) for n in range(90)
    ] + EDGE_CASE_ROWS[:-2]
    docs = documents(spark, rows)
    training = expr("doc_id % 3 > 0")
    model_params = {"own_symbols": 40, "hashed_symbols": 50, "shard_tokens": 1000}
    model = model_corpus(docs, training, **model_params)
    training_texts = [
        text for doc_id, text in rows if doc_id and doc_id > 0 and doc_id % 3
    ]
    counts = Counter(
        word for text in training_texts for word in ascii_lower(text).split()
    )

    def encode_word(word):
        encoded = model.vocabulary.encode(pa.array([word])).field("symbols")[0].as_py()
        return int.from_bytes(encoded[:2], "little")

    symbols = {word: None for _, text in rows for word in ascii_lower(text).split()}
    symbols = {word: encode_word(word) for word in symbols}
    symbol_totals = Counter(model.vocabulary.hashed_symbols.tolist())
    for word, count in counts.items():
        symbol_totals[symbols[word]] += count + 1

    def log10_probability(text):
        words = ascii_lower(text).split()
        symbol_log_probs = compute_expected_scores(
            model.network, [*map(symbols.get, words), END_TOKEN]
        )
        word_log_probs = (
            math.log((counts[word] + 1) / symbol_totals[symbols[word]])
            for word in words
        )
        return (sum(symbol_log_probs) + sum(word_log_probs)) / math.log(10)

    expected = sort_rows((doc_id, log10_probability(text)) for doc_id, text in rows)
    repartitioned_model = model_corpus(
        docs.repartition(7), training, max_shared_words=20, **model_params
    )
    assert np.array_equal(repartitioned_model.network.weights, model.network.weights)
    for scores in (model.scores, repartitioned_model.scores):
        actual = [score for _, score in collect_sorted_rows(scores, "doc_id", "score")]
        assert actual == pytest.approx([score for _, score in expected], rel=1e-5)


@pytest.mark.parametrize("length, own_symbols", [(3, 1023), (33, 1023), (3, 0)])
def test_word_order_is_learned(spark, length, own_symbols):
    words = [str(number).ljust(length, "w") for number in range(12)]
    rows = [(n, " ".join(words * 10)) for n in range(1500)]
    rows += [(-1, " ".join(words * 10)), (-2, " ".join(words[::-1] * 10))]
    scores = score_documents(
        documents(spark, rows), col("doc_id") >= 0, own_symbols=own_symbols
    )
    backward, forward = scores.filter("doc_id < 0").orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < forward.base_score < 2 * forward.score


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), lit(True)).isEmpty()


def test_network_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = spark.createDataFrame(document_likelihoods(spark, sample_dir).toArrow())
    folds = read_table(spark, sample_dir, "documents").join(scores, "doc_id")
    expected = run_duckdb_query(read_sql("unigram_scores"), documents_in_folds=folds)
    assert_same_rows(scores.drop("score").collect(), expected)
    held_out = scores.filter("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out) > 0.95 * len(held_out)
