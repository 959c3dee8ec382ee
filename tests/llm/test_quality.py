"""Tests for the ordinal quality model's gradients, features and predictions on unseen documents."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.quality import (
    HASH_BITS,
    fit_quality_model,
    grade_documents,
    filter_by_quality,
    loss_gradients,
    text_features,
)
from starsift.llm.queries import GOOD, corpus_quality_model, read_table
from starsift.llm.texts import Words, make_translation_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows

RATING_SCHEMA = "doc_id long, grade long"


def generate_graded_text(rng, grade):
    """Generate synthetic text: junk (grade 0), prose with a fake insult (1) or clean prose (2)."""
    words = generate_text(rng, rng.randint(40, 120)).split()
    if grade == 1:
        words[::25] = ["grumblewort"] * len(words[::25])
    return rng.choice(["### ", "!! "]).join(words) if grade == 0 else " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        [(n, generate_graded_text(rng, n % 3)) for n in range(300)] + EDGE_CASE_ROWS,
    )
    ratings = [(n, n % 3) for n in range(300)]
    ratings += [(None, 1), (1, None), (2, 7), (3, 0), (-3, 2), (-2, 0), (777, 2)]
    return fit_quality_model(
        with_conflicting_columns(docs, "grade"), table(spark, RATING_SCHEMA, ratings), 3
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    grades = np.arange(12) % 4
    params = np.append(rng.normal(size=12), [-1, 0.2, 2])

    def loss(params):
        thresholds = np.array([-np.inf, *params[12:], np.inf])
        cdf = 1 / (1 + np.exp(params[:12, None] - thresholds))
        return -np.log(np.diff(cdf)[np.arange(12), grades]).sum()

    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(15)
    ]
    assert np.allclose(
        np.concatenate(loss_gradients(params[:12], grades, params[12:])), expected
    )


def compute_expected_features(text):
    """Return reference feature values and a has-words flag, reusing only the library's word hash."""
    words = re.findall(rb"[0-9a-z\x80-\xff]+", ascii_lower(text))
    shapes = (text or "").encode()
    for pattern, replacement in [
        (rb"[a-z\x80-\xff]", b"a"),
        (b"[A-Z]", b"A"),
        (b"[0-9]", b"0"),
    ]:
        shapes = re.sub(pattern, replacement, shapes)
    token_groups = (
        words,
        [word[:4] for word in words],
        re.sub(rb"(.)\1+", rb"\1", shapes).split(),
    )
    values = {}
    for group_index, tokens in enumerate(token_groups):
        hashes = Words.of(
            pa.array(tokens, pa.binary()), make_translation_table(b"", lower_case=False)
        ).hashes()
        for bucket, count in Counter(
            value >> (64 - HASH_BITS) for value in hashes.tolist()
        ).items():
            values[(group_index << HASH_BITS) + bucket] = 16 * math.sqrt(
                count / len(tokens)
            )
    bigrams = list(pairwise(words))
    repetitions = len(bigrams) - len(set(bigrams)), sum(
        left == right for left, right in bigrams
    )
    for feature, repeat_count in enumerate(repetitions, 3 << HASH_BITS):
        values[feature] = 16 * repeat_count / max(len(words), 1)
    return values, bool(words)


def test_features_grades_and_tail_probabilities_match_reference(spark, model):
    rng, expected = random.Random(3), []
    rows = [
        (n, generate_graded_text(rng, n % 3)[: 20 * n]) for n in range(30)
    ] + EDGE_CASE_ROWS
    doc_indices, features, values = text_features(pa.array([text for _, text in rows]))
    for i, (doc_id, text) in enumerate(rows):
        reference, has_words = compute_expected_features(text)
        assert dict(
            zip(features[doc_indices == i], values[doc_indices == i])
        ) == pytest.approx(reference)
        score = sum(
            float(model.weights[feature]) * value
            for feature, value in reference.items()
        )
        cdf = [1 / (1 + math.exp(score - threshold)) for threshold in model.thresholds]
        probs = np.diff([0, *cdf, 1]).tolist() if has_words else [1.0, 0.0, 0.0]
        expected.append((doc_id, probs[1] + 2 * probs[2], probs[2], probs[2] >= 0.5))
    assert_same_rows(
        grade_documents(documents(spark, rows), model, 2).collect(), expected
    )


def test_predicts_correct_grades_for_unseen_texts(spark, model):
    rng = random.Random(2)
    docs = documents(spark, [(n, generate_graded_text(rng, n % 3)) for n in range(90)])
    assert model.thresholds[0] < model.thresholds[1]
    for row in grade_documents(docs, model, min_grade=2).collect():
        assert round(row.expected_grade) == row.doc_id % 3 and row.keep == (
            row.doc_id % 3 == 2
        )


def test_edge_case_rows_are_graded_and_filtered_consistently(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "keep", "grades")
    graded = collect_sorted_rows(grade_documents(docs, model, min_grade=1))
    assert [row[:1] for row in graded] == collect_sorted_rows(docs, "doc_id")
    assert all(
        0 <= tail_prob <= min(1, grade) <= 2 for _, grade, tail_prob, _ in graded
    )
    assert [row[1:] for row in graded if (row[0] or 0) < 0] == [(0, 0, False)] * 3
    filtered_df = filter_by_quality(docs, model, min_grade=1)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == sort_rows(
        row[:1] for row in graded if row[3]
    )


def test_without_ratings_all_grades_are_equally_likely(spark):
    docs = documents(spark, [(1, "some words")])
    model = fit_quality_model(docs, table(spark, RATING_SCHEMA, []), n_grades=4)
    (row,) = grade_documents(docs, model, min_grade=3).collect()
    assert row[1:3] == pytest.approx((1.5, 0.25))
    assert grade_documents(docs.limit(0), model, min_grade=3).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = corpus_quality_model(docs, labels.filter("doc_id % 4 > 0"))
    held_out = labels.filter("doc_id % 4 = 0")
    rows = grade_documents(docs, model, GOOD).join(held_out, "doc_id").collect()
    assert mean((row.expected_grade > 0.5) == row.quality for row in rows) >= 0.95
    assert mean(row.keep == (row.quality and not row.toxic) for row in rows) >= 0.9
    assert mean(row.keep for row in rows if row.quality and not row.toxic) >= 0.95
