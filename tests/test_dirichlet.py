"""Tests comparing the theme model with Spark ML's LDA on synthetic documents."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from starsift.learning import dirichlet
from starsift.learning.themes import discover_themes
from tests.builders import review, make_reviews_df


def test_themes_and_mixtures_match_spark_lda(spark):
    rng, rows = random.Random(1), []
    for doc_id, num_terms in enumerate([0, 3, 5, 9, 20] * 60):
        indices = sorted(rng.sample(range(doc_id % 3, 60, 3), num_terms))
        values = [rng.uniform(2, 4 * num_terms) for _ in indices]
        rows.append((doc_id, indices, values, Vectors.sparse(60, indices, values)))
    documents_df = spark.createDataFrame(
        rows[::-1], ["id", "indices", "values", "features"]
    )
    documents_df = documents_df.coalesce(2)
    spark_model = LDA(
        k=3, maxIter=12, subsamplingRate=1.0, learningOffset=0.01, seed=1
    ).fit(documents_df)
    model = dirichlet.fit_themes(documents_df, features=60, themes=3, steps=12, seed=1)

    # Spark samples documents randomly, so the raw topic-term weights aren't comparable.
    actual_themes = model.amounts.argmax(axis=0)
    expected_themes = spark_model.topicsMatrix().toArray().argmax(axis=1)
    assert (
        sorted(actual_themes[:3]) == [0, 1, 2]
        and list(actual_themes) == list(actual_themes[:3]) * 20
    )
    assert model.amounts.sum() == pytest.approx(
        sum(sum(row[2]) for row in rows) + 60, rel=1e-3
    )
    inferred_rows = (
        dirichlet.infer_themes(documents_df.drop("features"), model)
        .orderBy("id")
        .collect()
    )
    expected_mixtures = [
        row.topicDistribution
        for row in spark_model.transform(documents_df).orderBy("id").collect()
    ]
    mixtures = np.array([row.mixture for row in inferred_rows])
    assert np.allclose(
        mixtures[:, actual_themes[:3]],
        np.array(expected_mixtures)[:, expected_themes[:3]],
        atol=0.01,
    )


def test_discover_themes_avoids_spark_lda_per_document_inference(
    spark, tmp_path, monkeypatch
):
    original_fit, max_iters = LDA.fit, []
    monkeypatch.setattr(
        LDA,
        "fit",
        lambda lda, df: max_iters.append(lda.getMaxIter()) or original_fit(lda, df),
    )
    rows = [
        review(score=1, content_original=text)
        for text in ("ya", "ya iklan", "ya sinyal")
    ]
    themes = discover_themes(
        make_reviews_df(spark, *rows), str(tmp_path), theme_count=2
    )
    assert not any(max_iters)
    assert [sum(row.theme_weights) for row in themes.rows.collect()] == pytest.approx(
        [1] * 3
    )
