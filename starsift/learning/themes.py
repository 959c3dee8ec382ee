"""Unsupervised discovery of complaint themes using latent Dirichlet allocation."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    unwrap_udt,
    when,
)

from starsift.functions.labels import is_low_score, known_topic
from starsift.functions.numbers import percent
from starsift.functions.text import has_word, words
from starsift.learning.dirichlet import ThemeModel, fit_themes, infer_themes
from starsift.operators.lineage import materialize, save_table
from starsift.vocabulary import TOPICS

# All words are kept, hashed into this many features and weighted by IDF.
FEATURES = 2**15

# Each training step is a full pass over the complaints.
STEPS = 12

TOP_WORDS = 10


class Themes(NamedTuple):
    """Theme weights per complaint, top words per theme, and a comparison with the stored topics."""

    rows: DataFrame
    leading_words: DataFrame
    against_topics: DataFrame


def discover_themes(
    reviews: DataFrame, path: str, theme_count: int = len(TOPICS), seed: int = 1
) -> Themes:
    """Learn themes from the original complaint texts and write the three tables under `path`."""
    complaints = _tokenize_complaints(reviews)
    hashing_tf = HashingTF(
        numFeatures=FEATURES, binary=True, inputCol="words", outputCol="hashed"
    )
    # An empty document adds no terms, but lets the model fit when there are no complaints.
    empty_document = reviews.sparkSession.range(1, numPartitions=1).select(
        words(lit("")).alias("words")
    )
    documents = hashing_tf.transform(complaints.select("words").union(empty_document))
    idf_model = IDF(inputCol="hashed", outputCol="features").fit(documents)
    vector_columns = [
        unwrap_udt("features")[field].alias(field) for field in ("indices", "values")
    ]
    tfidf = idf_model.transform(hashing_tf.transform(complaints))
    tfidf = materialize(tfidf.select("storage_id", "stored_topic", *vector_columns))
    model = fit_themes(tfidf, FEATURES, theme_count, STEPS, seed)

    assignments = save_table(
        _theme_weights(infer_themes(tfidf, model), theme_count), f"{path}/rows"
    )
    top_words = _top_words(model, _feature_names(complaints, hashing_tf))
    return Themes(
        assignments,
        save_table(top_words, f"{path}/leading_words"),
        save_table(_compare_with_topics(assignments), f"{path}/against_topics"),
    )


def _tokenize_complaints(reviews: DataFrame) -> DataFrame:
    text = col("content_original")
    return materialize(
        reviews.filter(is_low_score(col("score")) & has_word(text)).select(
            "storage_id",
            known_topic(col("topic")).alias("stored_topic"),
            words(text).alias("words"),
        )
    )


def _theme_weights(inferred: DataFrame, theme_count: int) -> DataFrame:
    weights = col("theme_weights")
    mixture = col("mixture")
    # Use uniform weights when all of a complaint's words occur in every complaint (zero IDF).
    uniform = array_repeat(lit(1 / theme_count), theme_count)
    return (
        inferred.withColumn("theme_weights", mixture)
        .withColumn(
            "theme_weights", when(array_max(weights) > 0, weights).otherwise(uniform)
        )
        .withColumn("theme_no", array_position(weights, array_max(weights)).cast("int"))
        .select("storage_id", "stored_topic", "theme_no", weights)
    )


def _feature_names(complaints: DataFrame, hashing_tf: HashingTF) -> DataFrame:
    """Return the most frequent `word` for each hashed `feature`."""
    word_counts = (
        complaints.select(explode("words").alias("word")).groupBy("word").count()
    )
    return (
        hashing_tf.transform(word_counts.withColumn("words", array("word")))
        .groupBy(unwrap_udt("hashed")["indices"][0].alias("feature"))
        .agg(F.max(struct("count", "word"))["word"].alias("word"))
    )


def _top_words(model: ThemeModel, feature_names: DataFrame) -> DataFrame:
    probabilities = model.amounts / model.amounts.sum(axis=1, keepdims=True)
    rows = [
        (theme_no, rank, int(feature), float(weights[feature]))
        for theme_no, weights in enumerate(probabilities, 1)
        for rank, feature in enumerate(
            np.argsort(-weights, kind="stable")[:TOP_WORDS], 1
        )
    ]
    schema = "theme_no int, row_no int, feature int, weight double"
    top_features = feature_names.sparkSession.createDataFrame(rows, schema)
    return top_features.join(feature_names, "feature").select(
        "theme_no", "row_no", "word", "weight"
    )


def _compare_with_topics(assignments: DataFrame) -> DataFrame:
    count = col("review_count")
    return (
        assignments.filter(isnotnull("stored_topic"))
        .groupBy("theme_no", "stored_topic")
        .agg(F.count("*").alias("review_count"))
        .withColumn(
            "theme_pct",
            percent(count, F.sum(count).over(Window.partitionBy("theme_no"))),
        )
    )
