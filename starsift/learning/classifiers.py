"""Topic and sentiment classifiers, trained on older reviews and evaluated on newer ones.

Each job writes its `model`, `predictions` and `evaluation` to a new directory.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    isnotnull,
    lit,
    when,
)

from starsift.functions.dates import start_of_day
from starsift.functions.labels import (
    is_low_score,
    is_valid_score,
    known_topic,
    topic_order,
)
from starsift.functions.numbers import percent
from starsift.learning.text_model import apply_text_model, train_text_model
from starsift.operators.lineage import save_table
from starsift.vocabulary import ALL, TOPICS

# Flag a mismatch when the sentiment implied by the rating has a predicted probability below this.
MISMATCH_PROBABILITY = 0.2


class Predictions(NamedTuple):
    """A classifier's predictions on held-out reviews, with its evaluation metrics."""

    rows: DataFrame
    evaluation: DataFrame


def predict_topics(reviews: DataFrame, train_before: date, path: str) -> Predictions:
    """Train on the language model's earlier labels and predict topics for all other complaints.

    The evaluation reports agreement with the later labels, per topic and overall (under `*`).
    """
    complaints = reviews.filter(
        is_low_score(col("score")) & isnotnull("content_original")
    )
    complaints = complaints.withColumn("stored_topic", known_topic(col("topic")))
    stored_topic = col("stored_topic")
    probabilities = col("probabilities")
    is_training = (stored_topic.isNotNull() & _is_before(train_before)).eqNullSafe(True)
    examples = complaints.filter(is_training).withColumn(
        "label", topic_order(stored_topic) - 1
    )
    train_text_model(examples, len(TOPICS), f"{path}/model")

    top_position = array_position(probabilities, array_max(probabilities)).cast("int")
    scored = apply_text_model(complaints.filter(~is_training), f"{path}/model").select(
        "storage_id",
        "app_id",
        "stored_topic",
        element_at(lit(list(TOPICS)), top_position).alias("predicted_topic"),
        array_max(probabilities).alias("confidence"),
    )
    predictions = save_table(scored, f"{path}/predictions")
    per_topic = predictions.filter(stored_topic.isNotNull()).rollup("stored_topic")
    agreement = per_topic.agg(
        *_agreement_metrics(stored_topic == col("predicted_topic"))
    ).fillna(ALL)
    return Predictions(predictions, save_table(agreement, f"{path}/evaluation"))


def predict_sentiment(reviews: DataFrame, train_before: date, path: str) -> Predictions:
    """Train on earlier star ratings and flag later reviews whose text contradicts their rating."""
    is_positive = col("is_positive")
    probability = col("positive_probability")
    rated = reviews.filter(is_valid_score(col("score")) & isnotnull("content_original"))
    rated = rated.withColumn("is_positive", ~is_low_score(col("score")))
    examples = rated.filter(_is_before(train_before)).withColumn(
        "label", is_positive.cast("int")
    )
    train_text_model(examples, 2, f"{path}/model")

    is_mismatch = when(is_positive, probability < MISMATCH_PROBABILITY).otherwise(
        probability > 1 - MISMATCH_PROBABILITY
    )
    scored = (
        apply_text_model(rated.filter(~_is_before(train_before)), f"{path}/model")
        .withColumn("positive_probability", col("probabilities")[1])
        .select(
            "storage_id",
            "app_id",
            "score",
            is_positive,
            probability,
            is_mismatch.alias("is_mismatch"),
        )
    )
    predictions = save_table(scored, f"{path}/predictions")
    accuracy = predictions.agg(*_agreement_metrics((probability > 0.5) == is_positive))
    return Predictions(predictions, save_table(accuracy, f"{path}/evaluation"))


def _is_before(cutoff: date) -> Column:
    return col("reviewed_at") < start_of_day(lit(cutoff))


def _agreement_metrics(is_match: Column) -> list[Column]:
    return [
        count("*").alias("review_count"),
        percent(count_if(is_match), count("*")).alias("agreement_pct"),
    ]
