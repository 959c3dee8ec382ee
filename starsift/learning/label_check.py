"""Detect mislabelled topics by scoring each review's words against all other reviews' labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    exp,
    isnotnull,
    lit,
    log,
    posexplode,
    when,
    zeroifnull,
)

from starsift.functions.labels import topic_order
from starsift.functions.text import distinct_words
from starsift.operators.joins import Lookup
from starsift.operators.lineage import materialize, save_with_metrics, save_table
from starsift.operators.ranking import last_per_key
from starsift.reports.lists import labelled
from starsift.vocabulary import REVIEW_KEY, TOPICS

# Total pseudo-count for smoothing a word's label counts, distributed by the topic priors.
PRIOR_LABELS = 3.0

# Word position at which the weight halves. Reviewers tend to name their main subject first.
HALF_WEIGHT_POSITION = 2


def check_labels(reviews: DataFrame, path: str) -> DataFrame:
    """Return a `suggested_topic` and `suspect` flag for each review's latest labelled record.

    Uses leave-one-out naive Bayes: the review's own label is subtracted from every count, which is
    exact and needs no folds. `label_support` is the probability of the stored topic. The results,
    and the suspect reviews with their texts, are written under `path`; the store is not modified.
    """
    output_columns = [*reversed(REVIEW_KEY), "storage_id", "topic", "content_original"]
    labelled_reviews = (
        labelled(reviews).filter(isnotnull("content_original")).select(*output_columns)
    )
    one_hot = [(col("topic") == topic).cast("int") for topic in TOPICS]
    label_counts = array(*[zeroifnull(F.sum(indicator)) for indicator in one_hot])
    latest, metrics = save_with_metrics(
        materialize,
        last_per_key(labelled_reviews, REVIEW_KEY, ["storage_id"]),
        sizes=label_counts,
    )
    num_other_reviews = sum(metrics["sizes"]) - 1
    priors = [
        (count - indicator + 1) / (num_other_reviews + len(TOPICS))
        for count, indicator in zip(metrics["sizes"], one_hot)
    ]

    exploded_words = posexplode(distinct_words(col("content_original"))).alias(
        "place", "word"
    )
    review_words = latest.select("storage_id", "topic", exploded_words)
    weight = HALF_WEIGHT_POSITION / (HALF_WEIGHT_POSITION + col("place"))
    lifts = [
        F.sum(weight * log((col("labels")[index] - indicator) / prior + PRIOR_LABELS))
        for index, (indicator, prior) in enumerate(zip(one_hot, priors))
    ]
    review_lifts = (
        Lookup(review_words.groupBy("word").agg(label_counts.alias("labels")))
        .join(review_words, ["word"])
        .groupBy("storage_id")
        .agg(array(*lifts).alias("lifts"))
    )

    logits = col("fits")
    max_logit = array_max("fits")
    logit_exprs = [
        log(prior) + zeroifnull(col("lifts")[i]) for i, prior in enumerate(priors)
    ]
    suggested = element_at(
        lit(list(TOPICS)), array_position(logits, max_logit).cast("int")
    )
    stored_logit = element_at(logits, topic_order(col("topic")).cast("int"))
    support = exp(stored_logit - max_logit) / sum(
        exp(logits[i] - max_logit) for i in range(len(TOPICS))
    )
    scored = (
        latest.join(review_lifts, "storage_id", "left")
        .withColumn("fits", array(*logit_exprs))
        .select(
            *output_columns,
            suggested.alias("suggested_topic"),
            support.alias("label_support"),
            (suggested != col("topic")).alias("suspect"),
        )
        .withColumn("content_original", when(col("suspect"), col("content_original")))
        .withColumnRenamed("topic", "stored_topic")
    )
    results = save_table(scored, f"{path}/verdicts")
    results.filter("suspect").drop("suspect").write.parquet(f"{path}/suspects")
    return results.drop("content_original")
