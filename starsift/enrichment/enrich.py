"""Enrich reviews with translations and topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from starsift.enrichment.dialogues import (
    LABELLING,
    TRANSLATION,
    TRANSLATION_REPAIR,
    Dialogue,
)
from starsift.enrichment.model import Model, ask_model
from starsift.functions.labels import is_low_score, normalize_topic
from starsift.functions.text import is_valid_translation


def enrich(reviews: DataFrame, model: Model, skip: Column | None = None) -> DataFrame:
    """Set `content_english` and `topic` on low-score reviews, except those matching `skip`.

    `cut_short` flags reviews that reached the model's call limit. Rows not selected for enrichment
    are never sent to the model and get nulls in these columns.
    """
    is_complaint = is_low_score(col("score"))
    should_enrich = is_complaint if skip is None else is_complaint & ~skip
    return (
        ask_model(reviews, model, [TRANSLATION, LABELLING], only=should_enrich)
        .withColumn("content_english", _get_outcome(TRANSLATION)["reply"])
        .withColumn("topic", normalize_topic(_get_outcome(LABELLING)["reply"]))
        .withColumn("cut_short", _any_cut_short(TRANSLATION, LABELLING))
        .drop("outcomes")
    )


def translate(reviews: DataFrame, model: Model) -> DataFrame:
    """Set `content_english` and status columns `calls`, `repaired`, `cut_short` and `is_valid`."""
    return _add_translations(reviews, model, TRANSLATION)


def repair_translations(reviews: DataFrame, model: Model) -> DataFrame:
    """Retranslate and return only the reviews with malformed translations.

    The previous translation is kept in `old_english`.
    """
    translation = col("content_english")
    malformed_df = reviews.filter(~is_valid_translation(translation)).withColumn(
        "old_english", translation
    )
    return _add_translations(malformed_df, model, TRANSLATION_REPAIR).drop("repaired")


def classify(reviews: DataFrame, model: Model) -> DataFrame:
    """Set `topic`, along with the model's `raw_reply` and the number of `calls` made."""
    return (
        ask_model(reviews, model, [LABELLING])
        .withColumn("raw_reply", _get_outcome(LABELLING)["reply"])
        .withColumn("topic", normalize_topic(col("raw_reply")))
        .withColumn("calls", _get_outcome(LABELLING)["calls"])
        .drop("outcomes")
    )


def _add_translations(
    reviews: DataFrame, model: Model, dialogue: Dialogue
) -> DataFrame:
    return (
        ask_model(reviews, model, [dialogue])
        .withColumn("content_english", _get_outcome(dialogue)["reply"])
        .withColumns(
            {name: _get_outcome(dialogue)[name] for name in ("calls", "repaired")}
        )
        .withColumn("cut_short", _any_cut_short(dialogue))
        .withColumn("is_valid", is_valid_translation(col("content_english")))
        .drop("outcomes")
    )


def _get_outcome(dialogue: Dialogue) -> Column:
    return col("outcomes")[dialogue.task]


def _any_cut_short(*dialogues: Dialogue) -> Column:
    """Return true if any dialogue ran out of attempts, and null otherwise."""
    return coalesce(
        *[when(_get_outcome(dialogue)["cut_short"], True) for dialogue in dialogues]
    )
