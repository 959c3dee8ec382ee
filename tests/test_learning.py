"""Tests that evaluate trained models on held-out reviews."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, pmod, when, xxhash64

from starsift.functions.labels import topic_order
from starsift.learning.aspects import extract_aspects
from starsift.learning.classifiers import predict_sentiment, predict_topics
from starsift.learning.forecast import forecast_complaints
from starsift.learning.label_check import check_labels
from starsift.learning.themes import discover_themes
from starsift.operators.joins import BROADCAST_LIMIT_SETTING
from starsift.reports.lists import labelled
from starsift.sources.landed import DataFolder
from starsift.vocabulary import TOPICS
from tests.builders import at, review, make_reviews_df
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

CUTOFF = date(2024, 7, 1)
IS_LATER = "reviewed_at >= timestamp_ntz '2024-07-01'"


@pytest.fixture(scope="module")
def reviews(spark, sample_dir):
    return DataFolder(spark, sample_dir).reviews()


def test_topic_classifier_predicts_holdout_labels_without_leakage(reviews, tmp_path):
    predictions_df, evaluation_df = predict_topics(reviews, CUTOFF, f"{tmp_path}/true")
    agreement = dict(
        collect_sorted_rows(evaluation_df, "stored_topic", "agreement_pct")
    )
    assert set(agreement) == {*TOPICS, "*"} and agreement["*"] >= 70

    relabelled_df = reviews.withColumn(
        "topic", expr(f"if({IS_LATER}, 'Network', topic)")
    )
    relabelled_predictions_df, _ = predict_topics(
        relabelled_df, CUTOFF, f"{tmp_path}/relabelled"
    )
    assert_same_rows(
        relabelled_predictions_df.drop("stored_topic").collect(),
        predictions_df.drop("stored_topic").collect(),
    )


def test_sentiment_model_meets_holdout_accuracy_threshold(reviews, tmp_path):
    predictions_df, evaluation_df = predict_sentiment(reviews, CUTOFF, str(tmp_path))
    holdout_df = reviews.filter(
        f"{IS_LATER} AND score BETWEEN 1 AND 5 AND content_original IS NOT NULL"
    )
    assert evaluation_df.first().review_count == holdout_df.count()
    assert evaluation_df.first().agreement_pct >= 82
    for row in predictions_df.collect():
        probability = row.positive_probability
        assert row.is_mismatch == (
            probability < 0.2 if row.is_positive else probability > 0.8
        )


@pytest.mark.parametrize("cutoff", [CUTOFF, date(2000, 1, 1)])
def test_edge_case_texts_get_one_prediction_even_without_training_data(
    spark, awkward_dir, tmp_path, cutoff
):
    edge_cases_df = DataFolder(spark, awkward_dir).reviews()
    predictions_df, _ = predict_topics(edge_cases_df, cutoff, str(tmp_path))
    expected = {
        row.storage_id: row.content_original
        for row in edge_cases_df.filter(
            "score <= 3 AND content_original IS NOT NULL"
        ).collect()
        if not (
            row.topic in TOPICS and row.reviewed_at and row.reviewed_at.date() < cutoff
        )
    }
    assert [
        storage_id
        for (storage_id,) in collect_sorted_rows(predictions_df, "storage_id")
    ] == sorted(expected)
    distinct_predictions = {
        (expected[row.storage_id], *row[3:]) for row in predictions_df.collect()
    }
    assert len(distinct_predictions) == len(set(expected.values()))
    assert all(
        topic in TOPICS and 0 <= confidence <= 1
        for _, topic, confidence in distinct_predictions
    )


def assert_valid_weights(themes):
    for row in themes.rows.collect():
        weights = row.theme_weights
        assert (
            len(weights) == 6 and min(weights) >= 0 and sum(weights) == pytest.approx(1)
        )
        assert row.theme_no == weights.index(max(weights)) + 1


def test_theme_purity_exceeds_majority_topic_baseline(reviews, tmp_path):
    themes = discover_themes(reviews, str(tmp_path))
    assert_valid_weights(themes)
    counts_by_theme = defaultdict(list)
    topic_totals = Counter()
    for theme, topic, count, _ in collect_sorted_rows(themes.against_topics):
        counts_by_theme[theme].append(count)
        topic_totals[topic] += count
    gain_over_baseline = sum(map(max, counts_by_theme.values())) - max(
        topic_totals.values()
    )
    assert gain_over_baseline / topic_totals.total() >= 0.1
    assert themes.leading_words.count() == 6 * 10


def test_themes_cover_edge_case_texts(spark, awkward_dir, tmp_path):
    edge_cases_df = DataFolder(spark, awkward_dir).reviews()
    themes = discover_themes(edge_cases_df, str(tmp_path))
    assert_valid_weights(themes)
    texts = [
        text
        for (text,) in collect_sorted_rows(
            edge_cases_df.filter("score <= 3"), "content_original"
        )
        if text
    ]
    assert themes.rows.count() == sum(any(map(str.isalpha, text)) for text in texts)


def test_rare_word_in_large_vocabulary_affects_theme_assignment(spark, tmp_path):
    # Synthetic data: two vocabularies used in four complaints each, plus two less frequent words.
    def make_vocabulary(prefix):
        return [
            prefix + "".join(letters) for letters in product("abcdefghijk", repeat=3)
        ]

    texts = [" ".join(make_vocabulary(prefix)) for prefix in "xy" for _ in range(4)]
    texts[0] += " langka"
    texts[4] += " jarang"
    rows = [
        review(score=1, content_original=text) for text in [*texts, "langka", "jarang"]
    ]
    themes = discover_themes(
        make_reviews_df(spark, *rows), str(tmp_path), theme_count=2
    )
    assignments = [
        theme for _, theme in collect_sorted_rows(themes.rows, "storage_id", "theme_no")
    ]
    assert assignments[-2] == assignments[0] != assignments[4] == assignments[-1]


def test_injected_label_errors_are_flagged(reviews, tmp_path):
    results_df = check_labels(reviews, f"{tmp_path}/true")
    (_, trusted_count, trusted_support), (_, suspect_count, suspect_support) = (
        collect_sorted_rows(
            results_df.groupBy("suspect").agg(F.count("*"), avg("label_support"))
        )
    )
    assert (
        suspect_count <= 0.25 * (suspect_count + trusted_count)
        and suspect_support < trusted_support
    )
    suspects_df = reviews.sparkSession.read.parquet(f"{tmp_path}/true/suspects")
    assert suspects_df.dropna(subset="content_original").count() == suspect_count

    hash_bucket = pmod(xxhash64("app_id", "review_id"), lit(100))
    wrong_topic = lit([*TOPICS, *TOPICS])[
        (topic_order(col("topic")) + hash_bucket).cast("int")
    ]
    noisy_df = labelled(reviews).withColumn(
        "topic", coalesce(when(hash_bucket < 5, wrong_topic), "topic")
    )
    suspect_flags = collect_sorted_rows(
        check_labels(noisy_df, f"{tmp_path}/planted").filter(hash_bucket < 5), "suspect"
    )
    assert suspect_flags.count((True,)) >= 0.8 * len(suspect_flags) > 0


def test_suggested_topic_is_independent_of_own_label(spark, tmp_path):
    other_rows = [
        review(f"r{n}", topic="Network", content_original="sinyal hilang")
        for n in range(2)
    ]
    supports = []
    for topic in TOPICS:
        target_rows = [
            review("own", topic=topic, content_original="sinyal unik") for _ in range(9)
        ]
        results_df = check_labels(
            make_reviews_df(spark, *other_rows, *target_rows), f"{tmp_path}/{topic}"
        )
        (row,) = results_df.filter("review_id = 'own'").collect()
        assert row.suggested_topic == "Network"
        supports.append(row.label_support)
    assert sum(supports) == pytest.approx(1)


def test_mixed_sentiment_review_is_split_into_aspects(spark, reviews):
    text = "Kuota data boros banget, tapi teks terjemahan mantap!! "
    text += "iklan tidak bagus di versi 4.2 👍. 👍"
    mixed_df = make_reviews_df(
        spark, review("mixed", storage_id=-1, score=3, content_original=text)
    )
    aspects_df = extract_aspects(reviews.unionByName(mixed_df)).filter(
        "review_id = 'mixed'"
    )
    assert collect_sorted_rows(
        aspects_df, "point_no", "point_text", "subject", "topic", "stance"
    ) == [
        (1, "Kuota data boros banget", "kuota data", "Network", "complaint"),
        (
            2,
            "teks terjemahan mantap",
            "teks terjemahan",
            "Watching Experience",
            "praise",
        ),
        (3, "iklan tidak bagus di versi 4.2 👍", "iklan", "Advertisement", "complaint"),
    ]


def test_common_terms_are_broadcast_when_vocabulary_exceeds_broadcast_limit(spark):
    # Synthetic reviews, each with a few common words and one rare word.
    subject_topics = [("iklan video", "Advertisement"), ("sinyal", "Network")]
    rows = [
        review(
            score=score,
            topic=topic,
            content_original=f"{subject} {sentiment_word} {rare_word}, {rare_word}",
        )
        for (subject, topic), (sentiment_word, score) in product(
            subject_topics, [("jelek", 1), ("bagus", 5)]
        )
        for rare_word in map(
            "".join, product(subject[0], sentiment_word[0], "abcde", "abcde")
        )
    ]
    reviews_df = make_reviews_df(spark, *rows)
    expected = collect_sorted_rows(extract_aspects(reviews_df))
    assert ("iklan video", "Advertisement", "praise") in {row[-3:] for row in expected}
    with settings(spark, NO_BROADCASTS | {BROADCAST_LIMIT_SETTING: "6000"}):
        aspects_df = extract_aspects(reviews_df)
        assert "BroadcastHashJoin Inner" in get_physical_plan(aspects_df)
        assert collect_sorted_rows(aspects_df) == expected
    with settings(spark, NO_BROADCASTS):
        assert collect_sorted_rows(extract_aspects(reviews_df)) == expected


def test_aspects_agree_with_held_out_topics_and_scores(spark, reviews):
    is_held_out = pmod(xxhash64("review_id"), lit(4)) == 0
    masked_columns = {
        name: when(~is_held_out, col(name)) for name in ("topic", "score")
    }
    ground_truth_df = reviews.filter(is_held_out).select(
        "storage_id", "score", reviews.topic.alias("stored")
    )
    aspects = (
        extract_aspects(reviews.withColumns(masked_columns))
        .join(ground_truth_df, "storage_id")
        .collect()
    )

    topic_matches = [
        row.topic == row.stored
        for row in aspects
        if row.point_no == 1 and row.stored in TOPICS
    ]
    stance_by_score = {1: "complaint", 5: "praise"}
    stance_matches = [
        row.stance == stance_by_score[row.score]
        for row in aspects
        if row.score in stance_by_score
    ]
    assert len(topic_matches) > 300 and sum(topic_matches) / len(topic_matches) >= 0.7
    assert (
        len(stance_matches) > 1000 and sum(stance_matches) / len(stance_matches) >= 0.7
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark):
    rng = random.Random(8)
    forecast_start = at("2024-08-19")
    counts = {("new", 3): 4, ("dormant", -300): 1}
    for app, level in {"small": 2, "medium": 10, "large": 40}.items():
        for day in range(-90, 14):
            mean_count = level * 1.005**day * (1.5 if day % 7 >= 5 else 1)
            counts[app, day] = rng.binomialvariate(1000, mean_count / 1000)
    counts["medium", -2] += 150
    history_df = make_reviews_df(
        spark,
        review(score=5),
        review(score=1, reviewed_at=None),
        *[
            review(
                app_id=app, score=2, reviewed_at=forecast_start + timedelta(days=day)
            )
            for (app, day), count in counts.items()
            for _ in range(count)
        ],
    )

    rows = collect_sorted_rows(forecast_complaints(history_df, forecast_start.date()))
    assert [(app, actual, naive) for app, _, _, actual, naive in rows] == [
        (app, counts.get((app, day), 0), counts.get((app, day % 7 - 7), 0))
        for app in ("dormant", "large", "medium", "small")
        for day in range(14)
    ]
    for app in ("large", "medium"):
        app_rows = [row[2:] for row in rows if row[0] == app]
        assert sum(abs(f - a) for f, a, _ in app_rows) < sum(
            abs(n - a) for _, a, n in app_rows
        )
        assert sum(f for f, _, _ in app_rows) == pytest.approx(
            sum(a for _, a, _ in app_rows), rel=0.25
        )

    train_df = history_df.filter("reviewed_at < timestamp_ntz '2024-08-19'")
    train_only_forecast = collect_sorted_rows(
        forecast_complaints(train_df, forecast_start.date())
    )
    assert_same_rows(
        [row[:3] for row in train_only_forecast], [row[:3] for row in rows]
    )
