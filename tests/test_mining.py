"""Tests comparing text mining with brute-force reference implementations on synthetic texts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from starsift.mining.phrases import frequent_phrases
from starsift.mining.spelling import variant_groups
from starsift.mining.subtopics import discover_subtopics
from starsift.sources.landed import DataFolder
from tests.builders import review, make_reviews_df
from tests.support import assert_same_rows, collect_sorted_rows, settings


def words_of(text):
    return [word.lower() for word in re.findall(r"[^\W\d_]+", text or "")]


def random_word(rng, alphabet, min_length, max_length):
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def is_one_edit_apart(first, second):
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(2)
    texts = [
        ", ".join(random_word(rng, "abÉ𐐨", 3, 6) for _ in range(4)) for _ in range(150)
    ]
    texts += ["bagu" + "s" * n for n in range(1, 12) for _ in range(13 - n)]
    texts += [
        "z" * 63,
        "z" * 63,
        "z" * 64,
        "y" * 65,
        "y" * 65,
        "y" * 64,
        "x" * 300,
        None,
        "",
    ]
    counts = Counter(
        word for text in texts for word in set(words_of(text)) if len(word) >= 4
    )

    def find_parent(word):
        candidates = [
            w for w in counts if counts[w] > counts[word] and is_one_edit_apart(w, word)
        ]
        return min(candidates, key=lambda w: (-counts[w], w), default=None)

    def path_to_root(word):
        return [word, *path_to_root(parents[word])] if parents[word] else [word]

    parents = {word: find_parent(word) for word in counts}
    group_sizes = Counter(path_to_root(word)[-1] for word in counts)
    expected = [
        (
            word,
            count,
            parents[word],
            path_to_root(word)[-1],
            len(path_to_root(word)) - 1,
            group_sizes[path_to_root(word)[-1]],
        )
        for word, count in counts.items()
    ]
    reviews_df = make_reviews_df(
        spark, *[review(content_original=text) for text in texts]
    )
    assert_same_rows(variant_groups(reviews_df).collect(), expected)


def test_long_words_are_compared_without_truncation(spark):
    word = random_word(random.Random(3), "abc", 20_000, 20_000)
    texts = [word, word, word[:-1] + "x", word[:-2] + "yy"]
    groups_df = variant_groups(
        make_reviews_df(spark, *[review(content_original=text) for text in texts])
    )
    parents = dict(collect_sorted_rows(groups_df, "word", "parent_word"))
    assert parents == {word: None, texts[2]: word, texts[3]: None}


def build_glossary_brute_force(translations):
    sentence_pairs = [
        (set(words_of(source)), set(words_of(english.replace("EN:", ""))))
        for source, english in translations
        if english and "Cannot be translated" not in english
    ]
    sentence_pairs = [
        (sources, targets) for sources, targets in sentence_pairs if sources and targets
    ]
    weights = defaultdict(lambda: defaultdict(lambda: 1.0))
    for _ in range(5):
        expected_counts = defaultdict(Counter)
        for sources, targets in sentence_pairs:
            for target in targets:
                total_weight = sum(weights[source][target] for source in sources)
                for source in sources:
                    expected_counts[source][target] += (
                        weights[source][target] / total_weight
                    )
        weights = {
            s: {t: n / counts.total() for t, n in counts.items()}
            for s, counts in expected_counts.items()
        }
    for source, count in Counter(
        word for sources, _ in sentence_pairs for word in sources
    ).items():
        if count >= 5:
            max_weight = max(weights[source].values())
            yield source, count, min(
                t for t, w in weights[source].items() if max_weight - w <= 1e-9
            ), max_weight


def test_frequent_phrases_stay_within_error_bound_on_long_tail_data(spark):
    rng = random.Random(6)
    texts = [
        " ".join(random_word(rng, "abcdefgh", 3, 3) for _ in range(102))
        for _ in range(900)
    ]
    texts += [f"iklan, {'x' * n} LAGI" for n in range(1, 30) for _ in range(8 * n)]
    texts += ["ya " * 300, "dua kata", None]
    rows = [review(score=1, content_original=text) for text in texts]
    rows += [review(score=5, content_original="bagus " * 500)]
    exact_counts = Counter(
        " ".join(trigram)
        for w in map(words_of, texts)
        for trigram in zip(w, w[1:], w[2:])
    )

    estimates = collect_sorted_rows(
        frequent_phrases(make_reviews_df(spark, *rows).repartition(2))
    )
    total = exact_counts.total()
    assert {p for p, n in exact_counts.items() if n >= 0.001 * total} <= {
        row[0] for row in estimates
    }
    for phrase, estimate, reported_total in estimates:
        assert reported_total == total and exact_counts[phrase] >= 0.0008 * total
        assert abs(estimate - exact_counts[phrase]) <= 0.0002 * total


def test_uncategorized_complaints_are_grouped_by_subject(spark):
    topic_by_subject = {
        "layanan pelanggan": "Others",
        "notifikasi": "[Topic: Alerts]",
        "iklan": "Advertisement",
    }
    rows = [
        review(
            subject,
            score=1,
            topic=topic,
            content_original=f"{prefix} {subject} {complaint}",
        )
        for subject, topic in topic_by_subject.items()
        for prefix in ("", "tolong", "kenapa")
        for complaint in (
            "jelek",
            "parah",
            "aneh" if topic != "Advertisement" else "banyak",
        )
    ]
    rows += [
        review("vague", score=2, topic="Others", content_original=t)
        for t in ("jelek", None)
    ]
    reviews_df = make_reviews_df(spark, *rows)

    subtopics_df = discover_subtopics(reviews_df).join(reviews_df, "storage_id")
    assert Counter(
        collect_sorted_rows(subtopics_df, "review_id", "theme_name", "theme_share_pct")
    ) == {
        ("layanan pelanggan", "layanan pelanggan", 45.0): 9,
        ("notifikasi", "notifikasi", 45.0): 9,
        ("vague", None, None): 2,
    }


def test_frequent_sentiment_only_texts_do_not_form_a_theme(spark):
    texts = ["Payah!", "biasa saja", "notifikasi tidak muncul"] * 5
    rows = [review(score=1, topic="Others", content_original=text) for text in texts]
    anchor_words = collect_sorted_rows(
        discover_subtopics(make_reviews_df(spark, *rows)), "anchor_word"
    )
    assert Counter(anchor_words) == {(None,): 10, ("notifikasi",): 5}


def test_short_complaints_are_assigned_to_themes_without_suppressing_them(spark):
    texts = ["subtitle tidak muncul di episode terbaru"] * 50 + [
        "subtitle hilang",
        "payah",
    ] * 1000
    texts += [f"ikon {state}" for state in ("hilang", "buram", "kecil", "aneh", "kuno")]
    texts += [random_word(random.Random(n), "qwxz", 9, 9) for n in range(1000)]
    rows = [review(topic="Others", content_original=text) for text in texts]
    categorized_texts = [
        f"iklan {word} terus" for word in ("subtitle", "muncul", "lewat", "datang")
    ]
    rows += [
        review(topic="Advertisement", content_original=text)
        for text in categorized_texts
    ]
    anchor_words = collect_sorted_rows(
        discover_subtopics(make_reviews_df(spark, *rows)), "anchor_word"
    )
    assert Counter(anchor_words) == {("subtitle",): 1050, ("ikon",): 5, (None,): 2000}


def test_uncategorized_sample_reviews_yield_multiple_themes(spark, sample_dir):
    themes_df = discover_subtopics(DataFolder(spark, sample_dir).reviews()).dropna(
        subset="theme_name"
    )
    theme_sizes = collect_sorted_rows(
        themes_df.groupBy("theme_name", "theme_reviews").count()
    )
    assert len(theme_sizes) >= 5 and all(
        reported == actual for _, reported, actual in theme_sizes
    )
