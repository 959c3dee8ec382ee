"""Tests for language identification, using a per-word reference and held-out documents."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
import regex

from starsift.llm.language_id import (
    SCORE_FLOOR,
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)
from starsift.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
EXAMPLES = [
    (n, generate_text(random.Random(n), 40, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 3)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(50, None, "aa"), (51, "never learned", None)]
    return fit_language_identifier(
        table(spark, LABELLED_SCHEMA, EXAMPLES + invalid_rows), longest_gram=3
    )


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}]+", "".join(c.lower()[0] for c in text or ""))


def extract_ngrams(word):
    padded = f" {word} "
    yield from (
        [word],
        *([padded[i : i + n] for i in range(len(padded) - n + 1)] for n in (3, 2)),
    )
    yield list(word)


def compute_expected_languages(texts):
    counts = defaultdict(Counter)
    for _, text, lang in EXAMPLES:
        for word in tokenize(text):
            for level, ngrams in enumerate(extract_ngrams(word)):
                counts[lang, level].update(ngrams)

    def score_word(word, lang):
        for level, ngrams in enumerate(extract_ngrams(word)):
            freqs = counts[lang, level]
            if known := [
                gram
                for gram in ngrams
                if any(counts[other, level][gram] for other in SYLLABLES)
            ]:
                return mean(
                    (
                        math.log10(freqs[gram] / freqs.total())
                        if freqs[gram]
                        else SCORE_FLOOR
                    )
                    for gram in known
                )
        return SCORE_FLOOR

    for text in texts:
        if words := Counter(tokenize(text)):
            log_probs = {
                g: sum(n * score_word(w, g) for w, n in words.items())
                for g in SYLLABLES
            }
            best_lang = max(log_probs, key=log_probs.get)
            normalizer = sum(
                10 ** ((log_prob - log_probs[best_lang]) / words.total())
                for log_prob in log_probs.values()
            )
            n_recognized = sum(
                n
                for w, n in words.items()
                if any(score_word(w, g) > SCORE_FLOOR for g in log_probs)
            )
            yield best_lang, n_recognized / words.total() / normalizer
        else:
            yield "und", 0.0


def test_scores_match_per_word_reference(spark, model):
    rng = random.Random(1)
    rows = [
        (100 + n, generate_text(rng, 9, lang).title())
        for n, lang in enumerate([*SYLLABLES] * 9)
    ]
    rows += [
        (200, f"{generate_text(rng, 3)}—“{generate_text(rng, 3, 'cc')}”"),
        (201, "qqq"),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_sorted_rows(
        identify_languages(
            with_conflicting_columns(documents(spark, rows), "score"), model
        )
    )
    predictions = compute_expected_languages(text for _, text in rows)
    expected = sort_rows(
        (doc_id, *prediction) for (doc_id, _), prediction in zip(rows, predictions)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-4
    )


def test_filter_keeps_confident_language_matches_and_all_columns(spark, model):
    rows = [
        (1, "kamina tiku"),
        (2, "schöberung verzu"),
        (3, "qqq"),
        (4, "123"),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "lang_pred", "score")
    assert collect_sorted_rows(filter_by_language(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id < 3")
    )
    assert collect_sorted_rows(filter_by_language(docs, model, ["bb"]), "doc_id") == [
        (2,)
    ]


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_identifier(table(spark, LABELLED_SCHEMA, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "ka")]), model)
    ) == [(1, "und", 0, 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_language_is_learned_when_all_its_texts_exceed_its_byte_quota(spark):
    rng = random.Random(3)
    rows = [(n, generate_text(rng, 50), "aa") for n in range(100)] + [
        (100, generate_text(rng, 9000, "bb"), "bb")
    ]
    docs = table(spark, LABELLED_SCHEMA, rows)
    model = fit_language_identifier(docs, max_training_bytes=20_000)
    assert (
        model.languages == ["aa", "bb"]
        and filter_by_language(docs, model).count() == 101
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).filter("held_out")
    joined = predictions.join(read_table(spark, sample_dir, "documents"), "doc_id")
    assert (
        mean(
            predicted == label
            for predicted, label in collect_sorted_rows(joined, "lang_pred", "lang")
        )
        >= 0.97
    )
