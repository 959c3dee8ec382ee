"""Tests for model call retries, repair and distribution. Prompts, responses and keys are synthetic."""

import io
import json
import time
from itertools import chain, repeat

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.enrichment import enrich, recorded
from starsift.enrichment.dialogues import LABELLING, TRANSLATION, TRANSLATION_REPAIR
from starsift.enrichment.live import ChatEndpoint, LiveModel
from starsift.plans.enrichment import queries
from starsift.sources.schemas import MODEL_CALL
from starsift.vocabulary import TOPICS, TRANSLATION_FALLBACK
from tests.builders import calls, make_df, review, make_reviews_df, write_data_folder
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    run_sql,
)

GOOD = "[EN: fine]"
FAILURES = [None] * 5


def pad_with_failures(responses):
    return chain(responses, repeat(None))


@pytest.mark.parametrize(
    "dialogue, script, outcome",
    [
        (TRANSLATION, [GOOD, "unused"], (GOOD, 1, False)),
        (TRANSLATION, [*FAILURES[:4], GOOD], (GOOD, 5, False)),
        (TRANSLATION, [*FAILURES, GOOD], (TRANSLATION_FALLBACK, 5, False)),
        (TRANSLATION, ["bad", "worse", GOOD], (GOOD, 3, True)),
        (TRANSLATION, ["bad", *FAILURES, GOOD], (TRANSLATION_FALLBACK, 6, True)),
        (TRANSLATION, ["bad", "worse"], ("worse", 7, True)),
        (TRANSLATION_REPAIR, ["bad", None, GOOD], (GOOD, 3, False)),
        (TRANSLATION_REPAIR, ["bad"], ("bad", 6, False)),
        (LABELLING, [None, ""], ("", 2, False)),
        (LABELLING, [*FAILURES, "Network"], ("[Topic: Others]", 5, False)),
    ],
)
def test_retry_and_repair_outcomes(dialogue, script, outcome):
    assert dialogue.hold(pad_with_failures(script)) == (*outcome, False)


@given(st.lists(st.sampled_from([None, "bad", GOOD])))
def test_translation_stops_by_first_valid_response_or_tenth_failure(responses):
    call_count = TRANSLATION.hold(pad_with_failures(responses)).calls
    prior_responses = (responses + FAILURES * 2)[: call_count - 1]
    assert GOOD not in prior_responses and prior_responses.count(None) < 10


@pytest.mark.parametrize("name", ["translate_reviews", "classify_topics"])
def test_compacting_long_logs_preserves_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(recorded, "LONG_LOG_ROWS", 3)
    assert_matches_sql(getattr(queries, name)(spark, awkward_dir), awkward_dir, name)


def test_long_log_attempts_are_numbered_correctly(spark, tmp_path):
    call_log = calls(
        "long", "translate", *[None, "bad"] * recorded.LONG_LOG_ROWS, GOOD, GOOD
    )
    data_dir = write_data_folder(
        tmp_path, model_calls=call_log * 2 + calls("short", "translate", None, GOOD)
    )
    assert_matches_sql(
        queries.model_retry_profile(spark, data_dir), data_dir, "model_retry_profile"
    )


def test_replay_context_is_bounded_for_long_logs(spark):
    malformed = [f"bad {i}" for i in range(1000)]
    call_log = calls("failing", "translate", *[None] * 2000)
    call_log += calls("failing", "topic", *["Network"] * 2000)
    call_log += calls("hopeless", "translate", *malformed) * 2
    call_log += calls(
        "slow", "translate", *malformed, None, *malformed, GOOD, *malformed
    )
    model = recorded.RecordedModel(make_df(spark, MODEL_CALL, call_log))
    reviews_df = make_reviews_df(spark, *map(review, ["failing", "hopeless", "slow"]))

    for row in model.prepare(reviews_df, ["translate", "topic"]).collect():
        assert max(len(row.context_translate), len(row.context_topic)) <= 11
    assert collect_sorted_rows(
        enrich.translate(reviews_df, model), "review_id", "content_english", "calls"
    ) == [
        ("failing", TRANSLATION_FALLBACK, 5),
        ("hopeless", "bad 999", 1005),
        ("slow", GOOD, 2002),
    ]


def test_live_model_is_called_only_for_complaints(spark, tmp_path):
    prompt_log = tmp_path / "prompts"

    def connect():
        failed_prompts = set()

        def call_model(prompt):
            with prompt_log.open("a") as log_file:
                log_file.write(json.dumps(prompt) + "\n")
            if prompt not in failed_prompts:
                failed_prompts.add(prompt)
                raise TimeoutError
            return (
                "[Topic: Network]"
                if "[Topic:" in prompt
                else f"[EN: {prompt.split('"')[1]}!]"
            )

        return call_model

    reviews_df = make_reviews_df(
        spark,
        review("low", score=1, content_original="lemot"),
        review("silent", score=3),
        review("high", score=4, content_original="bagus"),
        review("unrated", content_original="hmm"),
    )
    enriched_df = enrich.enrich(
        reviews_df, LiveModel(connect, workers=2, backoff_seconds=0)
    )
    assert collect_sorted_rows(
        enriched_df, "review_id", "content_english", "topic"
    ) == [
        ("high", None, None),
        ("low", "[EN: lemot!]", "Network"),
        ("silent", "[EN: empty!]", "Network"),
        ("unrated", None, None),
    ]
    assert len(prompt_log.read_text().splitlines()) == 8


def test_rows_reaching_call_limit_are_flagged(spark):
    model = LiveModel(lambda: lambda prompt: "bad \ud83d", max_asks=7)
    assert TRANSLATION.hold(model.opener()()("prompt", None)) == (
        "bad ?",
        7,
        True,
        True,
    )
    reviews_df = make_reviews_df(spark, review(score=1), review(score=5))
    assert collect_sorted_rows(
        enrich.enrich(reviews_df, model), "score", "cut_short"
    ) == [(1, True), (5, None)]


def test_repair_without_call_limit_retries_until_valid_response():
    responses = iter(["bad"] * 99 + [GOOD])
    respond = LiveModel(lambda: lambda prompt: next(responses)).opener()()
    assert TRANSLATION.hold(respond("prompt", None)) == (GOOD, 100, True, False)


def test_only_complaints_are_sent_to_model_workers(spark):
    class SpyModel(LiveModel):
        def prepare(self, reviews, tasks):
            assert collect_sorted_rows(reviews, "score") == [(2,)]
            return super().prepare(reviews, tasks)

    reviews_df = make_reviews_df(
        spark, *[review(score=score) for score in (None, 2, 5)]
    )
    enrich.enrich(reviews_df, SpyModel(lambda: lambda prompt: GOOD))


def test_live_model_retries_with_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    respond = LiveModel(lambda: lambda prompt: None, backoff_seconds=0.5).opener()()
    assert LABELLING.hold(respond("prompt", None)).calls == 5
    assert delays == [0.5, 1, 2, 4]


def test_rate_limit_is_split_across_workers():
    respond = LiveModel(lambda: str, workers=2, calls_per_second=100).opener()()
    start_time = time.monotonic()
    for _ in range(11):
        next(respond("prompt", None))
    assert time.monotonic() - start_time >= 10 / 50


def test_chat_endpoint_builds_request_and_parses_response(monkeypatch):
    sent_requests = []

    def fake_send(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(b'{"choices": [{"message": {"content": "hello"}}]}')

    monkeypatch.setenv("TEST_MODEL_KEY", "made-up-key")
    call_model = ChatEndpoint(
        "https://model.example.invalid/chat", "small", "TEST_MODEL_KEY", send=fake_send
    )()
    assert call_model("halo") == "hello"
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(sent_requests[0].data) == {
        "model": "small",
        "messages": [{"role": "user", "content": "halo"}],
    }


def test_request_files_contain_both_prompts_for_each_new_complaint(spark, awkward_dir):
    requests = queries.model_request_files(spark, awkward_dir).collect()
    expected = run_sql(
        awkward_dir,
        f"""SELECT app_id, review_id, unnest(['translate', 'topic']),
                   coalesce(content_original, 'empty')
            FROM ({STATEMENTS["catch_up_ingest"]}) WHERE score <= 3""",
    )
    assert sort_rows(row[:4] for row in requests) == sort_rows(expected.fetchall())

    templates = {
        (row.task, row.prompt.removesuffix(f'"{row.review_text}"')) for row in requests
    }
    assert len(templates) == 2
    assert "Indonesian to English" in dict(templates)["translate"]
    assert TRANSLATION_FALLBACK in dict(templates)["translate"]
    assert all(
        substring in dict(templates)["topic"] for substring in ("[Topic:", *TOPICS)
    )
