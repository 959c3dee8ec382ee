"""Test translation repair during model outages. Responses and outages are simulated."""

from collections import Counter

import pytest

from starsift.cli import main
from starsift.ingest.backfill import rewrite_store
from starsift.ingest.repairs import DeferringRepair
from starsift.sources import schemas
from starsift.sources.store import ReviewStore
from starsift.vocabulary import TRANSLATION_FALLBACK
from tests.builders import calls, write_landing_file, review, make_reviews_df
from tests.support import collect_sorted_rows, stopping_at
from tests.test_outages import make_scripted_model, drain_journal


@pytest.fixture
def journal(tmp_path):
    (tmp_path / "asks").touch()
    return tmp_path / "asks"


def make_store(spark, base_dir, *translations):
    store = ReviewStore(spark, f"{base_dir}/store")
    rows = [
        review(
            f"r{n}",
            content_original=f"t{n}",
            content_english=translation,
            topic="Network",
        )
        for n, translation in enumerate(translations)
    ]
    store.append(make_reviews_df(spark, *rows))
    return store


def collect_translations(store):
    return [
        translation
        for _, translation in collect_sorted_rows(
            store.read(), "review_id", "content_english"
        )
    ]


def test_failed_repair_leaves_row_unchanged_and_responses_survive_interruption(
    spark, tmp_path, journal
):
    store = make_store(
        spark, tmp_path, "oops", "oops", "[EN: fine]", TRANSLATION_FALLBACK, None
    )
    repair = DeferringRepair(store)
    unchanged_translations = collect_translations(store)[2:]
    repair.run(make_scripted_model(journal, lambda task, text: text == "t1"))
    assert collect_translations(store) == ["[EN: t0]", "oops", *unchanged_translations]
    assert drain_journal(journal) == {"translate t0": 1, "translate t1": 5}

    with stopping_at(ReviewStore, "patch"):
        repair.run(make_scripted_model(journal))
    repair.run(make_scripted_model(journal))
    assert collect_translations(store) == [
        "[EN: t0]",
        "[EN: t1]",
        *unchanged_translations,
    ]
    assert drain_journal(journal) == {"translate t1": 1}
    assert collect_sorted_rows(repair.read(), "review_id", "runs", "calls") == [
        ("r0", 1, 1),
        ("r1", 2, 6),
    ]
    assert collect_sorted_rows(store.read(), "topic") == [("Network",)] * 5


def test_saved_response_survives_store_rewrite(spark, tmp_path, journal):
    store = make_store(spark, tmp_path, "oops")
    target_store = ReviewStore(spark, f"{tmp_path}/copy")
    with stopping_at(ReviewStore, "patch"):
        DeferringRepair(store).run(make_scripted_model(journal))
    rewrite_store(store, target_store)
    DeferringRepair(target_store).run(make_scripted_model(journal))
    assert (
        collect_translations(target_store) == ["[EN: t0]"]
        and drain_journal(journal).total() == 1
    )


def test_circuit_breaker_stops_model_calls_and_failing_row_is_retried_last(
    spark, tmp_path, journal
):
    store = make_store(spark, tmp_path, *["oops"] * 40)
    DeferringRepair(store).run(
        make_scripted_model(journal, lambda *request: True, rows_per_save=20), 3
    )
    ((first_request, attempts),) = drain_journal(journal).items()
    assert attempts == 3 and collect_translations(store) == ["oops"] * 40

    DeferringRepair(store).run(
        make_scripted_model(
            journal, lambda *request: " ".join(request) == first_request, 20
        ),
        3,
    )
    assert Counter(collect_translations(store))["oops"] == 1


def test_stored_fallbacks_are_retried_until_model_returns_valid_response(
    spark, tmp_path
):
    store = make_store(spark, tmp_path, TRANSLATION_FALLBACK, TRANSLATION_FALLBACK)
    eventual_success_calls = calls(
        "r0", "translate", *[None] * 5, "oops", "[EN: at last]"
    )
    fallback_text_calls = calls("r1", "translate", TRANSLATION_FALLBACK)
    write_landing_file(
        tmp_path / "calls",
        schemas.MODEL_CALL,
        eventual_success_calls + fallback_text_calls,
    )
    for _ in range(2):
        main(
            f"repair --fallbacks --store {store.path} --replay {tmp_path}/calls".split()
        )
    assert collect_translations(store) == ["[EN: at last]", TRANSLATION_FALLBACK]
    assert collect_sorted_rows(DeferringRepair(store).read(), "runs", "calls") == [
        (1, 1),
        (2, 7),
    ]
