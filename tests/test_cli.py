"""End-to-end tests that chain CLI commands into typical workflows."""

import json

import pytest

from starsift.cli import main
from starsift.sources import schemas
from starsift.sources.landed import DataFolder
from starsift.sources.legacy import ENRICHED_FIELDS, read_enriched
from starsift.sources.store import ReviewStore
from tests.builders import at, calls, write_landing_file, sighting
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    def run_command(command_line):
        main(
            [arg.format(data=awkward_dir, out=tmp_path) for arg in command_line.split()]
        )

    return run_command


def test_end_to_end_from_landing_files_to_report(spark, awkward_dir, tmp_path, run):
    DataFolder(spark, awkward_dir).table("review_feed").write.json(f"{tmp_path}/feed")
    store = "--store {out}/store"
    model = "--replay {data}/model_calls.parquet"
    run(f"import {store} --documents {{data}}/review_store.parquet")
    run(f"backfill {store} --lines {{data}}/history_lines.parquet")
    run(f"follow {store} {model} --feed {{out}}/feed --format json")
    count_after_follow = ReviewStore(spark, f"{tmp_path}/store").read().count()
    run(f"reindex {store} --buckets 2")
    run(f"ingest {store} {model} --feed {{out}}/feed --format json")
    run(f"enrich {store} {model}")
    run(f"repair {store} {model}")
    dates = "--start 2020-01-01 --end 2025-01-01"
    run(
        f"report {store} --listings {{data}}/app_listings.parquet {dates} --output {{out}}/report"
    )
    run(f"reviews {store} {dates} --output {{out}}/reviews")
    run(f"rewrite {store} --target {{out}}/rewritten")
    run("export --store {out}/rewritten --output {out}/documents")

    stored = ReviewStore(spark, f"{tmp_path}/store").read()
    assert (
        stored.count()
        == count_after_follow
        == spark.read.json(f"{tmp_path}/documents").count()
    )
    assert stored.filter(
        "score <= 3 AND topic IS NULL AND content_english IS NULL"
    ).isEmpty()
    score_cards = spark.read.parquet(f"{tmp_path}/report/score_cards").filter(
        "report_period = 'week'"
    )
    review_counts = (
        spark.read.parquet(f"{tmp_path}/reviews").groupBy("app_id").max("row_no")
    )
    assert collect_sorted_rows(
        score_cards, "app_id", "total_reviews"
    ) == collect_sorted_rows(review_counts)
    assert score_cards.first().last_updated == "Monday, September 02 2024 at 00:00:00"


@pytest.mark.parametrize(
    "command, name",
    [("current", "upsert_review_edits"), ("rollup", "daily_rollup_refresh")],
)
def test_table_state_persists_between_runs(
    spark, awkward_dir, tmp_path, run, command, name
):
    command_line = (
        f"{command} --table {{out}}/table --feed {{data}}/review_feed.parquet"
    )
    command_line += " --store {out}/store --legacy {data}/review_store.parquet"
    run(command_line)
    run(f"{command_line} --output {{out}}/result")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/result"), awkward_dir, name)


def test_imports_raw_dumps_for_two_apps(spark, tmp_path, run):
    # Synthetic documents: one with the backfill schema and one with the daily job's schema.
    shared = {"_id": {"$oid": "0" * 24}, "reviewId": "r", "userName": "empty"}
    backfilled = {
        "content": "lama",
        "score": 4.0,
        "at": "2024-03-10 02:30:00",
        "repliedAt": "NaT",
    }
    daily = {"content_original": "baru", "score": "empty", "topic": "Network"}
    daily["at"] = {"$date": "2023-07-01T10:00:00Z"}
    daily["repliedAt"] = {"$date": "2023-07-02T11:00:00.000Z"}
    (tmp_path / "dump").write_text(
        "\n".join(json.dumps(shared | d) for d in (backfilled, daily))
    )
    for app in ("example.one", "example.two", "example.one"):
        run(f"import --store {{out}}/store --documents {{out}}/dump --dump-of {app}")
    dates = "--start 2020-01-01 --end 2025-01-01"
    run(
        f"reviews --store {{out}}/store --app example.one {dates} --output {{out}}/reviews"
    )

    assert ReviewStore(spark, f"{tmp_path}/store").read().count() == 4
    reviews_df = spark.read.parquet(f"{tmp_path}/reviews").orderBy("storage_id")
    columns = (
        "user_name",
        "content_original",
        "score",
        "topic",
        "reviewed_at",
        "replied_at",
    )
    assert reviews_df.select(*columns).collect() == [
        (None, "lama", 4, None, at("2024-03-10 02:30"), None),
        (None, "baru", None, "Network", at("2023-07-01 10:00"), at("2023-07-02 11:00")),
    ]


def test_export_includes_patched_model_responses(spark, awkward_dir, tmp_path, run):
    store = "--store {out}/store --legacy {data}/review_store.parquet"
    run(f"enrich {store} --replay {{data}}/model_calls.parquet")
    run(f"export {store} --output {{out}}/documents --batch-size 50")
    exported = read_enriched(spark, f"{tmp_path}/documents")
    assert_matches_sql(exported, awkward_dir, "export_enriched_store")
    for path in tmp_path.glob("documents/app=*/*.json"):
        lines = path.read_bytes().splitlines()
        assert len(lines) <= 50 and tuple(json.loads(lines[0])) == ENRICHED_FIELDS


def test_compact_deduplicates_collection(spark, awkward_dir, tmp_path, run):
    run(
        "compact --documents {data}/review_store.parquet --table {out}/table --output {out}/kept"
    )
    compacted_df = spark.read.parquet(f"{tmp_path}/kept")
    assert_matches_sql(compacted_df, awkward_dir, "compact_distinct_reviews")


def test_watch_requires_all_stream_inputs(spark, awkward_dir, tmp_path, run):
    command_line = "watch enrichment-lag --table {out}/live --feed {data}/review_feed.* --output {out}/lags"
    with pytest.raises(SystemExit, match="needs --calls"):
        run(command_line)
    run(f"{command_line} --calls {{data}}/model_calls.*")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/lags"), awkward_dir, "stream_enrichment_lag"
    )


def test_query_writes_result_to_parquet(spark, awkward_dir, tmp_path, run):
    run("query topic_share --data {data} --output {out}/shares")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/shares"), awkward_dir, "topic_share"
    )


def test_preview_and_apps_print_results(run, capsys):
    run("preview --store {out}/store --legacy {data}/review_store.parquet --rows 1")
    assert capsys.readouterr().out.count("hot|") == 1
    run("apps --listings {data}/app_listings.parquet --app hot b")
    header = capsys.readouterr().out.splitlines()[1]
    assert header.replace("|", " ").split() == ["attribute", "hot", "b"]


def test_ingests_feed_with_corrupt_record_during_model_outage(
    spark, tmp_path, run, capsys
):
    # The last synthetic line is deliberately truncated. An empty call log simulates a model outage.
    rows = [
        sighting(f"r{day}", day, score=1, reviewed_at="2024-08-01 10:00:00")
        for day in (1, 2)
    ]
    lines = [json.dumps(row, default=str) for row in rows]
    (tmp_path / "feed").write_text("\n".join([*lines, lines[0][:30]]))
    write_landing_file(tmp_path / "down", schemas.MODEL_CALL, [])
    write_landing_file(
        tmp_path / "up",
        schemas.MODEL_CALL,
        calls("r1", "topic", *[None] * 5, "Package"),
    )
    store = "--store {out}/store"
    feed = "--feed {out}/feed --format json"
    run(f"ingest {store} {feed} --rule id-or-name --replay {{out}}/down --defer")
    run(
        f"resume {store} --replay {{out}}/up --max-failures 99 --output {{out}}/deferred"
    )
    for command in ("consolidate", "superseded", "damaged"):
        run(f"{command} {store}")
    run(f"restatements {store} --output {{out}}/changes")
    dates = "--start 2024-08-01 --end 2024-08-01"
    run(f"reviews {store} {dates} --before 2024-09-02T02:00 --output {{out}}/earlier")

    stdout = capsys.readouterr().out
    assert "2 before, 1 now" in stdout and "not a JSON object" in stdout
    assert stdout.count("/rows/batch=") == 2
    assert spark.read.parquet(f"{tmp_path}/deferred").count() == 3
    changes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/changes"), "total_after", "is_restated"
    )
    assert changes == [(1, False), (2, True)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/earlier"), "topic") == [
        ("Package",)
    ]
