"""Tests for repaired fetch files and corrupt call logs. All records and corruption are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starsift.cli import main
from starsift.ingest.daily import Ingest
from starsift.ingest.mended import reingest_quarantined_files
from starsift.sources import schemas
from starsift.sources.call_logs import find_invalid_calls, parse_valid_calls
from starsift.sources.fetch_files import FetchQuarantine, read_lines
from starsift.sources.marker import RefreshMarker
from starsift.sources.parquet_files import list_files
from starsift.sources.store import ReviewStore
from tests.builders import make_arrow_table, at, calls, write_landing_file, sighting
from tests.support import collect_sorted_rows, stopping_at
from tests.test_damaged_input import line


def call(**overrides):
    return json.dumps(calls("r", "topic", "Network")[0] | overrides, default=str)


def collect_file_names(df):
    return [file.rpartition("/")[2] for (file,) in collect_sorted_rows(df, "file")]


def test_repaired_lines_are_stored_before_removal_from_quarantine(spark, tmp_path):
    feed_dir = tmp_path / "day [1] 100%+"
    store = ReviewStore(spark, f"{tmp_path}/store")
    ingest = Ingest(store, RefreshMarker(spark, f"{store.path}/marker"), model=None)
    quarantine = FetchQuarantine(spark, store.path)
    feed_dir.mkdir()
    (feed_dir / "mended").write_bytes(
        b"\n".join([line("a"), b"cut", b"stays", b"stays"])
    )
    (feed_dir / "removed").write_bytes(b"lost")
    (feed_dir / "sound").write_bytes(line("b", 5))
    ingest.by_id(quarantine.sift(read_lines(spark, f"{tmp_path}/day*")))

    (feed_dir / "mended").write_bytes(
        b"\n".join([line("a"), line("c"), b"stays", b"new"])
    )
    (feed_dir / "removed").unlink()
    (feed_dir / "sound").write_bytes(line("never read again"))
    with stopping_at(ReviewStore, "append"):
        reingest_quarantined_files(ingest)
    assert quarantine.read(mended=True).isEmpty()
    reingest_quarantined_files(ingest)

    assert collect_sorted_rows(store.read(), "review_id") == [("a",), ("b",), ("c",)]
    assert collect_sorted_rows(quarantine.read(), "payload") == [
        ("lost",),
        ("new",),
        ("stays",),
    ]
    assert collect_sorted_rows(quarantine.read(mended=True), "payload") == [("cut",)]
    assert ingest.marker.time() == at("2024-09-05 02:00")


def test_readmit_command_ingests_repaired_parquet_file_once(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    store_path = f"{tmp_path}/store"
    quarantine = FetchQuarantine(spark, store_path)
    write_landing_file(tmp_path / "calls", schemas.MODEL_CALL, [])
    feed_dir.mkdir()
    for name in ("broken", "mended"):
        (feed_dir / name).write_text("<html>503</html>")
    quarantine.sift_files(list_files(spark, str(feed_dir)))

    pq.write_table(make_arrow_table(schemas.FEED, [sighting("a")]), feed_dir / "mended")
    for _ in range(2):
        main(f"readmit --store {store_path} --replay {tmp_path}/calls".split())
    main(f"damaged --store {store_path} --mended --output {tmp_path}/list".split())
    assert collect_sorted_rows(ReviewStore(spark, store_path).read(), "review_id") == [
        ("a",)
    ]
    assert collect_file_names(quarantine.read()) == ["broken"]
    assert collect_file_names(spark.read.parquet(f"{tmp_path}/list")) == ["mended"]


def test_rereading_empty_quarantine_returns_no_rows(spark, tmp_path):
    with FetchQuarantine(spark, str(tmp_path)).reread() as records_df:
        assert records_df.columns == schemas.FEED.names and records_df.isEmpty()


def test_call_log_lines_are_parsed_or_rejected_with_reason(spark, tmp_path):
    valid_usages = [
        None,
        {},
        {"prompt_tokens": 3, "completion_tokens": None, "cached": "n/a"},
    ]
    expected_reasons = {
        call()[:30]: "not a JSON object",
        call(token_usage=7): "invalid token_usage",
        call(token_usage=[{}]): "invalid token_usage",
        call(token_usage={"prompt_tokens": "3"}): "invalid token_usage",
        call(called_at=None): "missing called_at",
    }
    (tmp_path / "log").write_text(
        "\n".join([*(call(token_usage=u) for u in valid_usages), *expected_reasons])
    )
    lines_df = read_lines(spark, str(tmp_path))
    parsed_usages = [
        usage
        for _, usage in collect_sorted_rows(
            parse_valid_calls(lines_df), "call_id", "token_usage"
        )
    ]
    assert parsed_usages == [None, (None, None), (3, None)]
    assert (
        dict(collect_sorted_rows(find_invalid_calls(lines_df), "payload", "reason"))
        == expected_reasons
    )


def test_stream_resumes_after_corrupt_call_with_skip_damaged(spark, tmp_path):
    (tmp_path / "calls").mkdir()
    (tmp_path / "calls" / "log").write_text("\n".join([call(), call()[:30], call()]))
    watch_command = f"watch model-health --format json --calls {tmp_path}/calls --table {tmp_path}/table"
    with pytest.raises(StreamingQueryException):
        main(watch_command.split())
    main(f"{watch_command} --skip-damaged --output {tmp_path}/health".split())
    main(f"damaged --calls {tmp_path}/calls --output {tmp_path}/list".split())
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/health"), F.max("calls")
    ) == [(2,)]
    assert collect_file_names(spark.read.parquet(f"{tmp_path}/list")) == ["log"]
