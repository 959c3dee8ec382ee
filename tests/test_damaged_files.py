"""Tests for ingesting Parquet fetch files, including deliberately corrupted ones."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.cli import main
from starsift.sources import schemas
from starsift.sources.fetch_files import FetchQuarantine
from starsift.sources.parquet_files import list_files, read_valid_files
from starsift.sources.store import ReviewStore
from tests.builders import make_arrow_table, write_landing_file, sighting
from tests.support import collect_sorted_rows

REASONS = [
    ("cut.parquet", "unreadable footer"),
    ("garbled-footer.parquet", "unreadable footer"),
    ("garbled-page.parquet", "unreadable rows"),
    ("mistyped.parquet", "unreadable rows"),
    ("page.parquet", "unreadable footer"),
]


def fetch(*review_ids):
    return make_arrow_table(schemas.FEED, map(sighting, review_ids))


def corrupt_file(path, offset, length):
    content = bytearray(path.read_bytes())
    content[offset : offset + length] = b"\xff" * length
    path.write_bytes(content)


@pytest.fixture
def feed(tmp_path):
    feed_dir = tmp_path / "feed"
    (feed_dir / "day [1]").mkdir(parents=True)
    pq.write_table(fetch("a", "b"), feed_dir / "sound.parquet")
    pq.write_table(fetch("c"), feed_dir / "day [1]" / "{odd} 100%.parquet")
    pq.write_table(fetch(), feed_dir / "empty.parquet")
    for name in ("cut", "garbled-footer", "garbled-page"):
        pq.write_table(fetch("x", "y"), feed_dir / f"{name}.parquet", row_group_size=1)
    (feed_dir / "cut.parquet").write_bytes(
        (feed_dir / "cut.parquet").read_bytes()[:-50]
    )
    footer = pq.read_metadata(feed_dir / "garbled-footer.parquet")
    corrupt_file(feed_dir / "garbled-footer.parquet", -8 - footer.serialized_size, 200)
    column_chunk = (
        pq.read_metadata(feed_dir / "garbled-page.parquet").row_group(1).column(0)
    )
    corrupt_file(feed_dir / "garbled-page.parquet", column_chunk.data_page_offset, 12)
    wrong_type_table = (
        fetch("z").drop_columns("score").append_column("score", pa.array(["five"]))
    )
    pq.write_table(wrong_type_table, feed_dir / "mistyped.parquet")
    (feed_dir / "page.parquet").write_text("<html>503</html>")
    write_landing_file(tmp_path / "calls", schemas.MODEL_CALL, [])
    return feed_dir


def run(spark, feed_dir, command):
    """Run a CLI command and return the concatenated stored IDs and quarantined (file, reason) pairs."""
    store_path = f"{feed_dir.parent}/store"
    main(
        f"{command} --feed {feed_dir} --store {store_path} --replay {feed_dir.parent}/calls".split()
    )
    quarantined = collect_sorted_rows(
        FetchQuarantine(spark, store_path).read(), "file", "reason"
    )
    stored_ids = "".join(
        review_id
        for (review_id,) in collect_sorted_rows(
            ReviewStore(spark, store_path).read(), "review_id"
        )
    )
    return stored_ids, [
        (file.rpartition("/")[2], reason) for file, reason in quarantined
    ]


def test_corrupt_files_are_quarantined_once_and_ingested_after_repair(spark, feed):
    assert run(spark, feed, "ingest --skip-damaged") == ("abc", REASONS)
    pq.write_table(fetch("x"), feed / "cut.parquet")
    assert run(spark, feed, "ingest --skip-damaged") == ("abcx", REASONS)


def test_failed_stream_resumes_when_skipping_corrupt_files(spark, feed):
    with pytest.raises(StreamingQueryException):
        run(spark, feed, "follow")
    assert run(spark, feed, "follow --skip-damaged") == ("abc", REASONS)
    pq.write_table(fetch("a", "d"), feed / "later.parquet")
    assert run(spark, feed, "follow --skip-damaged") == ("abcd", REASONS)


def test_empty_directory_yields_no_rows_or_corrupt_files(spark, tmp_path):
    valid_df, corrupt_files = read_valid_files(
        list_files(spark, str(tmp_path)), schemas.FEED
    )
    assert (
        valid_df.columns == schemas.FEED.names
        and valid_df.isEmpty()
        and not corrupt_files.size
    )
