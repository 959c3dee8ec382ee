"""A table of numbered batches, with in-place compaction of small batches into segments.

A segment contains a contiguous range of batches ending at the latest one, and is named after that
range. It is published with an atomic rename, after which reads use it instead of those batches.
The original batches are left in place, so compaction does not affect streaming readers.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from starsift import files
from starsift.operators.joins import union_all
from starsift.sources.landed import stream_landing_files
from starsift.sources.tables import SEQUENCE_FORMAT, BatchTable


class BatchRange(NamedTuple):
    """A folder covering the batches numbered `first` to `last`, inclusive."""

    first: int
    last: int
    name: str


def get_active_ranges[S: BatchRange](ranges: Iterable[S]) -> list[S]:
    """Return the ranges not superseded by a later one. The input must be in write order."""
    active = []
    for batch_range in ranges:
        while active and active[-1].first >= batch_range.first:
            active.pop()
        active.append(batch_range)
    return active


def find_compaction_start(sizes: Sequence[int], small_threshold: int = 0) -> int:
    """Return the index of the first part to compact, or the last index if there is nothing to do.

    `sizes` is ordered oldest first. A part is skipped if it exceeds both `small_threshold` and twice
    the total size of all later parts. This keeps the part count low and limits write amplification:
    a row is rewritten only when its part grows by half.
    """
    remaining_size = sum(sizes)
    for index, size in enumerate(sizes):
        remaining_size -= size
        if size <= max(small_threshold, 2 * remaining_size):
            return index
    return max(len(sizes) - 1, 0)


class CompactingTable(BatchTable):
    """A table whose batches are staged by label and published as `<number>-<label>`, starting at 1."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        segments_path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema, partition_by, options)
        self._segments = BatchTable(spark, segments_path, schema, partition_by, options)

    def name_for(self, label: str) -> str:
        return f"{SEQUENCE_FORMAT % (max((part.last for part in self._spans()), default=0) + 1)}-{label}"

    def parts(self) -> list[BatchRange]:
        """Return the active segments and uncompacted batches, oldest first, covering each row once."""
        return get_active_ranges(self._spans())

    def unmerged_labels(self) -> list[str]:
        """Return the labels of the batches that have not been compacted yet."""
        return [
            part.name.partition("-")[2]
            for part in self.parts()
            if part.first == part.last
        ]

    def read_parts(self, parts: Sequence[BatchRange]) -> DataFrame:
        """Read the given segments and batches."""
        df = self.read([part.name for part in parts if part.first == part.last])
        if segments := [part.name for part in parts if part.first < part.last]:
            df = df.unionByName(self._segments.read(segments))
        return df.drop("batch")

    def mergeable(self, small_bytes: int) -> dict[BatchRange, int]:
        """Return the compaction candidates and their sizes in bytes. Empty if no batch is new."""
        parts = self.parts()
        if not parts or parts[-1].first < parts[-1].last:
            return {}
        sizes = [
            files.get_folder_size(self.spark, self._folder_of(part)) for part in parts
        ]
        candidates = list(zip(parts, sizes))[
            find_compaction_start(sizes, small_bytes) :
        ]
        return dict(candidates) if len(candidates) > 1 else {}

    def merge(
        self, parts: Sequence[BatchRange], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the latest parts into one segment, validate its row count and publish it."""
        df = self.read_parts(parts)
        name = f"{SEQUENCE_FORMAT % parts[0].first}-{SEQUENCE_FORMAT % parts[-1].last}"
        with self._segments.stage(transform(df), name) as staged:
            staged.require_rows(df.count())
            staged.publish(name)

    def superseded(self) -> list[str]:
        """Return the folders that batch reads no longer use. Streams need them until they catch up."""
        ranges = self._spans()
        return [
            self._folder_of(part)
            for part in sorted(set(ranges) - set(get_active_ranges(ranges)))
        ]

    def stream(
        self, schema: StructType, start_marker_path: str | None = None
    ) -> DataFrame:
        """Stream each row exactly once, regardless of concurrent compaction.

        Given a dedicated folder as `start_marker_path`, a new stream starts from the segments active
        at that time, so their source batches need not exist. Otherwise it starts from the batches.
        """
        parent, _, name = self.path.rpartition("/")
        # Use a glob so that the folder need not exist before the first batch.
        batch_stream = stream_landing_files(self.spark, f"{parent}/{{{name}}}", schema)
        batch_number = regexp_extract("_metadata.file_path", r".*/batch=(\d+)", 1).cast(
            "long"
        )
        segment_streams = []
        for segment in (
            []
            if start_marker_path is None
            else self._starting_segments(start_marker_path)
        ):
            batch_stream = batch_stream.filter(
                ~batch_number.between(segment.first, segment.last)
            )
            # Use a glob so that the stream can restart after the folder is deleted.
            pattern = self._segments.folder(f"{{{segment.name}}}")
            segment_streams.append(stream_landing_files(self.spark, pattern, schema))
        return union_all([batch_stream, *segment_streams])

    def _starting_segments(self, marker_path: str) -> list[BatchRange]:
        if "segments" not in files.list_names(self.spark, marker_path):
            with files.own_folder(self.spark, f"{marker_path}/_staging") as staging:
                for part in self.parts():
                    if part.first < part.last:
                        files.make_folder(self.spark, f"{staging}/segments/{part.name}")
                self.own_folders.publish(
                    f"{staging}/segments", f"{marker_path}/segments"
                )
        return list(
            map(
                _parse_segment_range,
                files.list_names(self.spark, f"{marker_path}/segments"),
            )
        )

    def _spans(self) -> list[BatchRange]:
        batches = map(_parse_batch_range, self.batches())
        segments = map(_parse_segment_range, self._segments.batches())
        return sorted([*batches, *segments], key=lambda part: (part.last, -part.first))

    def _folder_of(self, part: BatchRange) -> str:
        return (self if part.first == part.last else self._segments).folder(part.name)


def _parse_batch_range(name: str) -> BatchRange:
    number, _, label = name.partition("-")
    if not (number.isdigit() and label):
        raise ValueError(
            f"Batch {name} is in an earlier layout; copy the rows into a new table."
        )
    return BatchRange(int(number), int(number), name)


def _parse_segment_range(name: str) -> BatchRange:
    return BatchRange(*map(int, name.split("-")), name)
