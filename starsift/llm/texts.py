"""Vectorized text processing on byte arrays, for use inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPACE = ord(" ")

# Intermediate arrays are several times larger than the input, so text is sliced to this size.
SLICE_BYTES = 1 << 20

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_translation_table(separators: Iterable[int], lower_case: bool = True) -> bytes:
    """Build a byte translation table that maps separators to spaces and, optionally, A-Z to a-z."""
    table = bytearray(range(256))
    for byte in separators:
        table[byte] = SPACE
    return bytes(table.lower() if lower_case else table)


WHITE_SPACE = b" \t\n\v\f\r"
WHITE_SPACE_TABLE = make_translation_table(WHITE_SPACE)
PUNCTUATION_TABLE = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored contiguously in `data`, each followed by one space.

    Word `i` starts at `offsets[i]`, and text `t` has the words `bounds[t]` to `bounds[t + 1] - 1`.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> "Words":
        """Tokenize texts using a table from `make_translation_table`. A null text has no words."""
        binary_texts = texts.cast(pa.binary()).fill_null(b"")
        raw, text_offsets = unpack_binary(
            pc.binary_join_element_wise(binary_texts, b"", b" ")
        )
        translated = np.frombuffer(raw.tobytes().translate(table), np.uint8)
        in_word = translated != SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        data = translated[in_word | is_word_end]
        offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data, offsets, np.searchsorted(np.flatnonzero(is_word_end), text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def spellings(self) -> pa.Array:
        """Return each word as a binary value."""
        return pack_binary(
            self.data[self.data != SPACE], self.offsets - np.arange(len(self.offsets))
        )

    def phrases(self, word_indices: np.ndarray, n_words: np.ndarray | int) -> pa.Array:
        """Return the n-grams that start at the given word indices, including their spaces."""
        starts = self.offsets[word_indices]
        lengths = self.offsets[word_indices + n_words] - starts
        return pack_binary(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first `prefix_bytes`, to 64 bits by summing 8-byte chunk hashes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(bytes_left, 8)).view(np.uint64)
            return mix64(
                (windows[starts] << excess_bits)
                + bytes_left.view(np.uint64) * _HASH_MULTIPLIER
            )

        starts = self.offsets[:-1]
        lengths = (np.diff(self.offsets) - 1).clip(1, prefix_bytes)
        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        np.add.at(
            hashes,
            indices,
            hash_chunks(starts[indices] + offsets, lengths[indices] - offsets),
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    # The shifts and multipliers of the SplitMix64 generator's output function.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each `n` from 1 to `max_n` with the hash of the n-gram starting at every position."""
    rolling_hashes = hashes
    for n in range(1, max_n + 1):
        yield n, rolling_hashes
        rolling_hashes = rolling_hashes[:-1] * _HASH_MULTIPLIER + hashes[n:]


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of `values` between consecutive offsets into one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Invert `pack_binary` for a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive bounds. The segments must cover all rows."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(bounds) > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each of about `target_bytes` plus at most one text."""
    byte_offsets = unpack_binary(texts)[1][:-1] + np.arange(len(texts))
    starts = np.flatnonzero(np.diff(byte_offsets // target_bytes, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about `target_bytes` of `text`, with row indices that fit in 16 bits."""
    for batch in batches:
        for chunk in (
            batch.slice(start, 1 << 16) for start in range(0, len(batch), 1 << 16)
        ):
            yield from (chunk[span] for span in slices(chunk["text"], target_bytes))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by `key` to about `target_bytes`, never splitting a group."""

    def concat_batches(chunks: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return (
            pa.Table.from_batches(chunks).combine_chunks().to_batches()
            if chunks
            else []
        )

    buffered = []
    for batch in filter(len, batches):
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if (
            last_group_start
            and sum(chunk.nbytes for chunk in [*buffered, batch]) >= target_bytes
        ):
            yield from concat_batches([*buffered, batch[:last_group_start]])
            buffered, batch = [], batch[last_group_start:]
        buffered.append(batch)
    yield from concat_batches(buffered)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the final end index."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into lists by `parent_indices`, which must be in ascending order."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build a text UDF that calls `make_transform` once per task and runs its result per slice."""

    @arrow_udf(return_type)
    def transform_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            yield from (transform(texts[span]) for span in slices(texts, slice_bytes))

    # Spark would otherwise inline the UDF into every filter on its result and evaluate it twice.
    return transform_texts.asNondeterministic()
