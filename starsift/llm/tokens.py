"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from starsift.llm.texts import (
    SPACE,
    lengths_to_offsets,
    pack_binary,
    slices,
    make_text_udf,
    unpack_binary,
)

# Words are deduplicated within this many bytes of text, so each is encoded only once.
SHARING_BYTES = 32 << 20
# The library allocates about 100 bytes per token, so keep the input to each call small.
_CALL_BYTES = 16 << 10

_ASCII_NON_LETTER = np.array(
    [byte < 0x80 and not chr(byte).isalpha() for byte in range(256)]
)
_VISIBLE_ASCII = np.array([SPACE < byte < 0x7F for byte in range(256)])


@dataclass(frozen=True)
class TextEncoder:
    """A broadcast tokenizer and its end-of-document token id."""

    definition: Broadcast
    n_ids: int
    end_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> "TextEncoder":
        """Load a tokenizer's JSON file, which only needs to exist on the driver."""
        definition = Path(path).read_text("utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), max_id + 1, end_id)

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian type that holds every id."""
        return np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")

    def ids(self, text: Column | str) -> Column:
        """Return the text's token ids and the end id, packed as `dtype`. Null is treated as empty.

        The ids match `Tokenizer.encode(text, add_special_tokens=False)` and are never truncated.
        """
        return make_text_udf(self.for_task, "binary", SHARING_BYTES)(
            make_valid_utf8(text)
        )

    def for_task(self) -> Callable[[pa.Array], pa.Array]:
        """Return a task-side equivalent of `ids` for Arrow arrays of valid UTF-8 text."""
        return _TaskEncoder(self).encode


class _TaskEncoder:
    def __init__(self, encoder: TextEncoder):
        self.dtype = encoder.dtype
        self.end_id = encoder.end_id
        self.tokenizer = Tokenizer.from_str(encoder.definition.value)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.byte_level = _is_plain_byte_level(self.tokenizer)
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        # A byte-level token's string has one character per byte.
        tokens = map(self.tokenizer.id_to_token, range(encoder.n_ids))
        self.token_bytes = np.array(
            [len(token_str or "") for token_str in tokens], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.byte_level:
            return self._ended(self._whole(texts))
        encoded = self._ended(self._word_by_word(texts))
        # Added tokens, such as end-of-text, may span word boundaries, so re-encode those texts.
        for token in self.added:
            has_token = pc.match_substring(texts, token).fill_null(False)
            if has_token.true_count:
                reencoded = self._ended(self._whole(texts.filter(has_token)))
                encoded = pc.replace_with_mask(encoded, has_token, reencoded)
        return encoded

    def _ended(self, chunks: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
        return pa.concat_arrays(
            [
                pack_binary(
                    np.insert(ids, bounds[1:], self.end_id),
                    bounds + np.arange(len(bounds)),
                )
                for ids, bounds in chunks
            ]
        )

    def _whole(self, texts: pa.Array):
        for span in slices(texts, _CALL_BYTES):
            ids = self._call(texts[span].fill_null("").to_pylist())
            yield np.concatenate(ids), lengths_to_offsets(
                [len(sequence) for sequence in ids]
            )

    def _word_by_word(self, texts: pa.Array):
        words, bounds = zip(*(_pre_tokenize(texts[span]) for span in slices(texts)))
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        unique_words = dict_encoded.chunks[-1].dictionary.cast(pa.string())
        encoded = pa.concat_arrays(
            [
                self._each_word(unique_words[span])
                for span in slices(unique_words, _CALL_BYTES)
            ]
        )
        for chunk, text_bounds in zip(dict_encoded.chunks, bounds, strict=True):
            ids, offsets = unpack_binary(encoded.take(chunk.indices), self.dtype)
            yield ids, offsets[text_bounds]

    def _each_word(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        (ids,) = self._call([word_list], is_pretokenized=True)
        return pack_binary(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids]), unpack_binary(words)[1]
            ),
        )

    def _call(self, inputs: list, **options) -> list[np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        return [np.array(encoding.ids, self.dtype) for encoding in encodings]


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    expected_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        expected_config.items()
        <= json.loads(tokenizer.pre_tokenizer.__getstate__()).items()
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return independently encodable pre-tokens and the index at which each text starts.

    The byte-level regex always splits at the end of a run of letters, and around a single space or
    newline. Only one- and two-byte characters are classified here. No split is made around other
    characters, which affects performance but not the result.
    """
    data, text_offsets = unpack_binary(texts)
    splits = np.flatnonzero(_ASCII_NON_LETTER[data[2:-1]]) + 2
    lead, before, current, after = (data[splits + shift] for shift in (-2, -1, 0, 1))
    # U+00C0 to U+027F are all letters, except for the multiplication and division signs.
    after_accented = (
        (lead >= 0xC3) & (lead <= 0xC9) & (before != 0x97) & (before != 0xB7)
    )
    after_letter = after_accented | ((before < 0x80) & ~_ASCII_NON_LETTER[before])
    after_visible = _VISIBLE_ASCII[before] | (lead >= 0xC3)
    single_newline = (
        after_visible
        & (current == ord("\n"))
        & (_VISIBLE_ASCII[after] | (after == 0xC3))
    )
    is_safe = after_letter | (after_visible & (current == SPACE))
    splits = np.sort(
        np.concatenate([splits[is_safe], splits[single_newline] + 1, text_offsets]),
        kind="stable",
    )
    return pack_binary(data, splits), np.searchsorted(splits, text_offsets)
