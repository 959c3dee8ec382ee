"""Find word pairs at edit distance one in sorted lists, within a single task.

Each word is compared with every later word in its list using an edit distance matrix with one row
per character of the later word. Only the three-cell band around the diagonal can be one or less, so
a row stores just those cells, each 0, 1 or `DISTANCE_CAP`. Adjacent words in a sorted list share a
prefix, so the rows for that prefix are reused. Once a whole row reaches `DISTANCE_CAP`, every word
with that prefix is pruned.

The scan is vectorized across all words, each tracking its own candidate and prefix depth.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.texts import lengths_to_offsets, run_bounds

DISTANCE_CAP = 2

# NUL padding between words, so that a band can extend past either end of a word.
_GAP = 3


def _next_band(
    previous: tuple[int, ...], mismatches: tuple[int, ...]
) -> tuple[int, ...]:
    """Compute the next band from the previous one and its three columns' character mismatches."""
    left = min(previous[0] + mismatches[0], previous[1] + 1, DISTANCE_CAP)
    middle = min(previous[1] + mismatches[1], previous[2] + 1, left + 1, DISTANCE_CAP)
    return left, middle, min(previous[2] + mismatches[2], middle + 1, DISTANCE_CAP)


# There are only 27 bands, so each row is stored as a state index and transitions are precomputed.
_BANDS = list(product(range(DISTANCE_CAP + 1), repeat=3))
_FIRST_ROW = _BANDS.index((DISTANCE_CAP, 0, 1))
_HOPELESS = _BANDS.index((DISTANCE_CAP, DISTANCE_CAP, DISTANCE_CAP))
_BAND_TRANSITIONS = np.array(
    [
        _BANDS.index(_next_band(*args))
        for args in product(_BANDS, product((0, 1), repeat=3))
    ],
    np.uint8,
)


class SortedWordLists:
    """Concatenated lists of distinct, NUL-free words, each list sorted by code point.

    `shared[i]` is the length of the longest common prefix of word `i` and the previous word, or -1
    at the start of a list and after the last word.
    """

    def __init__(self, words: pa.Array, is_list_start: np.ndarray):
        padded = ("\0" * _GAP).join(["", *words.to_pylist(), ""])
        self._letters = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        self._lengths = pc.utf8_length(words).to_numpy()
        self._starts = lengths_to_offsets(self._lengths + _GAP) + _GAP
        self.shared = np.append(np.where(is_list_start, -1, 0), -1)
        # Skip pointers: for each character, the next word without the prefix that ends there.
        next_word = np.repeat(np.arange(len(words)) + 1, self._lengths + _GAP)
        self._skips = np.pad(next_word, (_GAP, 0))
        matching, depth = np.flatnonzero(self.shared == 0), 0
        while len(matching):
            current, previous = (
                self._letters[self._starts[matching - n] + depth] for n in (0, 1)
            )
            matching = matching[(current == previous) & (current > 0)]
            runs = run_bounds(matching - np.arange(len(matching)))
            run_ends = np.repeat(matching[runs[1:] - 1] + 1, np.diff(runs))
            self._skips[self._starts[matching - 1] + depth] = run_ends
            self.shared[matching] = depth = depth + 1

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (earlier, later) index arrays of words in the same list at edit distance one."""
        chars = self._letters
        starts = self._starts
        lengths = self._lengths
        # Matrix rows align with a word's characters: the row for prefix length `n` is at `start + n`.
        states = np.full(len(chars), _FIRST_ROW, np.uint8)
        bands = np.array(_BANDS)
        word = np.flatnonzero(self.shared[1:] >= 0)
        candidate, depth = word + 1, np.zeros_like(word)
        while len(word):
            word_pos = starts[word] + depth
            candidate_pos = starts[candidate] + depth
            transition = states[word_pos]
            char = chars[candidate_pos]
            for column in (word_pos - 1, word_pos, word_pos + 1):
                transition = 2 * transition + (chars[column] != char)
            states[word_pos + 1] = state = _BAND_TRANSITIONS[transition]
            depth += 1
            is_pruned = state == _HOPELESS
            at_end = depth == lengths[candidate]

            completed = np.flatnonzero(at_end & ~is_pruned)
            length_diff = lengths[word[completed]] - depth[completed]
            distances = bands[state[completed], length_diff.clip(-1, 1) + 1]
            matches = completed[(abs(length_diff) <= 1) & (distances == 1)]
            yield word[matches], candidate[matches]

            candidate = np.where(
                is_pruned, self._skips[candidate_pos], candidate + at_end
            )
            depth = np.where(is_pruned | at_end, self.shared[candidate], depth)
            is_active = depth >= 0
            word = word[is_active]
            candidate = candidate[is_active]
            depth = depth[is_active]
