"""Top-k retrieval for one query on one shard, using hybrid evaluation (Fontoura et al., 2011).

Short posting lists are scored term-at-a-time. Their accumulators then act as one more list, bounded
by the largest sum, in a document-at-a-time pass. That pass prunes with MaxScore (Turtle and Flood,
1995): lists whose combined upper bounds are below the score threshold are non-essential. They
generate no candidates, and are probed only while a candidate can still reach the threshold.
"""

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_EXHAUSTED = 1 << 62


class PostingList(NamedTuple):
    """Document numbers in ascending order, with the score contribution for each."""

    documents: np.ndarray
    scores: np.ndarray


class _Cursor:
    """A forward-only cursor over a posting list. `bound` is the list's maximum score."""

    def __init__(self, postings: PostingList):
        self._documents = postings.documents.data
        self._scores = postings.scores.data
        self._place, self.document = 0, self._documents[0]
        self.bound = int(postings.scores.max())

    def take(self, document: int) -> int:
        """Advance past `document` and return its score in this list, or zero if it is absent."""
        if document < self.document:
            return 0
        documents = self._documents
        position = self._place = bisect_left(documents, document + 1, self._place)
        self.document = documents[position] if position < len(documents) else _EXHAUSTED
        return self._scores[position - 1] if documents[position - 1] == document else 0


def top_k_documents(
    lists: Sequence[PostingList],
    n_documents: int,
    k: int,
    max_short_length: int,
    least: int = 1,
) -> list[tuple[int, int]]:
    """Return up to `k` top (score, document) pairs with score >= `least`. Earlier documents win ties."""
    long_lists = [
        postings for postings in lists if len(postings.documents) > max_short_length
    ]
    accumulators = _accumulate_scores(
        [p for p in lists if len(p.documents) <= max_short_length], n_documents
    )
    if len(accumulators.documents) >= k:
        # Scores only increase, so the k-th largest partial score is a lower bound for the top k.
        least = max(least, int(np.partition(accumulators.scores, -k)[-k]))
    cursors = [
        _Cursor(postings)
        for postings in [accumulators, *long_lists]
        if len(postings.documents)
    ]
    cursors.sort(key=lambda cursor: cursor.bound)
    cum_bounds = list(accumulate(cursor.bound for cursor in cursors))
    heap = []
    while essential := cursors[(n_nonessential := bisect_left(cum_bounds, least)) :]:
        document = min([cursor.document for cursor in essential])
        if document == _EXHAUSTED:
            break
        score = sum([cursor.take(document) for cursor in essential])
        while n_nonessential and score + cum_bounds[n_nonessential - 1] >= least:
            n_nonessential -= 1
            score += cursors[n_nonessential].take(document)
        if score >= least:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -document)
            )
            least = heap[0][0] + 1 if len(heap) == k else least
    return [(score, -negated_document) for score, negated_document in heap]


def _accumulate_scores(lists: Sequence[PostingList], n_documents: int) -> PostingList:
    totals = np.zeros(n_documents, np.int64)
    for documents, scores in lists:
        totals[documents] += scores
    matched_documents = np.flatnonzero(totals)
    return PostingList(matched_documents, totals[matched_documents])
