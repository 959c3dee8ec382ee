"""Retry and reply validation logic for the model calls made for a single review.

A dialogue consumes an iterator that makes one model call per item and yields `None` on failure.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from starsift.enrichment.prompts import TOPIC, TRANSLATE
from starsift.vocabulary import TOPIC_FALLBACK, TRANSLATION_FALLBACK, TRANSLATION_FORMAT

# Maximum number of failed calls in one pass of a dialogue.
MAX_FAILURES = 5

Replies = Iterator[str | None]

_VALID_TRANSLATION = re.compile(TRANSLATION_FORMAT)


class Outcome(NamedTuple):
    """Result of a dialogue: the final reply, the call count, and whether a repair pass ran.

    `cut_short` is true if the reply iterator was exhausted before the dialogue completed.
    """

    reply: str | None
    calls: int
    repaired: bool = False
    cut_short: bool = False


class Dialogue(NamedTuple):
    """An enrichment task and its reply handler."""

    task: str
    hold: Callable[[Replies], Outcome]


def _ask_with_retries(
    replies: Replies, fallback: str | None, pattern: re.Pattern | None = None
) -> Outcome:
    """Retry until a valid reply or `MAX_FAILURES` failures. Return the last reply or `fallback`."""
    last_reply, calls, failures = fallback, 0, 0
    for calls, reply in enumerate(replies, start=1):
        if reply is None:
            failures += 1
            if failures == MAX_FAILURES:
                return Outcome(last_reply, calls)
        elif pattern is None or pattern.fullmatch(reply):
            return Outcome(reply, calls)
        else:
            last_reply = reply
    return Outcome(last_reply, calls, cut_short=True)


def _label(replies: Replies, fallback: str | None = TOPIC_FALLBACK) -> Outcome:
    return _ask_with_retries(replies, fallback)


def _repair(replies: Replies, fallback: str | None = TRANSLATION_FALLBACK) -> Outcome:
    return _ask_with_retries(replies, fallback, _VALID_TRANSLATION)


def _translate(
    replies: Replies, fallback: str | None = TRANSLATION_FALLBACK
) -> Outcome:
    first_pass = _ask_with_retries(replies, fallback)
    if first_pass.reply is None or _VALID_TRANSLATION.fullmatch(first_pass.reply):
        return first_pass
    repair_pass = _repair(replies, fallback)
    return repair_pass._replace(
        calls=first_pass.calls + repair_pass.calls, repaired=True
    )


LABELLING = Dialogue(TOPIC, _label)
TRANSLATION = Dialogue(TRANSLATE, _translate)
TRANSLATION_REPAIR = Dialogue(TRANSLATE, _repair)

# Variants whose reply is `None` instead of a fallback when a pass gets no response.
REPAIR_WITHOUT_FALLBACK = Dialogue(TRANSLATE, partial(_repair, fallback=None))
WITHOUT_FALLBACKS = (
    Dialogue(TRANSLATE, partial(_translate, fallback=None)),
    Dialogue(TOPIC, partial(_label, fallback=None)),
)
