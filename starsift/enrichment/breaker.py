"""Circuit breaker that stops calls to an unresponsive model."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsift.enrichment.dialogues import Replies
from starsift.enrichment.model import Model, Responder, get_prior_call_counts


class CircuitBreaker(Model):
    """Model wrapper that stops a Spark task's calls after `max_failures` consecutive failures.

    Once the circuit opens, the task's in-progress dialogues stop early and the rest make no calls.
    Previously attempted reviews are processed last so that persistent failures can't starve others.
    """

    def __init__(self, model: Model, max_failures: int):
        if max_failures < 1:
            raise ValueError("max_failures must be at least 1.")
        self._model = model
        self._max_failures = max_failures
        self.threads = model.threads
        self.rows_per_save = model.rows_per_save

    def prepare(self, reviews: DataFrame, tasks: Sequence[str]) -> DataFrame:
        prior_calls = sum(get_prior_call_counts(reviews, tasks).values(), lit(0.0))
        return self._model.prepare(reviews, tasks).sortWithinPartitions(prior_calls)

    def opener(self) -> Callable[[], Responder]:
        responder_factory = self._model.opener()
        max_failures = self._max_failures
        return lambda: _CircuitState(responder_factory(), max_failures).replies


class _CircuitState:
    """Consecutive failure count shared by a Spark task's threads. An open circuit never resets."""

    def __init__(self, responder: Responder, max_failures: int):
        self._respond = responder
        self._max_failures = max_failures
        self._failures, self._lock = 0, threading.Lock()

    def replies(self, prompt: str, context: object) -> Replies:
        if self._failures == self._max_failures:
            return
        for reply in self._respond(prompt, context):
            with self._lock:
                if self._failures < self._max_failures:
                    self._failures = self._failures + 1 if reply is None else 0
            yield reply
            if self._failures == self._max_failures:
                return
