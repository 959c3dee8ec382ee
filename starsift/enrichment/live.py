"""Concurrent, rate-limited calls to a live model from Spark executors."""

import json
import logging
import os
import threading
import time
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsift.enrichment.dialogues import Replies
from starsift.enrichment.model import Model, Responder

Client = Callable[[str], str]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LiveModel(Model):
    """Model backed by a client that `connect` creates once per Spark task.

    At most `workers * threads` calls are in flight, and `calls_per_second` limits the overall rate.
    A call that raises counts as a failure. Retries use exponential backoff, starting at
    `backoff_seconds` and doubling with each consecutive failure.

    Malformed replies are retried indefinitely unless `max_asks` caps the attempts per prompt. Rows
    that reach the cap are flagged `cut_short`. Jobs checkpoint replies about every `rows_per_save`
    rows, which bounds the number of rows billed twice after an interruption.
    """

    connect: Callable[[], Client]
    workers: int = 8
    threads: int = 4
    calls_per_second: float | None = None
    backoff_seconds: float = 1.0
    max_asks: int | None = None
    rows_per_save: int = 10_000

    def prepare(self, reviews: DataFrame, tasks: Sequence[str]) -> DataFrame:
        null_context_cols = {
            f"context_{task}": lit(None).cast("string") for task in tasks
        }
        return reviews.repartition(self.workers).withColumns(null_context_cols)

    def opener(self) -> Callable[[], Responder]:
        return self._open

    def _open(self) -> Responder:
        client = self.connect()
        rate_limiter = _RateLimiter(
            self.workers / self.calls_per_second if self.calls_per_second else 0.0
        )

        def iter_replies(prompt: str, _context: object) -> Replies:
            backoff = 0.0
            for _ in islice(count(), self.max_asks):
                if backoff:
                    time.sleep(backoff)
                rate_limiter.wait()
                reply = _try_call(client, prompt)
                backoff = (
                    max(2 * backoff, self.backoff_seconds) if reply is None else 0.0
                )
                yield reply

        return iter_replies


def _try_call(client: Client, prompt: str) -> str | None:
    try:
        # Encoding rejects non-string replies and replaces lone surrogates, which can't be stored.
        return client(prompt).encode(errors="replace").decode()
    except Exception as error:
        log.warning("A model call failed: %r", error)
        return None


class _RateLimiter:
    """Enforces a minimum interval between calls across a Spark task's threads."""

    def __init__(self, interval_seconds: float):
        self._seconds_apart = interval_seconds
        self._next_turn = 0.0
        self._lock = threading.Lock()

    def wait(self) -> None:
        with self._lock:
            now = time.monotonic()
            scheduled_at = max(now, self._next_turn)
            self._next_turn = scheduled_at + self._seconds_apart
        if scheduled_at > now:
            time.sleep(scheduled_at - now)


@dataclass(frozen=True)
class ChatEndpoint:
    """Client factory for any chat-completions-compatible API, used as `LiveModel.connect`.

    `key_variable` names the executor environment variable that holds the API key, so the key
    itself never appears in query plans or logs. `send` performs the HTTP request.
    """

    url: str
    model_name: str
    key_variable: str | None = None
    timeout_seconds: float = 60.0
    send: Callable = urllib.request.urlopen

    def __call__(self) -> Client:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"

        def request_completion(prompt: str) -> str:
            body = {
                "model": self.model_name,
                "messages": [{"role": "user", "content": prompt}],
            }
            request = urllib.request.Request(
                self.url, json.dumps(body).encode(), headers
            )
            with self.send(request, timeout=self.timeout_seconds) as response:
                return json.load(response)["choices"][0]["message"]["content"]

        return request_completion
