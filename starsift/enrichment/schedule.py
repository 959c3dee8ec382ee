"""Exponential backoff for reviews that keep failing while the model is available.

Some texts always fail, such as those rejected by a content filter. If every run retried them all,
its cost would scale with the store's history rather than with the number of new reviews.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, least, lit, when, zeroifnull

from starsift.sources.schemas import INT, LONG

# Retry state columns for a table of pending rows. `due_at` is in Unix epoch seconds.
SCHEDULE_FIELDS = {"misses": INT, "due_at": LONG}


@dataclass(frozen=True)
class RetrySchedule:
    """Backoff policy: the delay starts at `first_wait` and doubles with each further miss.

    A miss is an attempt that leaves the row pending, in a run where the model returned at least one
    reply, so runs during an outage add no delay. Rows are retried indefinitely, with the delay
    capped at `longest_wait`.
    """

    first_wait: timedelta = timedelta(hours=1)
    longest_wait: timedelta = timedelta(days=30)
    clock: Callable[[], float] = time.time

    def __post_init__(self):
        if not timedelta(0) <= self.first_wait <= self.longest_wait:
            raise ValueError("first_wait must lie between zero and longest_wait.")

    def due(self, df: DataFrame) -> DataFrame:
        """Return the rows that are due for an attempt."""
        return df.filter(isnull("due_at") | (col("due_at") <= self.clock()))

    def postpone(self, df: DataFrame, is_miss: Column) -> DataFrame:
        """Increment `misses` and reschedule `due_at` for the rows matching `is_miss`."""
        misses = zeroifnull("misses")
        backoff_seconds = self.first_wait.total_seconds() * F.pow(
            lit(2), least(misses, lit(64))
        )
        due_at = self.clock() + least(
            backoff_seconds, lit(self.longest_wait.total_seconds())
        )
        return df.withColumns(
            {
                "misses": when(is_miss, misses + 1).otherwise(misses),
                "due_at": when(is_miss, floor(due_at)).otherwise(col("due_at")),
            }
        )
