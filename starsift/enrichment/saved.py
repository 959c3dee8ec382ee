"""Incremental caching of paid model replies, so that a restarted job does not repeat the calls."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sha2, struct, to_json, when, xxhash64

from starsift.enrichment.enrich import enrich
from starsift.enrichment.model import Model
from starsift.functions.labels import is_low_score
from starsift.operators.joins import skew_join
from starsift.operators.lineage import materialize
from starsift.sources.schemas import FLAG, TEXT, empty_table, schema
from starsift.sources.tables import KeyedTable
from starsift.vocabulary import REVIEW_KEY

_CACHED_REPLY_SCHEMA = schema(
    question=TEXT, content_english=TEXT, topic=TEXT, cut_short=FLAG
)

# Rows that match on these columns produce the same model request.
QUESTION_KEY_COLUMNS = (*REVIEW_KEY, "content_original")


def question_digest() -> Column:
    """Return the SHA-256 cache key for a low-score review, or null for any other review."""
    return when(
        is_low_score(col("score")), sha2(to_json(struct(*QUESTION_KEY_COLUMNS)), 256)
    )


class ReplyCache:
    """Caches model replies until their reviews are stored. Caches nothing without a model."""

    def __init__(self, spark: SparkSession, path: str, model: Model | None):
        self._spark, self._model = spark, model
        self._table = KeyedTable(spark, path, _CACHED_REPLY_SCHEMA, ["question"])

    def enrich(self, reviews: DataFrame) -> DataFrame:
        """Like `enrich`, but query a paid model once per review and text, caching each batch."""
        if self._model is None:
            return reviews
        if self._model.rows_per_save is None:
            return enrich(reviews, self._model)
        reviews = reviews.drop(*_CACHED_REPLY_SCHEMA.names).withColumn(
            "question", question_digest()
        )
        reviews = materialize(reviews)
        cache_misses = (
            reviews.dropna(subset="question")
            .groupBy("question", *QUESTION_KEY_COLUMNS)
            .agg(F.min("score").alias("score"))
            .join(self._table.read(), "question", "left_anti")
        )
        for batch in split_into_batches(
            cache_misses, self._model.rows_per_save, "question"
        ):
            self._table.merge(enrich(batch, self._model))
        return skew_join(reviews, self._table.read(), ["question"], "left").drop(
            "question"
        )

    def finish(self) -> None:
        """Clear the cache. Call this once the reviews are stored with their replies."""
        if self._table.exists():
            self._table.replace(empty_table(self._spark, _CACHED_REPLY_SCHEMA))
            self._table.retire(grace=0)


def split_into_batches(
    rows: DataFrame, size: int | None, id_column: str
) -> Iterator[DataFrame]:
    """Yield batches of about `size` rows by hashing a unique ID, or one batch if there is no size."""
    num_batches = math.ceil(rows.count() / size) if size else 1
    if num_batches == 1:
        yield rows
    elif num_batches > 1:
        batch_id = pmod(xxhash64(id_column), lit(num_batches))
        partitioned = rows.withColumn("portion", batch_id).hint("rebalance", "portion")
        materialized = materialize(partitioned, partition_by=["portion"])
        yield from (
            materialized.filter(col("portion") == n).drop("portion")
            for n in range(num_batches)
        )
