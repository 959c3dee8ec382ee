"""A Bloom filter over stored reviews that identifies fetched reviews that are definitely new."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    call_function,
    col,
    count_distinct,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from starsift.sources.schemas import LONG, schema
from starsift.sources.tables import PartitionedTable
from starsift.vocabulary import REVIEW_KEY

# Reviews per 64-bit word when the first layer is full, and bits set per review. These give a false
# positive rate of about 0.4%. Later layers are sparser to keep the combined rate near 1%.
REVIEWS_PER_WORD = 4
BITS_PER_REVIEW = 6

_FILTER_WORD_SCHEMA = schema(word_no=LONG, bits=LONG, capacity=LONG, filled=LONG)


class _BloomLayer(NamedTuple):
    part: int
    capacity: int
    filled: int

    def place(self) -> list[Column]:
        """Return columns for this layer's number and a review's word index and bitmask in it."""
        word_count = math.ceil(
            max(1, self.capacity) * (1 + self.part / 4) / REVIEWS_PER_WORD
        )
        word_index = pmod(xxhash64(lit(self.part), *REVIEW_KEY), lit(word_count))
        key_hash = xxhash64(lit(~self.part), *REVIEW_KEY)
        mask = lit(0)
        for i in range(BITS_PER_REVIEW):
            position = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast(LONG), position)
            )
        return [
            lit(self.part).alias("part"),
            word_index.alias("word_no"),
            mask.alias("marks"),
        ]


class KnownReviewFilter:
    """A blocked Bloom filter that scales by adding layers, stored as a table of 64-bit words.

    All bits for a review fall in one word, so building takes a single aggregation and probing a
    single join. The filter never has to fit on one machine.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._words = PartitionedTable(spark, path, _FILTER_WORD_SCHEMA)

    def build(self, stored_df: DataFrame) -> None:
        """Rebuild the filter as a single layer sized for 1.5 times the stored row count."""
        row_count = stored_df.count()
        layer = _BloomLayer(0, row_count + row_count // 2, row_count)
        self._save(layer, stored_df.select(layer.place()), {0, *self._words.parts()})

    def add(self, reviews_df: DataFrame) -> None:
        """Add newly stored reviews to the last layer, or to a new, larger one if they don't fit."""
        if not (layers := self._layers()):
            return self.build(reviews_df)
        row_count = reviews_df.count()
        last_layer = layers[-1]
        layer = last_layer._replace(filled=last_layer.filled + row_count)
        if layer.filled > layer.capacity:
            layer = _BloomLayer(
                last_layer.part + 1, 2 * max(row_count, last_layer.capacity), row_count
            )
        existing_df = self._words.read([layer.part]).select("part", "word_no", "bits")
        self._save(
            layer, reviews_df.select(layer.place()).union(existing_df), {layer.part}
        )

    def screen(self, feed_df: DataFrame) -> DataFrame:
        """Return one row per fetched review. If `maybe_known` is false, it is definitely new."""
        probes = [
            struct(layer.place()) for layer in self._layers() or [_BloomLayer(0, 0, 0)]
        ]
        all_bits_set = col("bits").bitwiseAND(col("marks")).eqNullSafe(col("marks"))
        return (
            feed_df.groupBy("app_id", "review_id")
            .agg(count_distinct("record_id").alias("records"))
            .select("*", inline(array(probes)))
            .join(self._words.read(), ["part", "word_no"], "left")
            .groupBy("app_id", "review_id", "records")
            .agg(bool_or(all_bits_set).alias("maybe_known"))
        )

    def _save(
        self, layer: _BloomLayer, masks_df: DataFrame, partitions_to_replace: set[int]
    ) -> None:
        words_df = masks_df.groupBy("part", "word_no").agg(
            bit_or("marks").alias("bits")
        )
        metadata_cols = {"capacity": lit(layer.capacity), "filled": lit(layer.filled)}
        self._words.replace(partitions_to_replace, words_df.withColumns(metadata_cols))

    def _layers(self) -> list[_BloomLayer]:
        layer_dfs = (self._words.read([partition]) for partition in self._words.parts())
        first_rows = (
            layer_df.select(*_BloomLayer._fields).first() for layer_df in layer_dfs
        )
        return [_BloomLayer(*row) for row in first_rows if row]
