"""Count word frequencies across a corpus."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.llm.texts import slices

# Tasks pre-aggregate word counts over this many bytes of text before emitting them.
_COUNTING_BYTES = 32 << 20


def count_words(docs: DataFrame, tokenize: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Return each binary `word` that `tokenize` extracts from the `text` column and its `count`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in (
                batch["text"][span] for span in slices(batch["text"], _COUNTING_BYTES)
            ):
                words = pa.chunked_array(
                    [tokenize(texts[span]) for span in slices(texts)]
                )
                yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_batches, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
