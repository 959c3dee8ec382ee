"""Find the most frequent phrases in complaints."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

from starsift.functions.labels import is_low_score
from starsift.functions.text import phrase, word_ngrams, words

# A frequent-items sketch tracking m items overcounts by at most this factor * total count / m.
_SKETCH_ERROR_FACTOR = 3.5

# Per-task sketches are merged in this many groups first, so no task has to merge them all.
_MERGE_GROUPS = 256


def frequent_phrases(
    reviews: DataFrame,
    length: int = 3,
    min_share: float = 0.001,
    max_error: float = 0.0002,
) -> DataFrame:
    """Return complaint phrases with at least `min_share` of all occurrences, with estimated counts.

    Counts are overestimated by at most `max_error` of all occurrences, so phrases within that
    margin of the threshold may also be returned. Tasks exchange fixed-size sketches, so the long
    tail is never shuffled.
    """
    max_items_tracked = lit(math.ceil(_SKETCH_ERROR_FACTOR / max_error))
    top_k = lit(math.ceil(1 / (min_share - max_error)))
    occurrences = (
        reviews.filter(is_low_score(col("score")))
        .select(words(col("content_original")).alias("words"))
        .select(explode(word_ngrams(col("words"), length)).alias("run"))
        .select(phrase(col("run"), length).alias("phrase"))
    )
    sketches = occurrences.groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS))).agg(
        call_function(
            "approx_top_k_accumulate", col("phrase"), max_items_tracked
        ).alias("sketch"),
        count("*").alias("total_phrases"),
    )
    # Group by a constant so that empty input yields no rows instead of an unusable sketch.
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total_phrases").alias("total_phrases"),
    )
    top_phrases = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    return merged.select(
        top_phrases.alias("phrase", "count_estimate"), "total_phrases"
    ).filter(col("count_estimate") / col("total_phrases") >= min_share)
