"""Prompt construction and validation of model replies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, inline, lit, struct, when

from starsift.functions.labels import is_low_score, extract_topic
from starsift.functions.missing import encode_missing
from starsift.functions.text import is_valid_translation
from starsift.sources.schemas import TEXT, schema
from starsift.vocabulary import TOPICS, TRANSLATION_FALLBACK

TRANSLATE, TOPIC = "translate", "topic"

_INSTRUCTIONS = {
    TRANSLATE: (
        "Translate the app review below from Indonesian to English. Answer with nothing but "
        f"[EN: your translation], or with {TRANSLATION_FALLBACK} if it has no English rendering."
    ),
    TOPIC: (
        "Decide what the app review below is mainly about. The choices are "
        f"{', '.join(TOPICS)}. Answer with nothing but [Topic: your choice]."
    ),
}

MODEL_REQUEST_SCHEMA = schema(
    app_id=TEXT, review_id=TEXT, task=TEXT, review_text=TEXT, prompt=TEXT
)


def build_prompt(text: Column, task: str) -> Column:
    """Combine the task instruction with the full quoted review. Null text is sent as `empty`."""
    prefix = lit(f'{_INSTRUCTIONS[task]}\nReview: "')
    return concat(prefix, encode_missing(text), lit('"'))


def is_usable_reply(task: Column, reply: Column) -> Column:
    """Return whether the reply is valid for its task; false for a failed call (null reply)."""
    has_topic = extract_topic(reply).isNotNull()
    is_usable = when(task == TRANSLATE, is_valid_translation(reply)).otherwise(
        has_topic
    )
    return reply.isNotNull() & is_usable


def model_requests(reviews: DataFrame) -> DataFrame:
    """Build one request per task for each low-score review."""
    text = col("content_original")
    requests = [
        struct(lit(task).alias("task"), build_prompt(text, task).alias("prompt"))
        for task in _INSTRUCTIONS
    ]
    return (
        reviews.filter(is_low_score(col("score")))
        .select(
            "*", encode_missing(text).alias("review_text"), inline(array(*requests))
        )
        .select(*MODEL_REQUEST_SCHEMA.names)
    )


def write_model_requests(reviews: DataFrame, path: str) -> None:
    """Write the reviews' requests to a new folder as JSON Lines, for a model's batch API."""
    model_requests(reviews).write.json(path)


def read_model_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the requests written by `write_model_requests`."""
    return spark.read.schema(MODEL_REQUEST_SCHEMA).json(path, mode="FAILFAST")
