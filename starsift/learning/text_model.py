"""A naive Bayes classifier over a review's unigrams and bigrams."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat

from starsift.functions.text import word_ngrams, words

# Terms are hashed into this many features. Total smoothing across them is equivalent to a few
# hundred reviews, so it doesn't dominate the counts of a small training set.
FEATURES = 2**18
SMOOTHING = 0.02


def train_text_model(examples: DataFrame, num_classes: int, path: str) -> None:
    """Train on reviews with a `label` in `[0, num_classes)` and save the model to a new directory.

    Training takes one pass over the texts. Bigrams distinguish "tidak bagus" from "bagus".
    """
    # Add one empty example per class so classes without training data stay in the model.
    placeholders = examples.sparkSession.range(num_classes, numPartitions=1).select(
        array().cast("array<string>").alias("terms"), col("id").alias("label")
    )
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    training = _with_terms(examples).select("terms", "label").unionByName(placeholders)
    Pipeline(stages=stages).fit(training).save(path)


def apply_text_model(reviews: DataFrame, path: str) -> DataFrame:
    """Add the saved model's per-class `probabilities`, which depend only on the text."""
    scored = PipelineModel.load(path).transform(_with_terms(reviews))
    probabilities = vector_to_array(col("probability"))
    return scored.select(*reviews.columns, probabilities.alias("probabilities"))


def _with_terms(reviews: DataFrame) -> DataFrame:
    tokens = col("words")
    return reviews.withColumn("words", words(col("content_original"))).withColumn(
        "terms", concat(tokens, word_ngrams(tokens, 2).cast("array<string>"))
    )
