"""Text mining and machine learning queries on review text."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.learning import aspects
from starsift.learning.classifiers import predict_sentiment, predict_topics
from starsift.learning.label_check import check_labels
from starsift.learning.themes import discover_themes
from starsift.mining import emerging, keywords, phrases, spelling, subtopics
from starsift.operators.lineage import work_folder
from starsift.sources.landed import DataFolder

TRAIN_BEFORE = date(2024, 7, 1)


def emerging_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new or trending terms in each app's complaints by week."""
    return emerging.emerging_terms(DataFolder(spark, data_dir).reviews())
