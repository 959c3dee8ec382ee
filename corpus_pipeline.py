"""Build training batches from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `labels`
and `benchmark` tables, and processes the full output of the previous stage. Every stage except the
last preserves its input columns, and all stages return an empty result for empty input.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.llm.decontamination import remove_contamination
from starsift.llm.language_id import fit_language_identifier, filter_by_language
from starsift.llm.packing import pack_documents
from starsift.llm.quality import filter_by_quality
from starsift.llm.queries import GOOD, corpus_encoder, corpus_quality_model, read_table
from starsift.llm.simhash import drop_near_duplicates
from starsift.operators.lineage import materialize
from starsift.session import build_session

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely good than junk or toxic.

    Documents whose text is null or has no words are always dropped. If no document has a usable
    label in `labels`, the model can't be trained, so quality scoring is skipped with a warning.
    """
    model = corpus_quality_model(docs, read_table(spark, sf_dir, "labels"))
    if model.n_examples:
        return filter_by_quality(docs, model, min_grade=GOOD)
    log.warning("No document has a usable label, so none is judged by its quality.")
    return docs.filter(col("text").rlike(r"[0-9A-Za-z\P{ASCII}]"))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in languages that appear in the `lang` column.

    Detection uses only the text, so a document's own `lang` may be null. Texts without letters are
    always dropped. If `lang` is null in every row, language detection is skipped with a warning.
    """
    model = fit_language_identifier(docs)
    if model.languages:
        return filter_by_language(docs, model)
    log.warning("No document names its language, so none is judged by its language.")
    return docs.filter(col("text").rlike(r"\p{L}"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the smallest `doc_id` in each group.

    Null and empty texts are treated as a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Null and empty texts are kept.
    """
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each token sequence a position in a batch.

    A null or empty text encodes to just the end token. A long text spans multiple sequences.
    """
    return pack_documents(docs, corpus_encoder(spark))


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed sequences")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
