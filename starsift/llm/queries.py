"""Corpus operators with their production settings, run on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding), each as `<name>.parquet`.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size, when

from starsift.llm.decontamination import find_contamination
from starsift.llm.jaccard import find_near_duplicate_groups
from starsift.llm.language_id import fit_language_identifier, identify_languages
from starsift.llm.language_model import score_documents
from starsift.llm.lexical_search import build_index, rank_documents
from starsift.llm.neighbours import build_graph, search
from starsift.llm.packing import pack_documents
from starsift.llm.quality import QualityModel, fit_quality_model, grade_documents
from starsift.llm.simhash import near_duplicate_groups
from starsift.llm.token_store import write_token_store
from starsift.llm.tokens import TextEncoder
from starsift.operators.lineage import work_folder

# Grades derived from `labels`: low quality, high quality but toxic, and suitable for training.
GRADES = JUNK, TOXIC, GOOD = range(3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_sql(name: str) -> str:
    """Read a DuckDB statement from this package's `sql` directory."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def corpus_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Load the byte-level BPE tokenizer, with 0 as the end-of-text token id."""
    return TextEncoder.from_file(
        spark, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def corpus_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model on the three `GRADES`, ignoring labels that don't determine a grade."""
    is_good = col("quality") > 0
    is_toxic = col("toxic") > 0
    grade = (
        when(~is_good, JUNK)
        .when(is_good & is_toxic, TOXIC)
        .when(is_good & ~is_toxic, GOOD)
    )
    return fit_quality_model(
        docs, labels.select("doc_id", grade.alias("grade")), len(GRADES)
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(docs, corpus_encoder(spark), work_folder(spark, "tokens"))
    stored = store.read_all(spark)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recurrent language model on six of seven folds and score all documents."""
    held_out = _is_held_out(7)
    scores = score_documents(
        read_table(spark, data_dir, "documents"), training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language identifier on three of four folds and classify all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark text, and the benchmark items matched."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours for each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_graph(embeddings), embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and flag which documents to keep."""
    docs = read_table(spark, data_dir, "documents")
    model = corpus_quality_model(docs, read_table(spark, data_dir, "labels"))
    return grade_documents(docs, model, min_grade=GOOD)


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into batches that minimize padding."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), corpus_encoder(spark)
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 80% of their five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and return the top ten matches for each benchmark item."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return rank_documents(index, read_table(spark, data_dir, "benchmark"), k=10)


def _is_held_out(n_folds: int) -> Column:
    """Flag one fold by `doc_id` hash. Null ids yield null, so those rows are never trained on."""
    return crc32(col("doc_id").cast("string")) % n_folds == 2
