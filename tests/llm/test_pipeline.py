"""End-to-end pipeline tests on a synthetic corpus with known cases for each filter."""

import random

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from starsift.llm.queries import read_table
from starsift.operators.lineage import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

CLEAN_DOC_IDS = set(range(200))
JUNK = set(range(300, 340))
TOXIC = set(range(400, 440))
NO_LANGUAGE = {500}
COPIES = {600, 601, 602}
LEAKED = {700}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    question = generate_text(rng, 25)
    languages = {n: ("aa", "bb")[n % 2] for n in CLEAN_DOC_IDS}
    texts = {
        n: generate_text(rng, 100 if n else 3000, languages[n]) for n in CLEAN_DOC_IDS
    }
    texts |= {n: generate_text(rng, 100).replace(" ", "### ") for n in JUNK}
    texts |= {
        n: " grumblewort ".join(generate_text(rng, 25) for _ in range(4)) for n in TOXIC
    }
    texts[500] = " ".join("".join(rng.choices("αβγδεζηθ", k=5)) for _ in range(100))
    texts |= {
        600: texts[2],
        601: texts[2].replace(" ", "\n"),
        602: f"{texts[0]} kamina",
    }
    texts[700] = f"{generate_text(rng, 50)} {question} {generate_text(rng, 50)}"
    rows = [(n, text, languages.get(n)) for n, text in texts.items()]
    labeled_ids = [n for n in CLEAN_DOC_IDS | JUNK | TOXIC | NO_LANGUAGE if n % 3]
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in labeled_ids]
    tables = {
        "documents": ("doc_id long, text string, lang string", rows + rows[:3]),
        "labels": (
            "doc_id long, quality int, toxic int",
            [*labels, (3, None, None), (None, 1, 0)],
        ),
        "benchmark": ("item_id long, text string", [(1, question), (2, None)]),
    }
    for name, (schema, table_rows) in tables.items():
        table(spark, schema, table_rows).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def collect_doc_ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_removes_expected_documents(spark, folder):
    docs = read_table(spark, folder, "documents")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, folder))
        removed_ids.append(collect_doc_ids(docs) - collect_doc_ids(output_df))
        docs = output_df
    assert removed_ids == [JUNK | TOXIC, NO_LANGUAGE, COPIES, LEAKED, set()]


def test_pipeline_packs_each_clean_document_once(spark, folder):
    first_segments = corpus_pipeline.run(spark, folder).filter("token_start = 0")
    assert sorted(row.doc_id for row in first_segments.collect()) == sorted(
        CLEAN_DOC_IDS
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, folder, name, stage):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn(
        "lang", when(col("doc_id") > 9001, "aa")
    )
    docs = with_conflicting_columns(
        docs, "grade", "score", "identity", "findings", "ids"
    )
    output_df = materialize(stage(spark, docs, folder))
    assert name == "packing" or output_df.dtypes == docs.dtypes
    blank_ids = {-3, -2, -1}
    expected = {"quality": set(), "language": set(), "near_duplicates": {-3}}.get(
        name, blank_ids
    )
    assert collect_doc_ids(output_df) & blank_ids == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_empty_output(spark, folder, name, stage):
    assert stage(
        spark, read_table(spark, folder, "documents").limit(0), folder
    ).isEmpty()


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.filter_quality, corpus_pipeline.filter_language]
)
def test_documents_pass_with_warning_without_training_data(
    spark, tmp_path, caplog, stage
):
    empty_labels = table(spark, "doc_id long, quality int, toxic int", [])
    empty_labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [(1, "kamina tiku"), (2, "жало"), (3, "?!"), (4, None)])
    output_df = stage(
        spark, docs.withColumn("lang", lit(None).cast("string")), str(tmp_path)
    )
    assert collect_doc_ids(output_df) == {1, 2} and "none is judged" in caplog.text
