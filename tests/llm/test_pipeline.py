"""Tests for the corpus pipeline. The toxic word and the credential are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_TEXTS, apply_random_edits, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT_WITH_SECRET = 'set token = "9f2c41d07be35a68c1f04e9d27b6a3508c7de142" first'
REDACTED_TEXT = 'set token = "[SECRET]" first'
TOXIC = range(100, 130)
COPIES = [200, 201]
LEAK = 300
SECRET = 400


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(8)
    clean_texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 150) for _ in range(60))])
    )
    injected_texts = {
        200: clean_texts[20].upper(),
        201: apply_random_edits(rng, clean_texts[21], 1),
        LEAK: generate_text(rng, 50),
        SECRET: TEXT_WITH_SECRET,
    }
    return (
        clean_texts
        | injected_texts
        | {doc_id: generate_text(rng, 100) + " zapyou" for doc_id in TOXIC}
    )


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": (rows + rows[:12], DOCUMENT_SCHEMA),
        "labels": (
            [(doc_id, int(doc_id in TOXIC)) for doc_id in texts if doc_id % 5],
            "doc_id long, toxic int",
        ),
        "benchmark": (
            [(1, " ".join(texts[LEAK].split()[20:32]))],
            "item_id long, text string",
        ),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).coalesce(2).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_expected_documents_and_preserves_schema(
    spark, texts, data_dir, tmp_path
):
    conflicting_cols = {
        name: F.lit("kept")
        for name in (
            "toxicity",
            "component_id",
            "contamination",
            "secrets",
            "doc",
            "ids",
        )
    }
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        conflicting_cols
    )
    remaining_ids, schema = set(texts), docs_df.dtypes
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, COPIES, [LEAK], []]
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        remaining_ids -= set(removed_ids)
        assert {
            row.doc_id for row in docs_df.collect()
        } == remaining_ids and docs_df.dtypes == schema
    redacted = docs_df.filter(F.col("doc_id") == SECRET).first()
    assert (redacted.text, redacted.n_chars, redacted.secrets) == (
        REDACTED_TEXT,
        len(REDACTED_TEXT),
        "kept",
    )


def test_full_pipeline_encodes_remaining_documents(
    spark, texts, data_dir, library_tokenizer
):
    expected_texts = {
        doc_id: text or ""
        for doc_id, text in texts.items()
        if doc_id not in (*TOXIC, *COPIES, LEAK)
    } | {SECRET: REDACTED_TEXT}
    results = sorted(corpus_pipeline.run(spark, data_dir).collect())
    assert [(row.doc_id, row.ids) for row in results] == [
        (doc_id, library_tokenizer.encode(expected_texts[doc_id]).ids)
        for doc_id in expected_texts
    ]
    assert all(row.round_trip for row in results)


def test_each_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, spark.createDataFrame([], DOCUMENT_SCHEMA), data_dir).collect()
            == []
        )
