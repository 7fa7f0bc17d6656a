"""Tests for the toxicity classifier chain. The abusive words used here are made up."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabwright.errors import SizeLimitError
from tabwright.llm import queries, toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, DOCUMENT_SCHEMA, generate_text

CATEGORIES = ("insult", "threat", "toxic")
EXAMPLE_SCHEMA = "text string, insult int, threat int, toxic int"


def generate_examples(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        toxic_words = [f"Blörg{rng.randrange(999)}"] * insult + ["zapyou"] * threat
        yield " ".join([generate_text(rng, rng.randrange(5, 200)), *toxic_words]), int(
            insult
        ), int(threat), int(insult or threat)


@pytest.fixture(scope="module")
def chain(spark):
    rows = [*generate_examples(0, 600), (None, 0, 0, 0), ("unlabelled", None, 1, 1)]
    return toxicity.train_chain(
        spark.createDataFrame(rows + rows[:50], EXAMPLE_SCHEMA), CATEGORIES
    )


def test_chain_learns_each_category_and_final_model_uses_earlier_predictions(
    spark, chain
):
    scored_rows = chain.score(
        spark.createDataFrame(list(generate_examples(1, 300)), EXAMPLE_SCHEMA)
    ).collect()
    for category in CATEGORIES:
        assert (
            sum((row.toxicity[category] >= 0.5) == row[category] for row in scored_rows)
            >= 297
        )
    upstream_weights = chain.weights[:, -3:]
    assert (
        (upstream_weights[2, :2] > 0).all()
        and not upstream_weights[0].any()
        and not upstream_weights[:, 2].any()
    )


def test_later_model_does_not_rely_on_overfitted_predictions(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_LEAST_EVIDENCE", 0.1)
    rng = random.Random(7)
    rows = [
        (generate_text(rng, 30, 10**6), label, label)
        for label in rng.choices((0, 1), k=200)
    ]
    model = toxicity.train_chain(
        spark.createDataFrame(rows, "text string, first int, second int"),
        ("first", "second"),
    )
    assert model.weights[1, -2] < 1


def test_cooccurring_toxic_words_are_detected_individually(spark):
    rng = random.Random(9)
    toxic_words = ["zapyou", "grolk", "vunter", "mizzap", "quorb"]
    rows = [
        (" ".join([generate_text(rng, 50), *rng.sample(toxic_words, 3 * toxic)]), toxic)
        for toxic in [1, 0, 0, 0] * 100
    ]
    model = toxicity.train_chain(
        spark.createDataFrame(rows, "text string, toxic int"), ["toxic"]
    )
    assert (
        model.probabilities(
            pa.array([f"{generate_text(rng, 50)} {word}" for word in toxic_words])
        )
        > 0.5
    ).all()


def test_edge_case_rows_are_scored_and_retained(spark, chain):
    rows = [(None, text, "clash") for text in EDGE_CASE_TEXTS * 2] + [
        (1, "w1 " * 50_000 + "zapyou", "clash")
    ]
    docs_df = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, toxicity string")
    assert list(map(tuple, chain.drop_toxic(docs_df).collect())) == rows[:-1]
    assert chain.score(docs_df).first().toxicity.toxic == 0
    assert chain.score(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("rows", [[], [("kind words", 0, 0, 0)]])
def test_chain_trained_without_positive_examples_drops_nothing(spark, rows):
    model = toxicity.train_chain(
        spark.createDataFrame(rows, EXAMPLE_SCHEMA), CATEGORIES
    )
    assert (
        model.drop_toxic(
            spark.createDataFrame([(1, "zapyou")], DOCUMENT_SCHEMA)
        ).count()
        == 1
    )


def test_training_sample_size_is_bounded(spark):
    docs_df = spark.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    labels_df = spark.range(100).selectExpr(
        "id AS doc_id", "nullif(id % 4, 3) AS toxic"
    )
    assert (
        toxicity.sample_labelled_docs(
            docs_df, labels_df.union(labels_df), ["toxic"], rows=80
        ).count()
        == 50
    )
    sample_df = toxicity.sample_labelled_docs(docs_df, labels_df, ["toxic"], rows=10)
    assert sample_df.count() == 10
    with pytest.raises(SizeLimitError):
        toxicity.train_chain(sample_df, ["toxic"], most_rows=9)


def test_held_out_documents_are_classified_accurately(spark, data_root):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    sample_df = toxicity.with_toxicity_subtypes(
        toxicity.sample_labelled_docs(
            docs_df.filter(~is_held_out), labels_df, ["toxic"]
        )
    )
    chain = toxicity.train_chain(sample_df, queries.TOXICITY_CATEGORIES)
    scored_df = chain.score(
        toxicity.with_toxicity_subtypes(
            docs_df.filter(is_held_out).join(labels_df, "doc_id")
        )
    )
    # Garbled English texts keep their toxic label after losing every abusive word, so exclude them as undetectable.
    detectable_df = scored_df.filter("NOT (lang = 'en' AND veiled = 1)")
    rejection_rates = dict(
        detectable_df.groupBy("toxic")
        .agg(F.avg((F.col("toxicity.toxic") >= 0.5).cast("int")))
        .collect()
    )
    assert rejection_rates[1] > 0.95 and rejection_rates[0] < 0.01
