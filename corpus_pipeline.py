"""Convert raw documents to token IDs: filter toxic text, deduplicate, decontaminate, redact secrets and tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the input columns,
whatever their names. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.
Null or empty text passes through every stage and produces no token IDs, duplicate rows are reduced
to one, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm import bpe, decontamination, jaccard, queries
from tabwright.llm.support.frames import IntermediateTables
from tabwright.llm.support.pieces import default_tokenizer_path
from tabwright.runtime.session import session_builder
from tabwright.sources.sinks import write_table
from tabwright.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier chain on the labelled documents and drop the documents it flags as toxic."""
    return queries.train_toxicity_chain(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicates, choosing the lowest ID. Rows with a null ID are dropped."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    nested_df = docs.select(F.struct("*").alias("doc"), "text", "source")
    redacted = F.col("secrets.redacted")
    updated_doc = (
        F.col("doc")
        .withField("text", redacted)
        .withField("n_chars", F.length(redacted).cast("long"))
    )
    scanned = queries.train_default_secret_forest(spark).scan(nested_df, path="source")
    return scanned.select(
        F.when(redacted.isNull(), F.col("doc")).otherwise(updated_doc).alias("doc")
    ).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids`` and check whether decoding them reproduces the text."""
    encoded = bpe.round_trip(docs, default_tokenizer_path()).select(
        "doc_id", "text", "coded.*"
    )
    round_trip = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    tables = IntermediateTables(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="where to write the table of token ids")
    args = parser.parse_args()
    write_table(
        run(session_builder("corpus-pipeline").getOrCreate(), args.tables), args.output
    )


if __name__ == "__main__":
    main()
