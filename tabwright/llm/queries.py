"""Queries that run each corpus operator with its production settings on a full table under ``data_dir``.

For operators with large outputs, the query returns sizes and digests that can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm import (
    bpe,
    chat,
    decontamination,
    jaccard,
    katz,
    token_store,
    toxicity,
    vector_search,
    warc,
)
from tabwright.llm.secret_scan import SecretForest, train_secret_forest
from tabwright.llm.starter_findings import generate_synthetic_findings
from tabwright.llm.support.pieces import default_tokenizer_path
from tabwright.runtime.storage import unique_folder_path
from tabwright.sources.tables import read_table

END_OF_DOCUMENT = 2
TOXICITY_CATEGORIES = ("insult", "veiled", "toxic")
TOXICITY_THRESHOLD = 0.5


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text selected by its loss mask."""
    parsed_turns = chat.parse_turns(F.col("formatted"))
    parsed_df = chat.format_conversations(turns).select(
        "tree_id",
        "formatted",
        F.transform(
            parsed_turns,
            lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
        ).alias("lines"),
        F.array_join(
            chat.extract_masked_texts(F.col("formatted"), F.col("loss_mask")), ""
        ).alias("learned"),
    )
    return parsed_df.select(
        F.col("tree_id").alias("conv_id"),
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def train_default_secret_forest(spark: SparkSession) -> SecretForest:
    return train_secret_forest(generate_synthetic_findings(spark))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count, the spans classified as credentials and, if there are any, its redacted text."""
    scanned_df = train_default_secret_forest(spark).scan(
        read_table(spark, data_dir, "documents"), path="source"
    )
    n_secrets = F.size("secrets.findings").cast("long").alias("n_secrets")
    return scanned_df.select(
        "doc_id",
        "secrets.n_candidates",
        n_secrets,
        "secrets.findings",
        "secrets.redacted",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read back each one's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    folder = unique_folder_path(spark, "token-store")
    token_store.write_token_store(
        docs, default_tokenizer_path(), folder, END_OF_DOCUMENT
    )
    tokens_df = token_store.read_token_store(spark, folder, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "stored_bytes"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 80% on five-word shingles."""
    return jaccard.find_jaccard_components(read_table(spark, data_dir, "documents"))


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """Train a classifier chain on a bounded sample of the labelled documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    training_df = toxicity.with_toxicity_subtypes(
        toxicity.sample_labelled_docs(docs, labels, ["toxic"])
    )
    return toxicity.train_chain(training_df, TOXICITY_CATEGORIES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``toxic`` flag and its probabilities of explicit insults, veiled toxicity and either."""
    scored_df = train_toxicity_chain(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    probability_cols = [
        F.col("toxicity")[name].alias(f"p_{name}") for name in TOXICITY_CATEGORIES
    ]
    return scored_df.select(
        "doc_id",
        (F.col("toxicity.toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        *probability_cols,
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash its token ids and decoded text."""
    round_trip_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    ).select("doc_id", "coded.*")
    return round_trip_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _list_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, and read back each page's record."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), unique_folder_path(spark, "warc")
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "segments",
        "error",
    ]
    return warc.read_archives(archives).select(*columns)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Katz trigram model on an 80% split and score every document, including the held-out ones."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = katz.train_katz(
        docs.filter(~is_held_out), unique_folder_path(spark, "katz-model")
    )
    extra_cols = {
        "held_out": is_held_out,
        "train_tokens": F.lit(model.layout.tokens).cast("long"),
    }
    scored_df = model.score(docs).withColumns(extra_cols)
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram match with the benchmark, and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination_df = decontamination.find_contamination(docs, benchmark).select(
        "doc_id", "contamination.*"
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)
