"""Katz backoff language model, trained on all input documents and stored in partitioned tables.

    P(w | h) = d(c) * c(h w) / c(h)    if h w was seen, with Good-Turing discounts d
             = a(h) * P(w | h')        otherwise, where h' is h without its first word

The backoff weight a(h) is the probability mass left over by discounting, divided by the mass that
h' assigns to words not seen after h. Each distribution therefore sums to 1 over the vocabulary, the
end-of-text token and the unknown word, which receives the leftover unigram mass. A context with no
leftover mass has 1 added to its count, so no text has zero probability.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A
null or blank text has only that token. Words and n-grams are compared by 64-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import SizeLimitError
from tabwright.functions.values import column
from tabwright.llm.ngram_tables import BOUNDARY, Layout, OrderStats, NgramShard
from tabwright.llm.support import files
from tabwright.llm.support.exchange import MESSAGE_SCHEMA, Exchange, get_task_count
from tabwright.llm.support.frames import (
    IntermediateTables,
    configure_executors,
    releasing_shuffles,
)
from tabwright.llm.support.keys import fingerprint, groups, spread, sum_by, sum_chunks
from tabwright.llm.support.words import WHITE_SPACE, Words
from tabwright.runtime import bounds
from tabwright.runtime.arrays import run_starts

_PIECES_PER_SHARD = 8
_TOKEN_SHARDS_PER_TOTAL_SHARD = 4
_NULL_ID = np.iinfo(np.int64).min
# Columns summed per document. Records encode them as doubles and may omit trailing columns.
_TOTAL_COLUMN_TYPES = {
    "score": "double",
    "base_score": "double",
    "n_known": "long",
    "n_tokens": "long",
}


@dataclass(frozen=True)
class KatzSettings:
    """Training settings. ``order`` and ``trusted_above`` (the largest count to discount) define the model.

    The others do not affect scores. Each shard covers ``shard_tokens`` training tokens, the top ``frequent_words``
    words get compact ids, and large shuffles run in ``waves`` sequential passes to limit disk usage.
    """

    order: int = 3
    trusted_above: int = 5
    shard_tokens: int = 1_000_000
    frequent_words: int = 1_000_000
    waves: int = 2


@dataclass(frozen=True)
class KatzModel:
    layout: Layout

    @classmethod
    def load(cls, folder: str) -> "KatzModel":
        return cls(Layout.load(folder))

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (the text's log10 probability).

        ``base_score`` is the baseline score under a unigram model with add-0.5 smoothing. Rows
        that share an integer ``key``, including null, are scored separately and summed into
        one result. Other columns are ignored, and empty input produces no rows.
        """
        spark = docs.sparkSession
        configure_executors(spark)
        doc_id = F.coalesce(column(key).cast("long"), F.lit(_NULL_ID))
        rows = docs.select(
            doc_id.alias("doc_id"), column(text).cast("string").alias("text")
        )
        scorer = _Scorer(spark, self.layout)
        tables = IntermediateTables(spark, "katz-scores")
        n_waves = self.layout.waves
        parts = (
            rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n_waves)) == wave)
            for wave in range(n_waves)
        )
        scores = reduce(
            DataFrame.union,
            (tables.store(scorer.score(part), "scores") for part in parts),
        )
        return scores.withColumn("doc_id", F.nullif("doc_id", F.lit(_NULL_ID)))


def train_katz(
    docs: DataFrame,
    folder: str,
    settings: KatzSettings = KatzSettings(),
    text: str = "text",
) -> KatzModel:
    """Train a model on the n-grams of all rows, including duplicates, and write it to a new ``folder``.

    Other columns are ignored. A model trained on empty input has no vocabulary and scores every text as 0.
    """
    spark = docs.sparkSession
    configure_executors(spark)
    folder = files.resolve_empty_folder(spark, folder)
    texts = docs.select(column(text).cast("string").alias("text"))
    with releasing_shuffles(spark):
        word_counts = _count_words(texts)
        layout = _build_initial_layout(word_counts, folder, settings)
        heavy_contexts = fingerprint(np.empty((0, 1), np.int64)), np.array(
            [layout.tokens]
        )
        for order in range(1, settings.order + 1):
            layout, heavy_contexts = _count_next_order(
                word_counts if order == 1 else texts, layout, heavy_contexts, settings
            )
            layout = _normalise(spark, layout)
    layout.save()
    return KatzModel(layout)


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Compute Katz discount ratios for counts 0 to k + 1 from counts of counts. Ratios outside (0, 1) become 1."""
    n = counts_of_counts.astype(float)
    k = len(counts_of_counts) - 2
    counts = np.arange(1, k + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (k + 1) * n[k + 1] / n[1]
        ratios = ((counts + 1) * n[2:] / (counts * n[1:-1]) - correction) / (
            1 - correction
        )
    return np.concatenate([[1], np.where((ratios > 0) & (ratios < 1), ratios, 1), [1]])


class _Scorer:
    """Evaluates the backoff recursion for all tokens at once, with one shuffle per order.

    Each token is routed to its n-gram's shard, which adds a log factor to the document total and,
    if the n-gram is unseen, backs off to a shorter context. Addresses are grouped into levels:
    0 for the totals, 1 to n for the orders, and n + 1 for the unigram counts of infrequent words.
    """

    def __init__(self, spark: SparkSession, layout: Layout):
        self._layout = spark.sparkContext.broadcast(layout)
        self._order = len(layout.orders)
        self._shards = layout.shards
        self._total_shards = math.ceil(layout.shards / _TOKEN_SHARDS_PER_TOTAL_SHARD)
        self._exchange = Exchange.between((self._order + 2) * layout.shards)

    def score(self, docs: DataFrame) -> DataFrame:
        messages = docs.mapInArrow(self._start, MESSAGE_SCHEMA)
        for _ in range(self._order):
            messages = self._exchange.receive(messages, self._step, divisible=True)
        schema = "doc_id long, " + ", ".join(
            f"{name} double" for name in _TOTAL_COLUMN_TYPES
        )
        totals = self._exchange.receive(
            messages, self._finish, schema, always=range(self._total_shards)
        )
        return totals.select(
            "doc_id",
            *[
                F.col(name).cast(_TOTAL_COLUMN_TYPES[name])
                for name in reversed(_TOTAL_COLUMN_TYPES)
            ],
        )

    def _start(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = self._layout.value
        frequent_base_scores = self._base(layout.frequent_counts)
        for batch in batches:
            doc_ids, (ngrams, n_tokens) = batch["doc_id"].to_numpy(), layout.ngrams(
                batch["text"], self._order
            )
            row_indices, word_ids = (
                np.repeat(np.arange(len(doc_ids)), n_tokens),
                ngrams[-1],
            )
            yield self._ask(self._order, doc_ids[row_indices], ngrams)
            is_frequent = (word_ids >= 0) & (word_ids < len(frequent_base_scores))
            yield self._ask(
                self._order + 1,
                doc_ids[row_indices[~is_frequent]],
                ngrams[-1:, ~is_frequent],
            )
            row_indices, word_ids = row_indices[is_frequent], word_ids[is_frequent]
            base_scores, n_known = (
                np.bincount(row_indices, weights[word_ids], len(doc_ids))
                for weights in (frequent_base_scores, layout.frequent_counts > 0)
            )
            yield self._add(
                doc_ids, np.zeros(len(doc_ids)), base_scores, n_known, n_tokens
            )

    def _step(
        self, address: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        level, shard = divmod(address, self._shards)
        if level == 0:
            totals = self._summed(chunks)
            yield self._exchange.send(np.full(totals.shape[1], address), totals)
            return
        table = NgramShard(
            self._layout.value, level if level <= self._order else 1, shard
        )
        for chunk in chunks:
            doc_ids, ngrams = chunk[0], chunk[1:]
            if level > self._order:
                counts = table.counts(ngrams)
                yield self._add(
                    doc_ids, np.zeros(len(doc_ids)), self._base(counts), counts > 0
                )
                continue
            is_seen, factors = table.factors(ngrams)
            yield self._add(doc_ids, np.log10(factors))
            if level > 1:
                yield self._ask(level - 1, doc_ids[~is_seen], ngrams[1:, ~is_seen])

    def _finish(self, _: int, chunks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        doc_ids, *totals = self._summed(chunks)
        yield pa.record_batch(
            [doc_ids, *(total.view(np.float64) for total in totals)],
            ["doc_id", *_TOTAL_COLUMN_TYPES],
        )

    @staticmethod
    def _summed(chunks: Iterator[np.ndarray]) -> np.ndarray:
        n_columns = 1 + len(_TOTAL_COLUMN_TYPES)
        padded = (
            np.pad(chunk, [(0, n_columns - len(chunk)), (0, 0)]) for chunk in chunks
        )
        return sum_chunks(padded, n_columns, keys=1, floats=len(_TOTAL_COLUMN_TYPES))

    def _ask(
        self, level: int, doc_ids: np.ndarray, ngrams: np.ndarray
    ) -> pa.RecordBatch:
        return self._exchange.send(
            level * self._shards + self._layout.value.shard_of(ngrams),
            np.vstack([doc_ids, ngrams]),
        )

    def _add(self, doc_ids: np.ndarray, *increments: np.ndarray) -> pa.RecordBatch:
        """Send increments to the totals. A document's tokens are contiguous, so they are pre-aggregated map-side."""
        starts = run_starts(doc_ids)
        sums = [
            np.add.reduceat(values, starts, dtype=np.float64).view(np.int64)
            for values in increments
        ]
        totals = np.stack([doc_ids[starts], *sums])
        return self._exchange.send(spread(totals[0], self._total_shards), totals)

    def _base(self, counts: np.ndarray) -> np.ndarray:
        layout = self._layout.value
        return np.log10(
            (counts + 0.5) / (layout.tokens + 0.5 * (layout.vocabulary + 1))
        )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = np.unique(
                Words.split(batch["text"], WHITE_SPACE).hashes(), return_counts=True
            )
            yield pa.record_batch(
                {
                    "word": np.append(hashes, BOUNDARY),
                    "count": np.append(counts, len(batch)),
                }
            )

    counts = (
        texts.mapInArrow(count_batches, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return IntermediateTables(texts.sparkSession, "katz").store(counts, "words")


def _build_initial_layout(
    word_counts: DataFrame, folder: str, settings: KatzSettings
) -> Layout:
    """Choose the frequent words and the shard count from a histogram of word counts.

    N tokens have fewer than sqrt(2N) distinct counts, so the histogram is small enough to collect.
    """
    is_boundary = F.col("word") == BOUNDARY
    n_waves = settings.waves
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("*").alias("words"), F.count_if(is_boundary).alias("ends"))
        .toArrow()
    )
    counts, counts_of_counts, boundary_flags = (
        values.to_numpy()
        for values in histogram.sort_by([("count", "descending")]).columns
    )
    count_cutoff = counts[np.cumsum(counts_of_counts) > settings.frequent_words].max(
        initial=0
    )
    frequent_words = word_counts.filter(
        (F.col("count") > int(count_cutoff)) & ~is_boundary
    ).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )

    n_tokens = int(counts @ counts_of_counts)
    n_shards = n_waves * math.ceil(
        bounds.task_count(word_counts.sparkSession, n_tokens, settings.shard_tokens)
        / n_waves
    )
    frequent_counts = np.append(
        counts @ boundary_flags, frequent_words["count"].to_numpy()
    )
    return Layout(
        folder,
        n_shards,
        n_waves,
        n_tokens,
        int(counts_of_counts.sum()),
        frequent_words["word"].to_numpy(),
        frequent_counts,
    )


def _count_next_order(
    source: DataFrame,
    layout: Layout,
    heavy_contexts: tuple[np.ndarray, np.ndarray],
    settings: KatzSettings,
) -> tuple[Layout, tuple[np.ndarray, np.ndarray]]:
    """Write the next order's n-gram counts, given the fingerprints and counts of its heavy-hitter contexts.

    Return the updated layout and the heavy-hitter contexts for the following order.
    """
    spark = source.sparkSession
    order = len(layout.orders) + 1
    tokens_per_split = max(1, layout.tokens // (_PIECES_PER_SHARD * layout.shards))
    split_counts = np.clip(
        -(-heavy_contexts[1] // tokens_per_split), 1, layout.shards // layout.waves
    )
    lower_orders = layout.orders
    order_stats = OrderStats(heavy_contexts[0], split_counts)
    layout_bc = spark.sparkContext.broadcast(
        replace(layout, orders=(*lower_orders, order_stats))
    )
    exchange = Exchange.between(layout.shards)
    discount_cutoff = settings.trusted_above

    def send_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if order == 1:
                ngram_counts = np.stack(
                    [
                        layout_bc.value.word_ids(batch["word"].to_numpy()),
                        batch["count"].to_numpy(),
                    ]
                )
            else:
                ngrams = layout_bc.value.ngrams(batch["text"], order)[0]
                group_ids, unique_indices = groups(fingerprint(ngrams))
                ngram_counts = np.vstack(
                    [ngrams.take(unique_indices, axis=1), np.bincount(group_ids)]
                )
            yield exchange.send(
                layout_bc.value.shard_of(ngram_counts[:-1]), ngram_counts
            )

    def write_counts(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        ngram_counts = sum_chunks(chunks, columns=order + 1, keys=order)
        ngrams = ngram_counts[:-1]
        counts = ngram_counts[-1]
        layout_bc.value.write("counts", order, shard, ngrams, count=counts)
        counts_of_counts = np.bincount(counts[counts <= discount_cutoff + 1])
        yield pa.record_batch(
            {
                "heavy": np.zeros(len(counts_of_counts), bool),
                "key": np.arange(len(counts_of_counts)),
                "n": counts_of_counts,
            }
        )
        needs_split = (counts > tokens_per_split) & (ngrams[-1] != BOUNDARY)
        yield pa.record_batch(
            {
                "heavy": needs_split[needs_split],
                "key": fingerprint(ngrams[:, needs_split]),
                "n": counts[needs_split],
            }
        )

    # Write a file for every shard, even an empty one, so a missing file always indicates data loss.
    messages = source.mapInArrow(send_partial_counts, MESSAGE_SCHEMA)
    shard_stats = exchange.receive(
        messages,
        write_counts,
        "heavy boolean, key long, n long",
        always=range(layout.shards),
    )
    max_rows = bounds.BROADCAST_BYTES // 32
    summary = (
        shard_stats.groupBy("heavy", "key")
        .agg(F.sum("n").alias("n"))
        .limit(max_rows + 1)
        .toArrow()
    )
    if len(summary) > max_rows:
        raise SizeLimitError(
            f"More than {max_rows} contexts are too frequent for a shard; raise shard_tokens."
        )
    layout_bc.destroy()

    is_heavy, keys, totals = (values.to_numpy() for values in summary.columns)
    discounts = good_turing_discounts(
        np.bincount(keys[~is_heavy], totals[~is_heavy], discount_cutoff + 2)
    )
    start_context = fingerprint(np.full((order, 1), BOUNDARY))
    next_heavy_contexts = np.append(keys[is_heavy], start_context), np.append(
        totals[is_heavy], layout.frequent_counts[BOUNDARY]
    )
    return (
        replace(
            layout, orders=(*lower_orders, replace(order_stats, discounts=discounts))
        ),
        next_heavy_contexts,
    )


def _normalise(spark: SparkSession, layout: Layout) -> Layout:
    """Write the denominators and backoff weights for the most recently counted order.

    Look up the lower-order probability of each n-gram's suffix, then sum the masses by context.
    """
    order = len(layout.orders)
    order_stats = layout.orders[-1]
    layout_bc = spark.sparkContext.broadcast(layout)
    exchange = Exchange.between(layout.shards)

    def send_context_masses(
        ngram_counts: np.ndarray, suffix_probs: np.ndarray
    ) -> pa.RecordBatch:
        leftover_mass = ngram_counts[-1] - layout_bc.value.orders[-1].discounted(
            ngram_counts[-1]
        )
        masses = np.vstack(
            [
                ngram_counts[:-2],
                ngram_counts[-1],
                leftover_mass.view(np.int64),
                suffix_probs.view(np.int64),
            ]
        )
        masses = sum_by(masses, keys=order - 1, floats=2)
        return exchange.send(layout_bc.value.home_of(masses[:-3]), masses)

    def read_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            ngram_counts = layout_bc.value.read("counts", order, shard)
            if order == 1:
                yield send_context_masses(ngram_counts, np.zeros(ngram_counts.shape[1]))
            else:
                yield exchange.send(
                    layout_bc.value.shard_of(ngram_counts[1:-1]), ngram_counts
                )

    def fetch_suffix_probs(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        table = NgramShard(layout_bc.value, order - 1, shard)
        for ngram_counts in chunks:
            yield send_context_masses(
                ngram_counts, table.factors(ngram_counts[1:-1])[1]
            )

    def write_contexts(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        masses = sum_chunks(chunks, columns=order + 2, keys=order - 1, floats=2)
        contexts, (leftover_mass, suffix_mass) = masses[:-3], masses[-2:].view(
            np.float64
        )
        denominator = masses[-3] + (leftover_mass == 0)
        weight = (
            np.where(leftover_mass == 0, 1, leftover_mass)
            / denominator
            / (1 - suffix_mass)
        )
        heavy_indices = layout_bc.value.heavy_places[-1].of(fingerprint(contexts))
        is_local = heavy_indices < 0
        layout_bc.value.write(
            "contexts",
            order,
            shard,
            contexts[:, is_local],
            denominator=denominator[is_local],
            weight=weight[is_local],
        )
        yield pa.record_batch(
            {
                "place": heavy_indices[~is_local],
                "denominator": denominator[~is_local],
                "weight": weight[~is_local],
            }
        )

    denominators = np.ones(len(order_stats.heavy), np.int64)
    weights = np.ones(len(order_stats.heavy))
    # There are few contexts of zero or one word, so their masses can be shuffled in a single pass.
    n_waves = layout.waves if order > 2 else 1
    for wave in range(n_waves):
        shards = range(wave, layout.shards, n_waves)
        shard_ids = spark.range(
            wave, layout.shards, n_waves, get_task_count(spark, len(shards))
        )
        messages = shard_ids.mapInArrow(read_counts, MESSAGE_SCHEMA)
        if order > 1:
            messages = exchange.receive(messages, fetch_suffix_probs, divisible=True)
        heavy_stats = exchange.receive(
            messages,
            write_contexts,
            "place long, denominator long, weight double",
            always=shards,
        )
        heavy_indices, denominator, weight = (
            values.to_numpy() for values in heavy_stats.toArrow().columns
        )
        denominators[heavy_indices], weights[heavy_indices] = denominator, weight
    layout_bc.destroy()
    return replace(
        layout,
        orders=(
            *layout.orders[:-1],
            replace(order_stats, denominators=denominators, weights=weights),
        ),
    )
