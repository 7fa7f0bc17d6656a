"""Convert documents to sets of word n-grams, sorted in a global rarest-first order and split into fragments.

Most documents have too many unique n-grams to be similar to any other. A lightweight initial
shuffle filters those out, and only the rest are sorted. N-grams are compared by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.support.exchange import MESSAGE_SCHEMA, Exchange
from tabwright.llm.support.frames import (
    IntermediateTables,
    broadcast_if_small,
    with_group_minimum,
)
from tabwright.llm.support.keys import (
    HashIndex,
    fingerprint,
    groups,
    lengths_to_offsets,
    concat_ranges,
    spread,
    sum_by,
    sum_chunks,
)
from tabwright.llm.support.words import WHITE_SPACE, Words
from tabwright.runtime import bounds
from tabwright.runtime.arrays import run_starts, to_bytes

# A rank is an n-gram's global sort key: log2 of its frequency, followed by this many bits of its hash.
_HASH_BITS = 57
# The global order is split into two fragments for each doubling of frequency.
_FRAGMENT_SHIFT = _HASH_BITS - 1
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class SimilaritySettings:
    """The n-gram size (``words``) and the minimum Jaccard similarity (``percent``) for two sets to be similar."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "N-grams need a word or more, and the threshold lies from 1 to 100 percent."
            )

    def reachable(self, overlap, size):
        """Return whether a set that shares at most ``overlap`` n-grams can still meet the similarity threshold."""
        return 100 * overlap >= self.percent * size

    def reached(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)


class OrderedShingleSets(NamedTuple):
    """Deduplicated shingle sets and the mapping from documents to them.

    ``members`` has each ``doc``, its set's ``size`` and its ``representative``, the smallest doc id with the same set.

    ``sets`` has the representatives that may have a near-duplicate: ``doc``, ``size`` and ``segments``.
    Each segment holds a ``fragment`` of the global order and the set's ascending ``ranks`` within it.
    N-grams unique to one set would sort first, and are omitted.
    """

    members: DataFrame
    sets: DataFrame


def build_ordered_shingle_sets(
    texts: DataFrame, similarity: SimilaritySettings, tables: IntermediateTables
) -> OrderedShingleSets:
    """Build sorted shingle sets from ``texts``, which has a unique ``doc`` column and a ``text`` column."""
    prefilter_df = tables.store(_prefilter_documents(texts, similarity), "screened")
    candidates = with_group_minimum(
        prefilter_df.filter("suspect"),
        "digest",
        F.col("doc"),
        "representative",
        spread_by="doc",
    )
    candidates = tables.store(
        candidates.select("doc", "size", "representative"), "copies"
    )
    members = candidates.union(
        prefilter_df.filter("NOT suspect").select("doc", "size", "doc")
    )

    representatives = candidates.filter("doc = representative")
    total_ngrams = representatives.agg(F.sum("size")).first()[0] or 0
    deduplicated_df = texts.join(
        broadcast_if_small(representatives.select("doc")), "doc", "left_semi"
    )
    return OrderedShingleSets(
        members,
        tables.store(_order(deduplicated_df, total_ngrams, similarity), "ordered"),
    )


def shingle(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes, concatenated into one array, and the count per text."""
    words = Words.split(texts, WHITE_SPACE)
    word_counts = words.counts()
    # Pad short texts so that they produce one n-gram.
    padding = np.maximum(ngram_size - word_counts, 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    ngram_counts = np.where(word_counts > 0, word_counts + padding - ngram_size + 1, 0)
    window_hashes = fingerprint(
        np.lib.stride_tricks.sliding_window_view(word_hashes, ngram_size).T
    )
    keys = window_hashes[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], ngram_counts)
    ]
    offsets = lengths_to_offsets(ngram_counts)
    for doc_keys in np.split(keys, offsets[1:-1]):
        doc_keys.sort()
    is_first = np.ones(len(keys) + 1, bool)
    is_first[1:-1] = keys[1:] != keys[:-1]
    is_first[offsets] = True
    return keys[is_first[:-1]], np.diff(lengths_to_offsets(is_first)[offsets])


def _prefilter_documents(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each ``doc``, its set's ``size`` and ``digest``, and a ``suspect`` flag for near-duplicate candidates.

    A candidate shares enough n-grams with other documents that it could meet the threshold. N-grams
    are shuffled as truncated hashes; a collision makes them look shared, which can only add
    candidates. Each batch sends an n-gram only once, so frequent n-grams do not cause skew.
    """
    spark = texts.sparkSession
    text_bytes, n_rows = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    ngram_shards = bounds.task_count(
        spark, (text_bytes or 0) // _BYTES_PER_WORD, bounds.ROWS_PER_TASK
    )
    doc_shards = max(
        bounds.task_count(spark, n_rows, bounds.ROWS_PER_TASK), ngram_shards // 8
    )
    exchange = Exchange.between(ngram_shards + doc_shards)

    def send_to_doc_shards(records: np.ndarray) -> pa.RecordBatch:
        return exchange.send(ngram_shards + spread(records[0], doc_shards), records)

    def emit_ngrams_and_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, (keys, sizes) = batch["doc"].to_numpy(), shingle(
                batch["text"], similarity.words
            )
            group_ids, distinct_idx = groups(keys)
            records = np.stack(
                [
                    keys[distinct_idx] & 0x7FFFFFFF,
                    np.repeat(docs, sizes)[distinct_idx],
                    np.bincount(group_ids),
                ]
            )
            yield exchange.send(spread(keys[distinct_idx], ngram_shards), records)
            digests = b"".join(
                map(xxhash.xxh3_128_digest, np.split(keys, np.cumsum(sizes)[:-1]))
            )
            yield send_to_doc_shards(
                np.vstack(
                    [docs, sizes, np.frombuffer(digests, np.int64).reshape(-1, 2).T]
                )
            )

    def count_unique_ngrams(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        if shard >= ngram_shards:
            yield from map(send_to_doc_shards, chunks)
            return
        totals = np.empty((3, 0), np.int64)
        for chunk in chunks:
            short_hash, doc, count = np.concatenate([totals, chunk], axis=1)
            group_ids, distinct_idx = groups(short_hash)
            totals = np.stack(
                [
                    short_hash[distinct_idx],
                    doc[distinct_idx],
                    np.bincount(group_ids, count).astype(np.int64),
                ]
            )
        yield send_to_doc_shards(
            np.stack(np.unique(totals[1, totals[2] == 1], return_counts=True))
        )

    def flag_candidates(
        _: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        unique_counts = np.empty((2, 0), np.int64)
        doc_metadata = []
        for chunk in chunks:
            if len(chunk) == len(unique_counts):
                unique_counts = sum_by(np.hstack([unique_counts, chunk]), keys=1)
            else:
                doc_metadata.append(chunk)
        doc, size, *digest_parts = np.hstack(doc_metadata)
        n_unique = np.append(unique_counts[1], 0)[HashIndex(unique_counts[0]).of(doc)]
        digests = to_bytes(np.column_stack(digest_parts))
        is_candidate = (size > 0) & similarity.reachable(size - n_unique, size)
        yield pa.record_batch(
            {"doc": doc, "size": size, "digest": digests, "suspect": is_candidate}
        )

    doc_stats = exchange.receive(
        texts.mapInArrow(emit_ngrams_and_digests, MESSAGE_SCHEMA), count_unique_ngrams
    )
    return exchange.receive(
        doc_stats,
        flag_candidates,
        "doc long, size long, digest binary, suspect boolean",
    )


def _order(
    texts: DataFrame, total_ngrams: int, similarity: SimilaritySettings
) -> DataFrame:
    """Sort each set's n-grams by global frequency. Each block of sets looks up an n-gram's frequency only once."""
    n_blocks = bounds.task_count(
        texts.sparkSession, total_ngrams, bounds.ROWS_PER_TASK // 2
    )
    exchange = Exchange.between(n_blocks)
    partitioned_df = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc"), F.lit(n_blocks))
    )
    partitioned_df = partitioned_df.repartition(n_blocks, "block").sortWithinPartitions(
        "block"
    )

    def build_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        keys, sizes = shingle(batch["text"], similarity.words)
        return keys, *(
            np.repeat(batch[name].to_numpy(), sizes) for name in ("doc", "block")
        )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, _, block in map(build_postings, batches):
            partial_counts = sum_by(np.stack([key, block, np.ones_like(key)]), keys=2)
            yield exchange.send(spread(partial_counts[0], n_blocks), partial_counts)

    def aggregate_frequencies(
        _: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        key, block, count = sum_chunks(chunks, columns=3, keys=2)
        group_ids = groups(key)[0]
        frequency = np.bincount(group_ids, count).astype(np.int64)[group_ids]
        is_shared = frequency > 1
        yield exchange.send(
            block[is_shared],
            np.stack([key, np.zeros_like(key), frequency])[:, is_shared],
        )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, doc, block in map(build_postings, batches):
            yield exchange.send(block, np.stack([key, doc, np.zeros_like(key)]))

    def sort_block(_: int, chunks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, doc, received_frequency = np.concatenate(list(chunks), axis=1)
        group_ids = groups(key)[0]
        frequency = np.bincount(group_ids, received_frequency)[group_ids]
        docs, sizes = np.unique(doc[received_frequency == 0], return_counts=True)
        is_shared = (received_frequency == 0) & (frequency > 0)
        rank = np.log2(frequency[is_shared]).astype(np.int64) << _HASH_BITS | key[
            is_shared
        ] & ((1 << _HASH_BITS) - 1)
        sort_idx = np.argsort(doc[is_shared], kind="stable")
        rank = rank[sort_idx]
        ends = np.searchsorted(doc[is_shared][sort_idx], docs, "right")
        batch = pa.record_batch(
            {
                "doc": docs,
                "size": sizes,
                "segments": _segments(rank, np.append(0, ends)),
            }
        )
        yield batch.filter(similarity.reachable(np.diff(ends, prepend=0), sizes))

    frequencies = exchange.receive(
        partitioned_df.mapInArrow(emit_partial_counts, MESSAGE_SCHEMA),
        aggregate_frequencies,
    )
    messages = frequencies.union(
        partitioned_df.mapInArrow(emit_postings, MESSAGE_SCHEMA)
    )
    segments_type = "array<struct<fragment: long, ranks: array<long>>>"
    return exchange.receive(
        messages, sort_block, f"doc long, size long, segments {segments_type}"
    )


def _segments(ranks: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Sort each set's ranks and split them into segments at fragment boundaries."""
    for doc_ranks in np.split(ranks, offsets[1:-1]):
        doc_ranks.sort()
    fragments = ranks >> _FRAGMENT_SHIFT
    boundaries = np.union1d(run_starts(fragments), offsets)
    fields = [fragments[boundaries[:-1]], pa.ListArray.from_arrays(boundaries, ranks)]
    segments = pa.StructArray.from_arrays(fields, ["fragment", "ranks"])
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), segments)
