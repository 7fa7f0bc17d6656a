"""Storage layout of a backoff language model in partitioned Parquet tables.

    counts/order=<n>/shard=<s>      w1..wn, count
    contexts/order=<n>/shard=<s>    w1..w(n-1), denominator, weight
    summary.npz                     metadata shared by all tasks: frequent words, heavy contexts, discounts

N-grams are sharded by context, so a single shard lookup returns either the probability or the
backoff weight. A heavy (skewed) context, one too frequent to fit in a shard, is split across shards
by the following word; its denominator and weight are stored in the summary.

Columns use the BYTE_STREAM_SPLIT encoding. To query them with Spark, set
``spark.sql.parquet.enableVectorizedReader`` to false, since that reader does not support it.
"""

import io
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tabwright.llm.support import files
from tabwright.llm.support.keys import (
    HashIndex,
    fingerprint,
    lengths_to_offsets,
    concat_ranges,
    spread,
)
from tabwright.llm.support.words import WHITE_SPACE, Words

# End-of-text token id, also used to pad the context before the first word.
BOUNDARY = 0

_PARQUET_OPTIONS = dict(
    compression="zstd",
    use_dictionary=False,
    use_byte_stream_split=True,
    write_statistics=False,
)


@dataclass(frozen=True)
class OrderStats:
    """Summary statistics for one n-gram order.

    ``discounts[c]`` is the fraction of a count c retained after discounting; the last entry applies to all
    larger counts. The other arrays describe the heavy contexts, whose fingerprints are in ``heavy``.
    """

    heavy: np.ndarray
    pieces: np.ndarray
    discounts: np.ndarray | None = None
    denominators: np.ndarray | None = None
    weights: np.ndarray | None = None

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts.take(counts, mode="clip")


@dataclass(frozen=True)
class Layout:
    """Maps words to ids and n-grams to shards. Shards that are equal modulo ``waves`` are processed together.

    A word whose hash is in ``frequent`` uses its 1-based index there as its id, which compresses
    well. Any other word uses its hash as its id, so the vocabulary size is unbounded.
    """

    folder: str
    shards: int
    waves: int
    tokens: int
    vocabulary: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    orders: tuple[OrderStats, ...] = ()

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        frequent_idx = self._frequent.of(hashes)
        return np.where(frequent_idx < 0, hashes, frequent_idx + 1)

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, and the token count of each text."""
        words = Words.split(texts, WHITE_SPACE)
        n_tokens = words.counts() + 1
        offsets = lengths_to_offsets(n_tokens + order - 1)
        padded = np.full(offsets[-1], BOUNDARY, np.int64)
        padded[concat_ranges(offsets[:-1] + order - 1, n_tokens - 1)] = self.word_ids(
            words.hashes()
        )
        ngram_starts = concat_ranges(offsets[:-1], n_tokens)
        return (
            np.stack(
                [padded[position:].take(ngram_starts) for position in range(order)]
            ),
            n_tokens,
        )

    def home_of(self, contexts: np.ndarray) -> np.ndarray:
        return spread(fingerprint(contexts), self.shards)

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard. All splits of a heavy context stay in the same wave as its base shard."""
        context_hashes = fingerprint(ngrams[:-1])
        shard = spread(context_hashes, self.shards)
        heavy_idx = self.heavy_places[len(ngrams) - 1].of(context_hashes)
        heavy_rows = np.flatnonzero(heavy_idx >= 0)
        salt = spread(
            ngrams[-1, heavy_rows],
            self.orders[len(ngrams) - 1].pieces[heavy_idx[heavy_rows]],
        )
        shard[heavy_rows] = (shard[heavy_rows] + self.waves * salt) % self.shards
        return shard

    def write(
        self,
        table: str,
        order: int,
        shard: int,
        words: np.ndarray,
        **values: np.ndarray,
    ) -> None:
        """Write one shard to Parquet, sorting rows by their leading words to improve compression."""
        sort_idx = _approximate_argsort(words)
        columns = {
            f"w{position}": ids for position, ids in enumerate(words, 1)
        } | values
        arrow_table = pa.table(
            {name: column.take(sort_idx) for name, column in columns.items()}
        )
        with files.publishing(self._path(table, order, shard)) as stream:
            pq.write_table(arrow_table, stream, **_PARQUET_OPTIONS)

    def read(self, table: str, order: int, shard: int) -> np.ndarray:
        """Read a shard as an int64 matrix with one row per table column. Doubles are reinterpreted, not cast."""
        with files.open_input_file(self._path(table, order, shard)) as stream:
            arrow_table = pq.ParquetFile(stream).read(use_threads=False)
        return np.stack(
            [column.to_numpy().view(np.int64) for column in arrow_table.columns]
        )

    def save(self) -> None:
        arrays = {field.name: getattr(self, field.name) for field in fields(self)[1:-1]}
        for i, stats in enumerate(self.orders):
            arrays |= {
                f"{field.name}{i}": getattr(stats, field.name)
                for field in fields(stats)
            }
        buffer = io.BytesIO()
        np.savez(buffer, orders=len(self.orders), **arrays)
        with files.publishing(f"{self.folder}/summary.npz") as stream:
            stream.write(buffer.getbuffer())

    @classmethod
    def load(cls, folder: str) -> "Layout":
        with files.open_input_file(f"{folder}/summary.npz") as stream:
            arrays = np.load(io.BytesIO(stream.read()))
        summary = {
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }
        orders = [
            OrderStats(*(summary[f"{field.name}{i}"] for field in fields(OrderStats)))
            for i in range(summary["orders"])
        ]
        return cls(
            folder, *(summary[field.name] for field in fields(cls)[1:-1]), tuple(orders)
        )

    @cached_property
    def heavy_places(self) -> list[HashIndex]:
        return [HashIndex(stats.heavy) for stats in self.orders]

    @cached_property
    def _frequent(self) -> HashIndex:
        return HashIndex(self.frequent)

    def _path(self, table: str, order: int, shard: int) -> str:
        return f"{self.folder}/{table}/order={order}/shard={shard}/part.parquet"


class NgramShard:
    """One shard of a fully trained n-gram order, loaded into memory for lookups."""

    def __init__(self, layout: Layout, order: int, shard: int):
        self._order = layout.orders[order - 1]
        ngram_counts = layout.read("counts", order, shard)
        contexts = layout.read("contexts", order, shard)
        self._grams = HashIndex(fingerprint(ngram_counts[:-1]))
        self._contexts = HashIndex(
            np.append(fingerprint(contexts[:-2]), self._order.heavy)
        )
        # A lookup miss returns index -1, so append defaults: count 0 for unseen n-grams, weight 1 for unseen contexts.
        self._counts = np.append(ngram_counts[-1], 0)
        self._denominators = np.concatenate(
            [contexts[-2], self._order.denominators, [1]]
        )
        self._weights = np.concatenate(
            [contexts[-1].view(np.float64), self._order.weights, [1]]
        )

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        return self._counts.take(self._grams.of(fingerprint(ngrams)))

    def factors(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of seen n-grams, and each one's discounted probability or, if unseen, its context's backoff weight."""
        counts = self.counts(ngrams)
        context_idx = self._contexts.of(fingerprint(ngrams[:-1]))
        factors = self._order.discounted(counts) / self._denominators.take(context_idx)
        unseen = np.flatnonzero(counts == 0)
        factors[unseen] = self._weights.take(context_idx.take(unseen))
        return counts > 0, factors


def _approximate_argsort(words: np.ndarray) -> np.ndarray:
    """Return row indices sorted by the low bits of the first two ids. Sorting packed integers is much faster than argsort."""
    row_bits = words.shape[1].bit_length()
    id_bits = (63 - row_bits) // 2
    packed = np.arange(words.shape[1])
    for shift, ids in zip((row_bits + id_bits, row_bits), words):
        packed |= (ids & ((1 << id_bits) - 1)) << shift
    return np.sort(packed) & ((1 << row_bits) - 1)
