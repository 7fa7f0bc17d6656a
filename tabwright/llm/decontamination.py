"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words.

The patterns are all sliding word windows of the benchmark items. A shift table, indexed by the
last two words in the search window, gives the distance to skip. When the shift is zero, the hash
of those words selects a bucket of candidate patterns, which are verified word by word.
Many cursors advance through a batch at once, so each step is vectorized.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tabwright.functions.values import column
from tabwright.llm.support.frames import IntermediateTables, configure_executors
from tabwright.llm.support.keys import fingerprint, lengths_to_offsets, concat_ranges
from tabwright.llm.support.words import NON_ALPHANUMERIC, Words
from tabwright.operators.ranking import running_totals

WINDOW_WORDS = 10
# Limit on the benchmark text that is indexed and broadcast at a time.
PART_BYTES = 4 << 20

_BLOCK_WORDS = 2
_WORDS_PER_CURSOR = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    key: str = "doc_id",
    text: str = "text",
    output: str = "contamination",
) -> DataFrame:
    """Add a struct column describing where each text matches a window of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An
    item with fewer than ``window`` words is a single window. The struct has ``n_words``, ``n_hit``
    (number of words covered by a match), ``spans`` (those words as zero-based, half-open ranges
    from ``start`` to ``end``) and ``item_ids`` (distinct, ascending).

    A null or empty text has no words. Items without words match nothing, and an item with a null
    id is matched but not listed. Each input row produces one output row. Other columns are
    preserved, except that an existing ``output`` column is replaced.

    Documents are not shuffled unless the benchmark exceeds ``PART_BYTES``. In that case each
    additional part requires a separate pass, and its hits are joined back on ``key`` and text.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = docs.sparkSession
    configure_executors(spark)
    id_type = benchmark.schema["item_id"].dataType
    indexes = (
        spark.sparkContext.broadcast(BenchmarkWindowIndex(part, window))
        for part in _split_benchmark(benchmark)
    )
    first_result = _search(next(indexes), id_type, column(text))

    join_key = F.struct(
        column(key).alias("key"), F.xxhash64(column(text)).alias("text")
    )
    tables = IntermediateTables(spark, "contamination")
    extra_hit_dfs = []
    for index in indexes:
        hits = docs.select(
            join_key.alias("row"), _search(index, id_type, column(text)).alias("hits")
        )
        extra_hit_dfs.append(
            tables.store(hits.filter("hits.n_hit > 0").distinct(), "hits")
        )
        index.destroy()
    if not extra_hit_dfs:
        return docs.withColumn(output, first_result)

    extra_hits = (
        reduce(DataFrame.union, extra_hit_dfs)
        .groupBy("row")
        .agg(F.collect_list("hits").alias("others"))
    )
    doc_struct = F.struct(*[column(name) for name in docs.columns])
    joined = docs.select(
        doc_struct.alias("doc"), join_key.alias("row"), first_result.alias("own")
    ).join(extra_hits, "row", "left")
    all_results = F.concat(F.array("own"), F.coalesce("others", F.array()))
    columns = [
        F.col("doc")[name].alias(name) for name in docs.columns if name != output
    ]
    return joined.select(*columns, _merge_search_results(all_results).alias(output))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns."""
    temp_col = "_" * max(map(len, docs.columns)) + "found"
    annotated = find_contamination(docs, benchmark, window, key, text, temp_col)
    return annotated.filter(F.col(temp_col)["n_hit"] == 0).drop(temp_col)


class WuManber:
    """Matcher for distinct patterns of equal length. Word ids start at 1, and 0 matches nothing."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, self.length)
        self._bits = int(np.clip(patterns.size.bit_length() + 1, 10, 24))

        self._shift = np.full(
            1 << self._bits, min(self.length - self._block + 1, 255), np.uint8
        )
        for end in range(self._block, self.length + 1):
            self._shift[self._slots(patterns[:, end - self._block : end].T)] = min(
                self.length - end, 255
            )

        keys = self._bucket_keys(patterns)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match, including overlapping matches."""
        starts = self.stops(words) - self.length + 1
        windows = words[starts[:, None] + np.arange(self.length)]
        keys = self._bucket_keys(windows)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        window_ids = np.repeat(np.arange(len(starts)), bucket_sizes)
        pattern_ids = self._order[concat_ranges(bucket_starts, bucket_sizes)]
        is_match = (windows[window_ids] == self.patterns[pattern_ids]).all(axis=1)
        return starts[window_ids[is_match]], pattern_ids[is_match]

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Return candidate match end positions: those that are not skipped and have a shift of zero."""
        cursors = np.arange(self.length - 1, len(words), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(words))
        block_offsets = np.arange(1 - self._block, 1)[:, None]
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shift[self._slots(words[cursors + block_offsets])]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return fingerprint(blocks) & ((1 << self._bits) - 1)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Pack the suffix bucket and prefix hash into one key, so large buckets can be binary searched."""
        prefix_hash = fingerprint(windows[:, : -self._block].T) & 0xFFFFFFFF
        return self._slots(windows[:, -self._block :].T) << 32 | prefix_hash


class BenchmarkWindowIndex:
    """Index of benchmark windows. Uses one matcher per length so short items do not limit shifts for longer ones."""

    def __init__(self, items: pa.Table, window: int):
        item_ids = items["item_id"].combine_chunks()
        self._item_ids = item_ids.drop_null().unique().sort()
        item_indices = pc.index_in(item_ids, self._item_ids).fill_null(-1).to_numpy()
        words = Words.split(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        encoded = pc.dictionary_encode(words.to_arrow())
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy() + 1

        self._matchers = []
        word_counts = words.counts()
        lengths = np.minimum(word_counts, window)
        for length in np.unique(lengths[lengths > 0]):
            item_rows = np.flatnonzero(lengths == length)
            window_counts = word_counts[item_rows] - length + 1
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)
            patterns, pattern_ids = np.unique(
                windows[concat_ranges(words.offsets[item_rows], window_counts)],
                axis=0,
                return_inverse=True,
            )
            items_by_pattern = _collect_distinct_by_group(
                pattern_ids,
                np.repeat(item_indices[item_rows], window_counts),
                len(patterns),
            )
            self._matchers.append((WuManber(patterns), items_by_pattern))

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = Words.split(texts, NON_ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        # Insert a 0 sentinel after each text so matches and spans cannot cross text boundaries.
        word_ids = np.insert(word_ids, words.offsets[1:], 0)
        text_starts = words.offsets + np.arange(len(words.offsets))

        coverage_deltas = np.zeros(len(word_ids) + 1, np.int32)
        hit_texts = [np.empty(0, np.int64)]
        hit_items = [np.empty(0, np.int64)]
        for matcher, items_by_pattern in self._matchers:
            starts, pattern_ids = matcher.find(word_ids)
            coverage_deltas[starts] += 1
            coverage_deltas[starts + matcher.length] -= 1
            patterns_by_text = _collect_distinct_by_group(
                np.searchsorted(text_starts, starts, "right") - 1,
                pattern_ids,
                len(texts),
            )
            items = items_by_pattern.take(patterns_by_text.values)
            hit_texts.append(
                patterns_by_text.value_parent_indices()
                .take(items.value_parent_indices())
                .to_numpy()
            )
            hit_items.append(items.flatten().to_numpy())

        is_hit = np.cumsum(coverage_deltas) > 0
        span_starts, span_ends = (
            np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
        )
        span_offsets = np.searchsorted(span_starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [span_starts - base_offsets, span_ends - base_offsets], ["start", "end"]
        )
        items = _collect_distinct_by_group(
            np.concatenate(hit_texts), np.concatenate(hit_items), len(texts)
        )
        fields = {
            "n_words": words.counts(),
            "n_hit": np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets]),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "item_ids": pa.ListArray.from_arrays(
                items.offsets, self._item_ids.take(items.values)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _collect_distinct_by_group(
    group_ids: np.ndarray, value: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Return the distinct non-negative values of each group in ascending order."""
    pairs = np.unique((group_ids.astype(np.int64) << 32 | value)[value >= 0])
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs >> 32, np.arange(n_groups + 1)), pairs & 0xFFFFFFFF
    )


def _split_benchmark(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the benchmark in one or more parts, each smaller than ``PART_BYTES`` plus one item."""
    items = benchmark.select("item_id", F.col("text").cast("string")).filter(
        F.col("text").isNotNull()
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")).cast("long")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= PART_BYTES:
        yield items.toArrow()
        return
    partitioned = running_totals(
        items, [], [F.xxhash64("text"), "item_id"], {"reached": item_bytes}
    )
    partitioned = partitioned.select(
        "item_id",
        "text",
        F.floor((F.col("reached") - item_bytes) / PART_BYTES).alias("part"),
    )
    partitioned = IntermediateTables(benchmark.sparkSession, "benchmark").store(
        partitioned, "parts"
    )
    for part in range(total_bytes // PART_BYTES + 1):
        yield partitioned.filter(F.col("part") == part).drop("part").toArrow()


def _search(index, id_type: DataType, text: Column) -> Column:
    def search_texts(texts: pa.Array) -> pa.Array:
        return index.value.search(texts)

    spans_type = "array<struct<start: long, end: long>>"
    schema = f"n_words long, n_hit long, spans {spans_type}, item_ids array<{id_type.simpleString()}>"
    return F.arrow_udf(search_texts, schema)(text.cast("string"))


def _merge_search_results(results: Column) -> Column:
    """Merge a text's search results from multiple benchmark parts into one struct."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span["start"] <= last_span["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    spans = F.aggregate(
        F.array_sort(F.flatten(results["spans"])), empty_spans, merge_span
    )
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return F.struct(
        results[0]["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(results["item_ids"]))).alias(
            "item_ids"
        ),
    )
