"""Exact n-gram Jaccard self-join using vertical partitioning.

The global n-gram ordering is partitioned into fragments, which splits each document into segments.
A pair's overlap is computed per fragment and summed. Prefix filtering selects the candidate pairs:
two documents can only be similar if their prefixes (their rarest n-grams) intersect.

These functions read the integer ``key`` and the ``text`` column and ignore all others. Words are
split on ASCII whitespace, with A-Z lowercased. A text with fewer than n words is a single n-gram;
a null or blank text has no n-grams and matches nothing. Rows are deduplicated by key, keeping the
lexicographically greatest text. Rows with a null key are dropped, and empty input produces no
rows.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import column
from tabwright.llm.shingles import SimilaritySettings, build_ordered_shingle_sets
from tabwright.llm.support.components import connected_components, rename
from tabwright.llm.support.frames import (
    IntermediateTables,
    broadcast_if_small,
    configure_executors,
    with_group_minimum,
)

# Posting lists longer than this are salted into buckets of about this size for the candidate join.
PIECE_POSTINGS = 1_000

_SHRINK_RATIO_THRESHOLD = 0.75


class SimilarityGraph(NamedTuple):
    """``members``: ``doc_id``, ``n_shingles`` and ``representative_id``, the minimum id with the same shingle set.

    ``pairs``: ``left_id`` < ``right_id``, ``overlap`` and ``similarity`` for each pair of similar representatives.
    """

    members: DataFrame
    pairs: DataFrame


def build_jaccard_graph(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    key: str = "doc_id",
    text: str = "text",
) -> SimilarityGraph:
    """Build the full similarity graph over distinct shingle sets.

    A group of m near-duplicates has about m * m / 2 edges; see ``find_jaccard_components``.
    """
    join = _SimilarityJoin(docs, similarity, key, text)
    edges = join.verified(
        join.open_pairs(join.postings, join.open_lists(join.postings, 0))
    )
    similarity_expr = "overlap / (a_size + b_size - overlap) AS similarity"
    return SimilarityGraph(
        join.members.selectExpr(
            "doc AS doc_id", "size AS n_shingles", "representative AS representative_id"
        ),
        edges.selectExpr("a AS left_id", "b AS right_id", "overlap", similarity_expr),
    )


def find_jaccard_components(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

    Pairs that are already connected are skipped. Large groups are first connected by comparing
    each document with one hub, so m near-duplicates cost about m comparisons. All remaining
    unconnected candidate pairs are then verified, which makes the components exact.
    """
    join = _SimilarityJoin(docs, similarity, key, text)
    postings = join.postings
    edge_dfs = []
    previous_comparisons = math.inf
    n_postings = postings.count()
    while True:
        list_stats = join.open_lists(postings, len(edge_dfs))
        comparisons = (
            list_stats.agg(
                F.sum(F.col("outsiders").cast("double") * F.col("postings"))
            ).first()[0]
            or 0
        )
        if (
            comparisons <= n_postings
            or comparisons > _SHRINK_RATIO_THRESHOLD * previous_comparisons
        ):
            break
        edge_dfs.append(join.verified(join.hub_pairs(postings, list_stats)))
        components = connected_components(
            reduce(DataFrame.union, edge_dfs), join.tables
        )
        active_postings = postings.join(list_stats, "rank", "left_semi")
        postings = join.tables.store(
            rename(active_postings, "group", components), "postings"
        )
        previous_comparisons = comparisons

    edge_dfs.append(join.verified(join.open_pairs(postings, list_stats)))
    components = connected_components(reduce(DataFrame.union, edge_dfs), join.tables)
    min_ids = with_group_minimum(
        components, "component", F.col("node"), "least", "node"
    )
    min_ids = join.tables.store(
        min_ids.selectExpr("node", "least AS component"), "least"
    )
    grouped = rename(join.members, "representative", min_ids)
    return grouped.selectExpr(
        "doc AS doc_id", "size AS n_shingles", "representative AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each ``find_jaccard_components`` component, preserving all columns."""
    duplicate_ids = (
        find_jaccard_components(docs, similarity, key, text)
        .filter("doc_id != component_id")
        .selectExpr("doc_id AS doc")
    )
    return (
        _deduplicate_by_key(docs, key, text)
        .join(broadcast_if_small(duplicate_ids), "doc", "left_anti")
        .select("row.*")
    )


def _deduplicate_by_key(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Return one ``row`` struct per ``doc`` key. Texts are shuffled only if there are duplicate keys."""
    rows = docs.select(
        column(key).cast("long").alias("doc"), F.struct("*").alias("row")
    ).filter("doc IS NOT NULL")
    if rows.groupBy("doc").count().filter("count > 1").isEmpty():
        return rows
    return rows.groupBy("doc").agg(
        F.max_by("row", F.coalesce(F.col("row")[text], F.lit(""))).alias("row")
    )


class _SimilarityJoin:
    """Candidate generation and verification over the segments and prefix postings of a corpus."""

    def __init__(
        self, docs: DataFrame, similarity: SimilaritySettings, key: str, text: str
    ):
        configure_executors(docs.sparkSession)
        self.similarity = similarity
        self.tables = IntermediateTables(docs.sparkSession, "jaccard")
        texts = _deduplicate_by_key(docs, key, text).select(
            "doc", F.col("row")[text].cast("string").alias("text")
        )
        self.members, self._sets = build_ordered_shingle_sets(
            texts, similarity, self.tables
        )

        # Positional filter: overlap is at most ``rest``, the n-gram count from the first shared n-gram onward.
        min_overlap = F.expr(f"(size * {similarity.percent} + 99) div 100")
        prefix = F.slice("ranks", 1, (F.size("ranks") - min_overlap + 1).cast("int"))
        flattened = self._sets.withColumn("ranks", F.flatten("segments.ranks"))
        exploded = flattened.withColumn("shared", F.size("ranks")).select(
            "doc", "size", "shared", F.posexplode(prefix)
        )
        postings = exploded.selectExpr(
            "col AS rank",
            "doc",
            "size",
            "bigint(shared - pos) AS rest",
            "1 - shared / size AS oddness",
            "doc AS group",
        )
        self.postings = self.tables.store(postings, "postings")

    def open_lists(self, postings: DataFrame, attempt: int) -> DataFrame:
        """Return statistics for each n-gram whose posting list spans multiple groups.

        These include the largest group (``main``), the number of postings outside it (``outsiders``)
        and a ``hub``. The first n-gram shared by two similar sets is always flagged ``early`` in the
        smaller set, so lists without such a posting are pruned. On the first attempt, the hub is the
        set with the lowest fraction of unshared n-grams, which among near-duplicates is the original.
        Later attempts pick a hub pseudorandomly.
        """
        priority = F.struct(
            F.col("oddness") if attempt == 0 else F.lit(0.0),
            F.xxhash64("doc", F.lit(attempt)),
        )
        hub = F.struct(priority.alias("priority"), "doc", "size", "rest", "group")
        is_early = self.similarity.reached(F.col("rest"), F.col("size"), F.col("size"))
        group_stats = postings.groupBy("rank", "group").agg(
            F.count("*").alias("n"),
            F.min(hub).alias("hub"),
            F.max(is_early).alias("early"),
        )
        list_stats = group_stats.groupBy("rank").agg(
            F.sum("n").alias("postings"),
            (F.sum("n") - F.max("n")).alias("outsiders"),
            F.max(F.struct("n", "group"))["group"].alias("main"),
            F.min("hub").alias("hub"),
            F.max("early").alias("early"),
        )
        return self.tables.store(list_stats.filter("outsiders > 0 AND early"), "lists")

    def hub_pairs(self, postings: DataFrame, list_stats: DataFrame) -> DataFrame:
        """Pair each set with the top-priority hub that is in another group and could be similar to it."""
        joined = postings.select(
            "rank", F.struct("doc", "size", "rest", "group").alias("own")
        ).join(list_stats, "rank")
        best_hubs = (
            joined.filter(self._possible("own", "hub"))
            .groupBy("own.doc")
            .agg(F.min("hub").alias("hub"))
        )
        return best_hubs.selectExpr("doc AS a", "hub.doc AS b")

    def open_pairs(self, postings: DataFrame, list_stats: DataFrame) -> DataFrame:
        """Return all cross-group candidate pairs. Members of a list's main group are never joined to each other."""
        n_buckets = F.ceil(F.col("postings") / PIECE_POSTINGS)
        posting = F.struct(
            "doc",
            "size",
            "rest",
            "group",
            (F.col("group") == F.col("main")).alias("in_main"),
        )
        with_stats = postings.join(list_stats, "rank")
        salted = with_stats.select(
            "rank",
            F.pmod(F.xxhash64("doc"), n_buckets).alias("piece"),
            posting.alias("other"),
        )
        all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("piece")
        replicated = with_stats.filter("group != main").select(
            "rank", all_salts, posting.alias("own")
        )
        joined = replicated.join(salted, ["rank", "piece"]).filter(
            "other.in_main OR own.doc < other.doc"
        )
        pairs = joined.filter(self._possible("own", "other"))
        return pairs.selectExpr(
            "least(own.doc, other.doc) AS a", "greatest(own.doc, other.doc) AS b"
        ).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the similarity threshold."""
        pairs = self.tables.store(pairs, "pairs")
        fragment_overlaps = (
            pairs.join(self._segments(pairs, "a"), "a")
            .join(self._segments(pairs, "b"), ["b", "fragment"])
            .withColumn("overlap", F.size(F.array_intersect("a_ranks", "b_ranks")))
        )
        total_overlaps = fragment_overlaps.groupBy("a", "b", "a_size", "b_size").agg(
            F.sum("overlap").alias("overlap")
        )
        is_similar = self.similarity.reached(
            *map(F.col, ("overlap", "a_size", "b_size"))
        )
        return self.tables.store(total_overlaps.filter(is_similar), "links")

    def _segments(self, pairs: DataFrame, side: str) -> DataFrame:
        doc_ids = broadcast_if_small(pairs.select(F.col(side).alias("doc")).distinct())
        segments = self._sets.join(doc_ids, "doc", "left_semi").select(
            "doc", "size", F.inline("segments")
        )
        return segments.toDF(side, f"{side}_size", "fragment", f"{side}_ranks")

    def _possible(self, left: str, right: str) -> Column:
        left, right = F.col(left), F.col(right)
        max_overlap = F.least(left["rest"], right["rest"])
        return (left["group"] != right["group"]) & self.similarity.reached(
            max_overlap, left["size"], right["size"]
        )
