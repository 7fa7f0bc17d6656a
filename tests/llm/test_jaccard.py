import itertools
import random

import pytest
from pyspark.sql import functions as F

from tabwright.llm import jaccard
from tabwright.llm.shingles import SimilaritySettings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    apply_random_edits,
    generate_text,
    tokenize_words,
)


def extract_shingles(text, shingle_size):
    words = tokenize_words(text)
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
        if words
    )


def find_similar_pairs(shingle_sets, threshold_pct):
    return {
        (a, b): overlap
        for a, b in itertools.combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    }


@pytest.fixture(scope="module")
def rows():
    """Build documents with near-threshold clusters, a chain of successive edits, a shared passage and a pair at exactly 80% similarity."""
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c",
        "a b",
    ]
    for num_words in (30, 80, 200):
        original = generate_text(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(1 + num_words // 30))
            for _ in range(40)
        ]
    texts.append(generate_text(rng, 100))
    texts += itertools.accumulate(
        range(15), lambda text, _: apply_random_edits(rng, text, 2), initial=texts[-1]
    )
    passage = generate_text(rng, 60)
    texts += [f"{passage} {generate_text(rng, rng.randrange(30))}" for _ in range(40)]
    return list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


def test_components_match_brute_force(spark, rows, relayed, monkeypatch):
    monkeypatch.setattr(jaccard, "PIECE_POSTINGS", 5)
    shingle_sets = {doc_id: extract_shingles(text, 5) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    pairs = find_similar_pairs(shingle_sets, 80)
    while unmerged_pairs := [
        (a, b) for a, b in pairs if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_pairs:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    results = jaccard.find_jaccard_components(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).collect()
    assert sorted(map(tuple, results)) == sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def test_graph_contains_all_edges_between_distinct_shingle_sets(spark, rows):
    shingle_sets = {doc_id: extract_shingles(text, 3) for doc_id, text in rows}
    representative_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    graph = jaccard.build_jaccard_graph(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        SimilaritySettings(words=3, percent=70),
    )
    members = {row.doc_id: row.representative_id for row in graph.members.collect()}
    assert members == {
        doc_id: representative_ids.get(shingles, doc_id)
        for doc_id, shingles in shingle_sets.items()
    }
    expected = find_similar_pairs(
        {doc_id: shingles for shingles, doc_id in representative_ids.items()}, 70
    )
    assert {
        (row.left_id, row.right_id): row.overlap for row in graph.pairs.collect()
    } == expected


def test_large_near_duplicate_cluster_verifies_linear_number_of_pairs(
    spark, monkeypatch
):
    rng = random.Random(4)
    pair_counts = []
    original_verified = jaccard._SimilarityJoin.verified
    base_text = generate_text(rng, 300)

    def verified_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(jaccard._SimilarityJoin, "verified", verified_spy)
    docs_df = spark.createDataFrame(
        [(doc_id, apply_random_edits(rng, base_text, 2)) for doc_id in range(1_500)],
        DOCUMENT_SCHEMA,
    )
    assert (
        jaccard.find_jaccard_components(docs_df).filter("component_id = 0").count()
        == 1_500
    )
    assert sum(pair_counts) < 3 * 1_500


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A  B"),
        (5, "x"),
        (5, "y"),
        (6, "y"),
        (None, "z"),
        (7, None),
        (8, ""),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"component_id": F.lit(0), "row": F.create_map()}
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (3, "a b"),
        (5, "y"),
        (7, None),
        (8, ""),
    ]


def test_empty_input_has_no_components(spark):
    assert (
        jaccard.find_jaccard_components(
            spark.createDataFrame([], DOCUMENT_SCHEMA)
        ).collect()
        == []
    )
