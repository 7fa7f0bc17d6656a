import random

import numpy as np
import pytest

from tabwright.llm import decontamination
from tabwright.llm.decontamination import (
    WuManber,
    drop_contaminated,
    find_contamination,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    generate_text,
    tokenize_words,
)

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_matches_brute_force(text, items):
    words = tokenize_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, WORD_PATTERN)
        ngram_size = min(len(item_words), 10)
        item_ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in item_ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("part_bytes", [1 << 20, 400])
def test_contamination_matches_brute_force_with_one_or_more_partitions(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = random.Random(1)
    items = [
        (10 + i, generate_text(rng, num_words, 40))
        for i, num_words in enumerate([2, 3, 9, 10, 11, 40, 90])
    ]
    items += [(2, items[-1][1]), items[-2], (3, "ONE"), (4, None), (5, "?!")]
    items += [(None, "Straße, 東京タワー"), (6, "ab " * 12)]
    passages = [
        " ".join(text.split()[rng.randrange(3) :][: rng.randrange(8, 30)])
        for _, text in items[:7] * 6
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(400), 40)} {passage.upper().replace(' ', '_, ')}"
        for passage in passages
    ]
    item_words = items[3][1].split()
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(item_words[:5]),
        " ".join(item_words[5:]),
        items[5][1] + " " + items[6][1],
    ]
    rows = [(None if i == 5 else i, text, i) for i, text in enumerate(texts)]
    docs_df = spark.createDataFrame(
        rows + rows[:7], f"{DOCUMENT_SCHEMA}, row int"
    ).coalesce(2)

    results = find_contamination(
        docs_df, spark.createDataFrame(items, ITEM_SCHEMA)
    ).collect()
    assert len(results) == len(rows) + 7
    for result in results:
        contamination = result.contamination
        matched_positions = [
            position for span in contamination.spans for position in range(*span)
        ]
        assert (
            contamination.n_words,
            matched_positions,
            contamination.item_ids,
        ) == find_matches_brute_force(texts[result.row], items)
        assert contamination.n_hit == len(matched_positions)


def test_wu_manber_skips_most_positions_without_missing_matches():
    rng = np.random.default_rng(0)
    patterns = rng.integers(1, 3_000, (200, 10))
    words = rng.integers(1, 3_000, 50_000)
    match_offsets = np.arange(0, 49_990, 251)
    words[match_offsets[:, None] + np.arange(10)] = patterns
    matcher = WuManber(patterns)
    assert sorted(zip(*matcher.find(words))) == list(zip(match_offsets, range(200)))
    assert len(matcher.stops(words)) < len(words) / 50


def test_handles_empty_inputs(spark):
    docs_df = spark.createDataFrame([(1, "a b")], DOCUMENT_SCHEMA)
    items_df = spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    assert drop_contaminated(docs_df, items_df.limit(0)).collect() == docs_df.collect()
    assert (
        drop_contaminated(docs_df.limit(0), items_df).collect()
        == drop_contaminated(docs_df, items_df).collect()
        == []
    )
