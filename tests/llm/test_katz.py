import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tabwright.llm import katz, queries
from tabwright.llm.katz import KatzModel, KatzSettings, train_katz
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    generate_text,
    tokenize_words,
)


def ngrams(text, order):
    tokens = ["<start> "] * (order - 1) + tokenize_words(text) + ["<end> "]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def fit_reference_katz(texts, order):
    """Fit a textbook Katz backoff model and return a function that computes a text's log10 probability."""
    next_word_counts = defaultdict(Counter)
    discounts = {}
    for ngram_size in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, ngram_size))
        n = Counter(counts.values())
        for ngram, count in counts.items():
            next_word_counts[ngram[:-1]][ngram[-1]] = count
        for r in (r for r in range(1, 6) if n[r]):
            discount = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
                1 - 6 * n[6] / n[1]
            )
            discounts[ngram_size, r] = discount if 0 < discount < 1 else 1

    @cache
    def discounted_probabilities(context):
        discounted_counts = {
            word: count * discounts.get((len(context) + 1, count), 1)
            for word, count in next_word_counts[context].items()
        }
        total = next_word_counts[context].total() + (
            discounted_counts == next_word_counts[context]
        )
        return {word: count / total for word, count in discounted_counts.items()}

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(
                probability(context[1:], word)
                for word in discounted_probabilities(context)
            )
            if context
            else 0
        )
        return (1 - sum(discounted_probabilities(context).values())) / (
            1 - lower_order_mass
        )

    def probability(context, word):
        return discounted_probabilities(context).get(word) or backoff_weight(
            context
        ) * (probability(context[1:], word) if context else 1)

    return lambda text: sum(
        math.log10(probability(ngram[:-1], ngram[-1])) for ngram in ngrams(text, order)
    )


@pytest.mark.parametrize(
    "settings",
    [KatzSettings(order=1, waves=1), KatzSettings(order=4, frequent_words=20)],
)
def test_scores_match_reference_model(spark, tmp_path, relayed, settings):
    rng = random.Random(5)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *["always the same"] * 9,
        *(generate_text(rng, rng.randrange(60), 900) for _ in range(150)),
    ]
    eval_texts = [
        *train_texts[:30],
        "always the other",
        "never seen",
        *(generate_text(rng, 40, 1_500) for _ in range(30)),
    ]
    train_katz(
        spark.createDataFrame([(None, text) for text in train_texts], DOCUMENT_SCHEMA),
        str(tmp_path),
        settings,
    )
    scores_df = KatzModel.load(str(tmp_path)).score(
        spark.createDataFrame(list(enumerate(eval_texts)), DOCUMENT_SCHEMA)
    )
    expected = list(map(fit_reference_katz(train_texts, settings.order), eval_texts))
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        expected, rel=1e-9
    )
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.enableVectorizedReader", "false")
    unigrams_df = session.read.parquet(f"{tmp_path}/counts/order=1")
    assert unigrams_df.groupBy().sum("count").first()[0] == sum(
        len(tokenize_words(text)) + 1 for text in train_texts
    )


def test_conditional_probabilities_sum_to_one(spark, tmp_path):
    rng = random.Random(6)
    docs_df = spark.createDataFrame(
        [(doc_id, generate_text(rng, 20, 60)) for doc_id in range(60)], DOCUMENT_SCHEMA
    )
    layout = train_katz(docs_df, str(tmp_path)).layout
    load_shard = cache(lambda order, shard_id: katz.NgramShard(layout, order, shard_id))

    def probability(*ngram):
        column = np.array(ngram)[:, None]
        (is_observed,), (factor,) = load_shard(
            len(ngram), layout.shard_of(column)[0]
        ).factors(column)
        return (
            factor
            if is_observed or len(ngram) == 1
            else factor * probability(*ngram[1:])
        )

    unknown_id = -1
    for context in [
        (0, 0),
        (0, 1),
        (1, 1),
        (2, 9),
        (30, 31),
        (unknown_id, 3),
        (3, unknown_id),
    ]:
        word_ids = [*range(layout.vocabulary), unknown_id]
        assert sum(
            probability(*context, word_id) for word_id in word_ids
        ) == pytest.approx(1, abs=1e-12)


def test_good_turing_discounts_match_hand_computed_values():
    # With k = 2, 3 * n3 / n1 = 0.3: d1 = (0.6 - 0.3) / 0.7 and d2 = (0.5 - 0.3) / 0.7.
    assert katz.good_turing_discounts(np.array([0, 100, 30, 10])) == pytest.approx(
        [1, 3 / 7, 2 / 7, 1]
    )
    assert katz.good_turing_discounts(np.array([0, 0, 5, 0])).tolist() == [1, 1, 1, 1]


def test_handles_empty_inputs_and_duplicate_or_null_keys(spark, tmp_path):
    docs_df = spark.createDataFrame(
        [(1, "a b", 0), (1, "a b", 0), (None, "c", 0)], f"{DOCUMENT_SCHEMA}, score int"
    )
    model = train_katz(docs_df.limit(0), str(tmp_path), KatzSettings(order=2, waves=1))
    assert set(map(tuple, model.score(docs_df).collect())) == {
        (1, 6, 0, 0.0, 0.0),
        (None, 2, 0, 0.0, 0.0),
    }
    assert model.score(docs_df.limit(0)).collect() == []


def test_query_fits_on_training_split_only(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    }
    counts = Counter(
        ngram for text in train_texts.values() for ngram in ngrams(text, 1)
    )
    total = counts.total()
    reference_scorer = fit_reference_katz(train_texts.values(), 3)
    for row in queries.language_model_scores(spark, data_dir).collect():
        text = texts.pop(row.doc_id)
        token_counts = [counts[ngram] for ngram in ngrams(text, 1)]
        assert row[1:5] == (
            row.doc_id not in train_texts,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, reference_scorer(text)), rel=1e-9
        )
    assert not texts
