import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import bpe, queries
from tabwright.llm.support import pieces
from tabwright.llm.support.pieces import default_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, DOCUMENT_SCHEMA

FRAGMENTS = [
    *" \n\t\u00a0\u3000.,!'aesé0東",
    "  ",
    "the",
    "'ll",
    "ing",
    "aaa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(spark) -> bpe.Vocabulary:
    return bpe.Vocabulary(pieces.read_tokenizer(spark, default_tokenizer_path()))


@pytest.fixture(scope="module")
def encoder(vocabulary) -> bpe.SpeculativeEncoder:
    return bpe.SpeculativeEncoder(vocabulary)


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=8
    )
)
def test_encoding_matches_library_tokenizer(vocabulary, library_tokenizer, texts):
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = vocabulary.pieces.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_pair_compatibility_matches_bpe_merge(vocabulary, encoder):
    rng = np.random.default_rng(0)
    left, right = (50_000 ** rng.random((2, 20_000))).astype(np.int64)
    right[:3_000] = left[:3_000]
    expected = [
        encoder.merge(vocabulary.tokens[a] + vocabulary.tokens[b]) == [a, b]
        for a, b in zip(left, right)
    ]
    assert encoder.compatible(left, right).tolist() == expected and 0 < sum(
        expected
    ) < len(expected)


def test_failing_words_identifies_incorrect_proposals(encoder):
    rng = random.Random(0)
    words = [
        " " + "".join(rng.choices(["th", "e", "in", "er", "ation", "s", "un"], k=3))
        for _ in range(300)
    ]
    proposals = encoder.propose(pa.array(words))
    incorrect_indices = [
        i
        for i, ids in enumerate(proposals.to_pylist())
        if ids != encoder.merge(words[i].encode())
    ]
    assert encoder.failing_words(proposals).tolist() == incorrect_indices and 0 < len(
        incorrect_indices
    ) < len(words)


def test_cache_overflow_does_not_affect_encoding(
    encoder, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(pieces, "CACHED_PIECES", 6)
    cache = pieces.PieceCache(encoder.encode_pieces, [])
    for text in ["a b c d", "d e f g h a b", "h g b a z"]:
        assert cache.encode(pa.array([text])).to_pylist() == [
            library_tokenizer.encode(text).ids
        ]


def test_edge_case_rows_round_trip(spark, library_tokenizer):
    rows = [
        (None if i == 3 else i, text, "clash") for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs_df = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, ids string").coalesce(1)
    decoded_df = bpe.decode(
        bpe.encode(docs_df, default_tokenizer_path()), default_tokenizer_path()
    )
    results = decoded_df.collect()
    assert len(results) == len(rows) and decoded_df.filter("doc_id < 0").collect() == []
    for row in results:
        assert row.ids == library_tokenizer.encode(
            row.text or ""
        ).ids and row.decoded == (row.text or "")


def test_decoding_edge_case_ids_matches_library_tokenizer(
    vocabulary, library_tokenizer
):
    rng = random.Random(0)
    id_sequences = [
        rng.choices([*range(100, 256), 50_256, 50_257, 99_999], k=6)
        for _ in range(2_000)
    ]
    decoded = vocabulary.decode(
        pa.array([*id_sequences, None, [None, -1, 64]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [
        *library_tokenizer.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pieces.read_tokenizer(
            spark, default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k")
        )


def test_query_hashes_match_library_tokenizer(spark, data_root, library_tokenizer):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for row in queries.bpe_round_trip(spark, data_dir).collect():
        text = texts.pop(row.doc_id)
        ids = library_tokenizer.encode(text).ids
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert not texts
