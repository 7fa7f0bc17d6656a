import zlib

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from tabwright.llm import queries
from tabwright.llm.support.pieces import default_tokenizer_path
from tabwright.llm.token_store import StoreSettings, read_token_store, write_token_store
from tests.llm.texts import EDGE_CASE_TEXTS, DOCUMENT_SCHEMA

WIDE_END_ID = 70_000
ROWS = [(5 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
    (2, "a second text"),
    (9, "twice"),
    (9, "twice"),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    docs_df = spark.createDataFrame(
        [(*row, 1) for row in [*ROWS, (None, "no key")]],
        f"{DOCUMENT_SCHEMA}, start int",
    )
    write_token_store(
        docs_df,
        default_tokenizer_path(),
        str(store_dir),
        WIDE_END_ID,
        StoreSettings(file_bytes=150),
    )
    return store_dir


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, store, library_tokenizer
):
    sorted_docs = sorted((doc_id, text or "") for doc_id, text in ROWS)
    expected = [
        library_tokenizer.encode(text).ids + [WIDE_END_ID] for _, text in sorted_docs
    ]
    actual = read_token_store(spark, str(store)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in sorted_docs]
    assert [row.ids for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        list(map(len, expected))
    ).tolist()
    assert len(list(store.glob("*.tok"))) > 2


def test_index_lookup_returns_only_requested_documents(spark, store):
    assert [
        row.ids for row in read_token_store(spark, str(store), only=[5, 77]).collect()
    ] == [[WIDE_END_ID]]


def test_writing_to_existing_store_raises(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(
            spark.createDataFrame(ROWS, DOCUMENT_SCHEMA),
            default_tokenizer_path(),
            str(store),
            2,
        )


def test_mismatched_compression_dictionary_raises(spark, tmp_path):
    write_token_store(
        spark.createDataFrame([(1, "some text")], DOCUMENT_SCHEMA),
        default_tokenizer_path(),
        str(tmp_path),
        2,
    )
    # Deliberately corrupt the compression dictionary.
    (tmp_path / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="dictionary"):
        read_token_store(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_token_store(
        spark.createDataFrame([], DOCUMENT_SCHEMA),
        default_tokenizer_path(),
        str(tmp_path),
        2,
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_query_checksums_all_ids_and_dictionary_improves_compression(
    spark, data_root, library_tokenizer
):
    data_dir = str(data_root / "sf0.01")
    docs = sorted(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    offset = bytes_with_dict = bytes_without_dict = 0
    for (doc_id, text), row in zip(
        docs, sorted(queries.stored_token_ids(spark, data_dir).collect()), strict=True
    ):
        ids = np.array(library_tokenizer.encode(text).ids + [2], "<u4")
        assert row[:4] == (doc_id, offset, len(ids), zlib.crc32(ids))
        offset += len(ids)
        if len(ids) < 500:
            bytes_with_dict += row.stored_bytes
            bytes_without_dict += len(zstandard.compress(ids.astype("<u2")))
    assert bytes_with_dict < 0.9 * bytes_without_dict
