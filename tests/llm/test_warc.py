import base64
import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm import queries, warc, warc_format
from tests.llm.texts import EDGE_CASE_TEXTS

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_RESPONSE_HEADERS = {"WARC-Type": "response", "Content-Type": "application/http"}


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def segments(record_id, block, total_length=None):
    """Split a response into three serialised WARC segments."""
    continuation = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": record_id}
    segment_headers = [
        WARC_RESPONSE_HEADERS | {"WARC-Record-ID": record_id},
        continuation,
        continuation | {"WARC-Segment-Total-Length": total_length or len(block)},
    ]
    parts = zip(segment_headers, [block[:40], block[40:-9], block[-9:]])
    return [
        warc_format.serialize_record(headers | {"WARC-Segment-Number": n}, part)
        for n, (headers, part) in enumerate(parts, 1)
    ]


@given(st.binary(min_size=8), st.integers(1, 7))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    headers, body = warc_format.split_http(
        warc_format.build_http_response(payload, chunk_bytes)
    )
    assert (
        headers["transfer-encoding"] == "chunked"
        and warc_format.decode_chunked_body(body) == payload
    )
    with pytest.raises(ValueError):
        warc_format.decode_chunked_body(body[:-6])


def test_chunk_extensions_and_trailers_are_dropped():
    assert (
        warc_format.decode_chunked_body(
            b"A;name=1\r\n0123456789\r\n1\nx\n0\r\nExpires: never\r\n\r\n"
        )
        == b"0123456789x"
    )


def test_edge_case_pages_round_trip_across_files(spark, tmp_path):
    # The last page deliberately mimics WARC record framing.
    texts = [
        *EDGE_CASE_TEXTS,
        "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40,
    ] * 2
    rows = [
        (i, None if i % 2 else "http://a.example/é \r\nWARC-Type: x", text)
        for i, text in enumerate(texts)
    ]
    pages_df = spark.createDataFrame(
        [(*row, 1) for row in [*rows, rows[8], (None, "u", "one")]],
        f"{PAGE_SCHEMA}, payload int",
    )
    settings = warc.ArchiveSettings(
        chunk_bytes=37, segment_bytes=1_000, file_bytes=8_000, least_revisit_bytes=1
    )
    assert warc.write_archives(pages_df, str(tmp_path), settings).count() > 3

    records = warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()
    by_page_id = {row.page_id: row for row in records}
    assert (
        len(records) == len(rows) + 1
        and by_page_id[None].payload == b"one"
        and by_page_id[8].segments > 90
    )
    assert (
        by_page_id[0].url == "http://a.example/%C3%A9%20%0D%0AWARC-Type:%20x"
        and by_page_id[1].url == "about:blank"
    )
    for page_id, text in enumerate(texts):
        row, payload, original_id = (
            by_page_id[page_id],
            (text or "").encode(),
            texts.index(text),
        )
        assert (row.error, row.payload_bytes, row.payload_digest) == (
            None,
            len(payload),
            digest(text),
        )
        if original_id < page_id and payload:
            assert (row.record_type, row.refers_to, row.refers_to_record) == (
                "revisit",
                original_id,
                by_page_id[original_id].record_id,
            )
        else:
            assert (row.record_type, row.payload) == ("response", payload)


def test_corruption_is_reported_per_record(spark, tmp_path):
    # These archives are deliberately corrupted for the test.
    payload = bytes(range(256))
    block = warc_format.build_http_response(payload, 50)
    intact, missing_middle, missing_first, missing_last = (
        segments(name, block) for name in ("whole", "gap", "headless", "endless")
    )
    bad_digest_headers = WARC_RESPONSE_HEADERS | {
        "WARC-Record-ID": "forged",
        "WARC-Payload-Digest": "sha1:" + digest("other"),
    }
    plain_records = [
        intact[2],
        intact[1],
        *missing_middle[::2],
        *missing_first[1:],
        *missing_last[:2],
        *segments("long", block, len(block) + 1),
    ]
    gzip_records = [
        intact[1],
        intact[0],
        *segments("chunks", block[:-30]),
        warc_format.serialize_record(bad_digest_headers, block),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records)) + gzip.compress(intact[0])[:30]
    )

    by_record_id = {
        row.record_id: row
        for row in warc.read_archives(
            warc.list_archives(spark, str(tmp_path))
        ).collect()
    }
    assert by_record_id["whole"].payload == payload
    assert {record_id: row.error for record_id, row in by_record_id.items()} == {
        "whole": None,
        "gap": "missing_segment",
        "headless": "missing_segment",
        "endless": "missing_segment",
        "long": "wrong_length",
        "chunks": "bad_chunks",
        "forged": "wrong_digest",
        None: "unreadable",
    }


def test_skewed_origin_ids_are_validated_without_collecting_segments(
    spark, tmp_path, monkeypatch
):
    # These archives are deliberately corrupted for the test.
    block = warc_format.build_http_response(b"x" * 100, 50)
    continuation = {"WARC-Type": "continuation", "WARC-Segment-Number": 2}
    monkeypatch.setattr(warc, "LARGEST_RECORD_BYTES", len(block))
    invalid_segments = [
        warc_format.serialize_record(
            continuation | {"WARC-Segment-Origin-ID": origin_id}, b"%d" % i
        )
        for origin_id in ("crowded", None)
        for i in range(500)
    ]
    bad_number_headers = continuation | {
        "WARC-Segment-Origin-ID": "unnumbered",
        "WARC-Segment-Number": "two",
    }
    records = [
        *invalid_segments,
        *segments("crowded", block),
        *segments("repeated", block) * 500,
    ]
    records += [*segments("large", block + b"\r\n"), *segments("unnumbered", block)]
    (tmp_path / "a.warc").write_bytes(
        b"".join(records) + warc_format.serialize_record(bad_number_headers, b"")
    )

    actual = warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()
    assert sorted((row.record_id or "", row.error, row.payload) for row in actual) == [
        ("", "missing_segment", None),
        ("crowded", "conflicting_segments", None),
        ("large", "too_large", None),
        ("repeated", None, b"x" * 100),
        ("unnumbered", "missing_segment", None),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        warc.read_archives(
            warc.write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )


def test_archived_pages_query_deduplicates_empty_pages_as_revisits(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(9, "a", ""), (4, "b", None), (5, "c", "é")], PAGE_SCHEMA
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(
        row[:5] for row in queries.archived_pages(spark, str(tmp_path)).collect()
    ) == [
        (4, 0, digest(""), "response", None),
        (5, 2, digest("é"), "response", None),
        (9, 0, digest(""), "revisit", 4),
    ]
