"""Write pages to WARC archives and read archives back, reassembling segmented records.

A large record is stored as a first segment plus continuation records, which may be in any file.
The reader groups segments by origin record ID, sorts them by segment number, validates the total
length and then decodes the HTTP chunked transfer encoding. Only valid records are reassembled.
"""

import base64
import gzip
import io
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm import warc_format
from tabwright.llm.support import files
from tabwright.llm.support.frames import (
    IntermediateTables,
    broadcast_if_small,
    configure_executors,
    materialise,
    with_group_minimum,
)
from tabwright.runtime.storage import unique_folder_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20

# A Spark row must be smaller than 2 GiB, including the record's header fields.
LARGEST_RECORD_BYTES = (2 << 30) - (1 << 20)

# Maps the reader's output column names to WARC header fields.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
    "refers_to": "refers-to-page-id",
}
_SEGMENT_FIELDS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total": "warc-segment-total-length",
}
_DECODED_SCHEMA = pa.schema(
    {
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Writer settings: HTTP chunk, segment and file sizes, and the minimum payload size to deduplicate, in bytes."""

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 1 << 30
    least_revisit_bytes: int = 0
    gzip_level: int = 1


def write_archives(
    pages_df: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to a new ``folder`` and return each file's ``path`` and ``bytes``.

    Payloads are deduplicated: among pages with identical payloads, the one with the lowest ID is
    written as a response record and the rest as revisit records that refer to it. Each record is a
    separate gzip member and identifies its page in a ``Page-ID`` header.

    A null ``html`` is treated as empty, and a null ``url`` defaults to ``about:blank``. Characters
    not allowed in a URL are percent-encoded. A page with a null ID is always written as a response.
    Rows with the same ID and payload produce one record. Other columns are ignored, and an empty
    DataFrame produces no files.
    """
    spark = pages_df.sparkSession
    configure_executors(spark)
    folder, date = (
        files.resolve_empty_folder(spark, folder),
        f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
    )
    payload_col = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"), "url", payload_col
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    hashed_df = with_group_minimum(
        hashed_df, "sha1", F.col("page_id"), "first_id", spread_by="page_id"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_by_record_id = itertools.groupby(
            (row for batch in batches for row in batch.to_pylist()), _record_id
        )
        records = (
            record
            for record_id, group in rows_by_record_id
            for record in _serialize_page(record_id, next(group), date, settings)
        )
        for file_index, first_record in enumerate(records):
            path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            bytes_written = 0
            with files.publishing(path) as stream:
                for record in itertools.chain([first_record], records):
                    bytes_written += stream.write(
                        gzip.compress(record, settings.gzip_level, mtime=0)
                    )
                    if bytes_written >= settings.file_bytes:
                        break
            yield pa.record_batch({"path": [path], "bytes": [bytes_written]})

    # Sort deterministically so that a retried task writes the same files.
    sorted_df = hashed_df.sortWithinPartitions("page_id", "sha1", "url")
    return materialise(
        sorted_df.mapInArrow(write_partition, "path string, bytes long"),
        unique_folder_path(spark, "warc-files"),
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc`` and ``.warc.gz`` file under ``folder``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def read_archives(archives_df: DataFrame) -> DataFrame:
    """Stream the files in the ``path`` column, one per task, and return one row per logical record.

    The output has the record's header fields plus ``segments``, ``payload`` (without HTTP headers
    or chunk framing), ``payload_bytes``, ``payload_digest`` (base32 SHA-1) and ``error``. A revisit
    record has a null payload but reports the size and digest of the payload it refers to.

    Corrupt data never fails the job. Instead, the payload is null and ``error`` is ``unreadable``
    (one row for the rest of the file, with the file path as its ``url``), ``missing_segment``,
    ``conflicting_segments`` (different segments with the same number), ``wrong_length``,
    ``too_large`` (exceeds Spark's row size limit), ``bad_chunks`` or ``wrong_digest``. Identical
    segments are deduplicated. Segments with no origin or record ID are reported together in a
    single ``missing_segment`` row.
    """
    configure_executors(archives_df.sparkSession)
    paths_df = archives_df.select("path").distinct()
    string_columns = [*_HEADER_FIELDS, *_SEGMENT_FIELDS, "error"]
    schema = ", ".join(f"{name} string" for name in string_columns) + ", block binary"
    scanned_df = paths_df.repartitionByRange(
        max(1, paths_df.count()), "path"
    ).mapInArrow(_scan_batches, schema)

    unsegmented_df = scanned_df.filter("number IS NULL").select(
        *_HEADER_FIELDS, F.lit(1).alias("segments"), "error", "block"
    )
    records_df = unsegmented_df.unionByName(
        _reassemble_segments(scanned_df.filter("number IS NOT NULL"))
    )
    header_schema = ", ".join(f"{name} string" for name in _HEADER_FIELDS)
    schema = f"{header_schema}, segments int, payload binary, payload_bytes long, payload_digest string, error string"
    id_casts = {name: F.col(name).try_cast("long") for name in ("page_id", "refers_to")}
    return records_df.mapInArrow(_decode_batches, schema).withColumns(id_casts)


def _record_id(page: dict, id_column: str = "page_id") -> str:
    """Derive a deterministic ID from the page ID and payload, so a revisit can refer to its response without a lookup."""
    return _record_urn(f"{page[id_column]}:{page['sha1'].hex()}")


def _record_urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_page(
    record_id: str, page: dict, date: str, settings: ArchiveSettings
) -> Iterator[bytes]:
    """Serialize a page as a revisit record, or as a response record followed by any continuation records."""
    payload = page["payload"]
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_PUNCTUATION),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page["sha1"]).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if (
        page["page_id"] not in (None, page["first_id"])
        and len(payload) >= settings.least_revisit_bytes
    ):
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page, "first_id"),
            "Refers-To-Page-ID": page["first_id"],
        }
        yield warc_format.serialize_record(
            headers, warc_format.build_http_headers(len(payload))
        )
        return

    block = warc_format.build_http_response(payload, settings.chunk_bytes)
    offsets = range(0, len(block), settings.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_urn(f"{record_id}:{segment_number}"),
                **common_headers,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        segment_headers = headers | {
            "WARC-Segment-Number": segment_number if len(offsets) > 1 else None
        }
        yield warc_format.serialize_record(
            segment_headers, block[offset : offset + settings.segment_bytes]
        )


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            **dict.fromkeys([*_HEADER_FIELDS, *_SEGMENT_FIELDS, "error"], pa.string()),
            "block": pa.binary(),
        }
    )
    rows, buffered_bytes = [], 0
    for row in (
        row
        for batch in batches
        for path in batch["path"].to_pylist()
        for row in _scan_file(path)
    ):
        rows.append(row)
        buffered_bytes += 512 + len(row["block"])
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _scan_file(path: str) -> Iterator[dict]:
    column_to_header = _HEADER_FIELDS | _SEGMENT_FIELDS
    with files.open_input_file(path) as source:
        stream = io.BufferedReader(source, 1 << 20)
        if stream.peek(2)[:2] == b"\x1f\x8b":
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            for headers, block in warc_format.read_records(stream):
                yield {
                    name: headers.get(header)
                    for name, header in column_to_header.items()
                } | {"block": block}
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile):
            yield {"url": path, "error": "unreadable", "block": b""}


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segmented records, validating them first so that no group is larger than its output row."""
    tables = IntermediateTables(segments.sparkSession, "warc-segments")
    segment_number_col = F.coalesce(F.col("number").try_cast("int"), F.lit(0))
    annotated_df = segments.select(
        F.coalesce("origin", "record_id").alias("origin"),
        segment_number_col.alias("number"),
        F.when(segment_number_col == 1, F.struct(*_HEADER_FIELDS)).alias("fields"),
        F.col("total").try_cast("long").alias("total"),
        F.octet_length("block").alias("length"),
        F.xxhash64("block").alias("digest"),
        "block",
    )
    segments = tables.store(annotated_df, "segments")
    invalid_df = tables.store(
        _validate_segments(segments).filter("error IS NOT NULL"), "damaged"
    )

    invalid_ids_df = broadcast_if_small(invalid_df.select("origin"))
    valid_df = segments.filter("origin IS NOT NULL").join(
        invalid_ids_df, "origin", "left_anti"
    )
    # Casting binary to string preserves the bytes and lets array_join concatenate the blocks.
    segment_col = F.struct("number", F.col("block").cast("string").alias("block"))
    grouped_df = valid_df.groupBy("origin").agg(
        F.max("fields").alias("fields"), F.collect_set(segment_col).alias("parts")
    )
    block = F.array_join(F.sort_array("parts")["block"], "").cast("binary")
    reassembled_df = grouped_df.select(
        "origin", "fields", F.size("parts").alias("segments"), block.alias("block")
    )

    header_cols = {name: F.col("fields")[name] for name in _HEADER_FIELDS} | {
        "record_id": F.col("origin")
    }
    records_df = reassembled_df.unionByName(invalid_df, allowMissingColumns=True)
    return records_df.select(
        *[col.alias(name) for name, col in header_cols.items()],
        "segments",
        "error",
        "block",
    )


def _validate_segments(segments: DataFrame) -> DataFrame:
    """Return ``fields``, the ``segments`` count and any ``error`` per ``origin``, without reading the ``block`` column."""
    segment_stats_df = segments.groupBy("origin", "number").agg(
        *[F.max(name).alias(name) for name in ("fields", "total", "length")],
        (F.min("digest") != F.max("digest")).alias("conflict"),
    )
    is_contiguous = (F.min("number") == 1) & (F.max("number") == F.count("*"))
    error = (
        F.when(
            F.isnull("origin") | ~is_contiguous | F.isnull(F.max("total")),
            "missing_segment",
        )
        .when(F.max("conflict"), "conflicting_segments")
        .when(F.sum("length") != F.max("total"), "wrong_length")
        .when(F.sum("length") > LARGEST_RECORD_BYTES, "too_large")
    )
    return segment_stats_df.groupBy("origin").agg(
        F.max("fields").alias("fields"),
        F.count("*").cast("int").alias("segments"),
        error.alias("error"),
    )


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = batch.select(
            ["record_type", "content_type", "declared_digest", "error", "block"]
        ).to_pylist()
        decoded = pa.RecordBatch.from_pylist(
            [_extract_payload(**record) for record in records], _DECODED_SCHEMA
        )
        passthrough = batch.drop_columns(["error", "block"])
        yield pa.record_batch(
            passthrough.columns + decoded.columns,
            passthrough.schema.names + _DECODED_SCHEMA.names,
        )


def _extract_payload(
    record_type: str | None,
    content_type: str | None,
    declared_digest: str | None,
    error: str | None,
    block: bytes,
) -> dict:
    if error:
        return {"error": error}
    algorithm, _, expected_digest = (declared_digest or "").partition(":")
    expected_digest = (
        expected_digest.upper()
        if algorithm.lower() == "sha1" and len(expected_digest) == 32
        else None
    )
    is_http = (content_type or "").lower().startswith("application/http")
    http_headers, body = warc_format.split_http(block) if is_http else ({}, block)
    if record_type == "revisit":
        content_length = http_headers.get("content-length", "")
        payload_bytes = (
            int(content_length)
            if content_length.isdecimal() and len(content_length) < 19
            else None
        )
        return {"payload_bytes": payload_bytes, "payload_digest": expected_digest}

    try:
        payload = (
            warc_format.decode_chunked_body(body)
            if "chunked" in http_headers.get("transfer-encoding", "").lower()
            else body
        )
    except ValueError:
        return {"error": "bad_chunks"}
    digest = warc_format.sha1_base32(payload)
    # Some crawlers compute the digest over the raw body, including its chunk framing.
    if expected_digest not in (
        None,
        digest,
    ) and expected_digest != warc_format.sha1_base32(body):
        return {"error": "wrong_digest"}
    return {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}
