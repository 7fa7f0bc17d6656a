"""On-disk storage for token ids: one zstandard frame per document, compressed with a shared dictionary.

Short documents compress poorly on their own. The shared dictionary provides the missing context,
allowing random access to any document with little storage overhead.

A store is a folder containing ``dictionary.zdict``, a Parquet ``manifest`` and ``part-*.tok`` files:

    header   magic, bytes per token id, SHA-256 of the dictionary
    frames   each document's little-endian token ids, compressed
    index    for each document: id, frame end offset, token count
    footer   number of documents
"""

import hashlib
import itertools
import json
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.values import column
from tabwright.llm.support import files
from tabwright.llm.support.frames import (
    hash_sample,
    configure_executors,
    materialise,
    text_or_empty,
)
from tabwright.llm.support.keys import lengths_to_offsets
from tabwright.llm.support.pieces import PieceCache, read_tokenizer
from tabwright.llm.support.words import to_binary_array, to_utf8_buffers
from tabwright.runtime.arrays import slices_by_weight

_MAGIC = b"TOKZSTD1"
_HEADER = struct.Struct("<8sB32s")
_FOOTER = struct.Struct("<Q")
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = (
    "file string, first_id long, last_id long, documents long, tokens long, bytes long"
)

_SHORT_TEXT_BYTES = 8192
_PIECES_PER_CALL = 2_000
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class StoreSettings:
    """Write options. The dictionary trains on up to ``sample_docs`` short texts; files roll over at ``file_bytes``."""

    dictionary_bytes: int = 110 << 10
    sample_docs: int = 2_000
    level: int = 3
    file_bytes: int = 256 << 20


def write_token_store(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    eos_id: int,
    settings: StoreSettings = StoreSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text without truncation, append ``eos_id``, and store the ids sorted by the integer ``id_col``.

    Returns the manifest, with one row per file. ``folder`` must be new or empty. A null or empty text
    is stored as just ``eos_id``. Rows with duplicate keys are all stored, ordered by text.
    Rows with a null key cannot be looked up and are dropped. Empty input produces an empty store,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    configure_executors(spark)
    folder = files.resolve_empty_folder(spark, folder)
    serialiser = spark.sparkContext.broadcast(
        _Serialiser(read_tokenizer(spark, tokenizer_path), eos_id)
    )
    valid_df = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    ).dropna()

    dictionary = _train_dictionary(valid_df, serialiser, settings)
    with files.publishing(f"{folder}/dictionary.zdict") as stream:
        stream.write(dictionary)
    header = _HEADER.pack(
        _MAGIC, serialiser.value.id_type.itemsize, hashlib.sha256(dictionary).digest()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            settings.level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        frames = (
            (doc_id, len(ids), compressor.compress(ids))
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), serialiser.value.arrays(batch["text"])
            )
        )
        for file_index, first_frame in enumerate(frames):
            filename = (
                f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}.tok"
            )
            yield _write_file(
                folder,
                filename,
                header,
                itertools.chain([first_frame], frames),
                settings.file_bytes,
            )

    sorted_df = valid_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    manifest_df = sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    token_offset = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    return materialise(
        manifest_df.withColumn("start", token_offset), f"{folder}/manifest"
    )


def read_token_store(
    spark: SparkSession,
    folder: str,
    only: Sequence[int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``stored_bytes`` and ``ids``.

    Pass document ids in ``only`` to read just their frames. With ``as_bytes``, ``ids`` holds packed
    little-endian unsigned 32-bit integers instead of an array. Reading fails if a frame is corrupt
    or the dictionary does not match the one a file was written with.
    """
    configure_executors(spark)
    with files.open_input_file(f"{folder}/dictionary.zdict") as stream:
        dictionary = stream.read()
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    doc_ids = None if only is None else np.array(only, np.int64)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if (
                doc_ids is None
                or (
                    (doc_ids >= entry["first_id"]) & (doc_ids <= entry["last_id"])
                ).any()
            ):
                yield from _read_file(
                    f"{folder}/{entry['file']}",
                    entry["start"],
                    dictionary,
                    doc_ids,
                    as_bytes,
                )

    schema = f"doc_id long, start long, n_tokens long, stored_bytes long, ids {'binary' if as_bytes else 'array<int>'}"
    return manifest_df.repartitionByRange(
        max(1, manifest_df.count()), "file"
    ).mapInArrow(read_files, schema)


class _Serialiser:
    """Converts texts to token id arrays using the tokenizers library, caching the ids of repeated pieces."""

    def __init__(self, spec: dict, eos_id: int):
        if not 0 <= eos_id < 1 << 31:
            raise ValueError(f"{eos_id} is not a token id.")
        self._spec = json.dumps(spec)
        self._end_id = eos_id
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        max_token_id = max(
            eos_id, *spec["model"]["vocab"].values(), *self._added.values()
        )
        self.id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    def arrays(self, texts: pa.Array) -> list[np.ndarray]:
        encoded = self._pieces.encode(texts)
        ends = encoded.offsets.to_numpy()[1:]
        ids = np.insert(
            encoded.values.to_numpy().astype(self.id_type), ends, self._end_id
        )
        return np.split(ids, ends + np.arange(1, len(ends) + 1))[:-1]

    @cached_property
    def _pieces(self) -> PieceCache:
        tokenizer = tokenizers.Tokenizer.from_str(self._spec)
        # Byte-level tokens use one character per byte, while added tokens are stored as literal text.
        token_lengths = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int32)
        for token, token_id in tokenizer.get_vocab().items():
            token_lengths[token_id] = len(
                token.encode() if token in self._added else token
            )

        def encode_batch(pieces: tuple[str, ...]) -> np.ndarray:
            (encoding,) = tokenizer.encode_batch_fast(
                [pieces], is_pretokenized=True, add_special_tokens=False
            )
            return np.array(encoding.ids, np.int32)

        def encode_pieces(pieces: list[str]) -> pa.ListArray:
            ids = np.concatenate(
                list(map(encode_batch, itertools.batched(pieces, _PIECES_PER_CALL)))
            )
            token_ends = lengths_to_offsets(token_lengths[ids])
            piece_ends = to_utf8_buffers(pa.array(pieces))[1]
            if token_ends[-1] != piece_ends[-1]:
                raise ValueError("The vocabulary lacks a token for some byte.")
            return pa.ListArray.from_arrays(
                np.searchsorted(token_ends, piece_ends), ids
            )

        return PieceCache(encode_pieces, self._added)


def _train_dictionary(docs: DataFrame, serialiser, settings: StoreSettings) -> bytes:
    """Train the compression dictionary on short documents, which benefit most and keep the sample size bounded."""

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = serialiser.value.arrays(batch["text"])
            yield pa.record_batch(
                {"ids": pa.array([ids.tobytes() for ids in arrays], pa.binary())}
            )

    short_docs_df = docs.filter(F.octet_length("text") <= _SHORT_TEXT_BYTES)
    sample_df = hash_sample(short_docs_df, "doc_id", settings.sample_docs, docs.count())
    samples = [
        bytes(row.ids)
        for row in sample_df.mapInArrow(serialise, "ids binary").collect()
    ]
    try:
        return zstandard.train_dictionary(
            settings.dictionary_bytes, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw samples as the dictionary.
        return b"".join(samples)[-settings.dictionary_bytes :]


def _write_file(
    folder: str,
    filename: str,
    header: bytes,
    frames: Iterable[tuple[int, int, bytes]],
    target_bytes: int,
) -> pa.RecordBatch:
    """Write frames until the file reaches ``target_bytes`` or the input ends, and return its manifest row."""
    entries, end_offset = [], len(header)
    with files.publishing(f"{folder}/{filename}") as stream:
        stream.write(header)
        for doc_id, n_tokens, frame in frames:
            end_offset += stream.write(frame)
            entries.append((doc_id, end_offset, n_tokens))
            if end_offset + len(entries) * _INDEX_DTYPE.itemsize >= target_bytes:
                break
        index = np.array(entries, _INDEX_DTYPE)
        file_size = end_offset + stream.write(
            index.tobytes() + _FOOTER.pack(len(index))
        )
    manifest_row = {
        "file": filename,
        "first_id": entries[0][0],
        "last_id": entries[-1][0],
        "documents": len(index),
        "tokens": int(index["n_tokens"].sum()),
        "bytes": file_size,
    }
    return pa.RecordBatch.from_pylist([manifest_row])


def _read_file(
    path: str,
    token_offset: int,
    dictionary: bytes,
    doc_ids: np.ndarray | None,
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    with files.open_input_file(path) as stream:
        magic, id_width, digest = _HEADER.unpack(stream.read_at(_HEADER.size, 0))
        if magic != _MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(
                f"{path} is not a token file written with this store's dictionary."
            )
        index_end = stream.size() - _FOOTER.size
        index_bytes = (
            _FOOTER.unpack(stream.read_at(_FOOTER.size, index_end))[0]
            * _INDEX_DTYPE.itemsize
        )
        index = np.frombuffer(
            stream.read_at(index_bytes, index_end - index_bytes), _INDEX_DTYPE
        )
        sizes = np.diff(index["end"], prepend=_HEADER.size)
        starts = token_offset + lengths_to_offsets(index["n_tokens"])

        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        selected_rows = (
            np.arange(len(index))
            if doc_ids is None
            else np.flatnonzero(np.isin(index["doc_id"], doc_ids))
        )
        for batch_slice in slices_by_weight(
            index["n_tokens"][selected_rows], _TOKENS_PER_BATCH
        ):
            rows = selected_rows[batch_slice]
            frames = zip(sizes[rows].tolist(), index["end"][rows].tolist())
            payload = b"".join(
                decompressor.decompress(stream.read_at(size, end - size))
                for size, end in frames
            )
            ids, offsets = np.frombuffer(payload, f"<u{id_width}").astype(
                "<i4"
            ), lengths_to_offsets(index["n_tokens"][rows])
            if len(ids) != offsets[-1]:
                raise ValueError(f"The index of {path} does not match its frames.")
            ids_by_doc = (
                to_binary_array(ids, 4 * offsets).cast(pa.binary())
                if as_bytes
                else pa.ListArray.from_arrays(offsets, ids)
            )
            columns = [
                index["doc_id"][rows],
                starts[rows],
                index["n_tokens"][rows],
                sizes[rows],
                ids_by_doc,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "n_tokens", "stored_bytes", "ids"]
            )
