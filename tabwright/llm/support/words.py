"""Split a batch of texts into words with vectorised operations on its UTF-8 bytes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabwright.llm.support.keys import hash_int64

WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_LONG_WORD_BYTES = 64


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow array of the byte ranges between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """The words of a batch, with ASCII letters lowercased. Text i spans words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split texts into words on runs of ASCII ``separators``. Null texts produce no words."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        space_prefixed = pc.binary_join_element_wise(
            empty, texts.cast(pa.large_binary()).fill_null(empty), space
        )
        raw, text_starts = to_utf8_buffers(space_prefixed)
        # Pad so that an eight-byte read from the start of any word stays in bounds.
        data = (raw.tobytes() + b" " * 8).lower()
        is_word_byte = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[0::2],
            np.searchsorted(starts, text_starts),
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of each word's source text within the batch."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian integer."""
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        return int64_view[starts] & _LEADING_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = hash_int64(
            hash_int64(self.lengths) ^ self.leading_bytes(self.starts, self.lengths)
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = hash_int64(
                hashes[pending]
                ^ self.leading_bytes(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for i in pending:
            start = self.starts[i]
            hashes.view(np.uint64)[i] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.lengths[i]]
            )
        return hashes

    def to_arrow(self) -> pa.LargeBinaryArray:
        boundaries = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )
