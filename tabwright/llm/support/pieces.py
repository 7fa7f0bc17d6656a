"""Cache token ids so that repeated pieces of a corpus are encoded only once.

A byte-level BPE tokenizer never merges across certain boundaries, such as the end of a word. Texts are
split into pieces there, only cache misses are encoded, and the ids are assembled with vectorised operations.
"""

import json
import os
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tabwright.llm.support.words import to_binary_array, to_utf8_buffers
from tabwright.runtime import storage

CACHED_PIECES = 500_000

_BLANK, _MARK, _VISIBLE, _LETTER = 1, 2, 1, 3


def default_tokenizer_path() -> str:
    """Return the URI of the byte-level BPE tokenizer in the local ``TOKENIZER_DIR`` folder."""
    return "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def read_tokenizer(spark: SparkSession, path: str) -> dict:
    """Load a ``tokenizer.json``, validate that it is a plain byte-level BPE, and disable truncation and padding."""
    spec = json.loads(storage.read_text(spark, path))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_supported:
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that takes its input unchanged."
        )
    return spec | {"truncation": None, "padding": None}


class PieceCache:
    """Encodes batches of texts with ``encode_pieces``, caching up to ``CACHED_PIECES`` results."""

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], pa.ListArray],
        added_tokens: Iterable[str],
    ):
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

        # A piece may start at a space or newline after a visible character, or at punctuation after a letter.
        start_flags, end_flags = np.zeros((2, 256), np.uint8)
        start_flags[list(b" \n")], start_flags[list(b".,;:!?")] = _BLANK, _MARK
        start_flags[list("".join(added_tokens).encode())] = 0
        end_flags[0x21:0x7F], end_flags[list(string.ascii_letters.encode())] = (
            _VISIBLE,
            _LETTER,
        )
        self._opens = start_flags.tobytes()
        self._closes = end_flags.tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        data, text_offsets = to_utf8_buffers(texts)
        offsets = self._piece_offsets(data, text_offsets)
        num_cached = len(self._pieces)
        # Dictionary indices follow order of first appearance, so cached pieces keep their indices.
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self._pieces, to_binary_array(data, offsets)])
        )
        new_pieces = (
            dict_array.dictionary[num_cached:]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        id_lookup = (
            pa.concat_arrays([self._ids, self._encode_pieces(new_pieces)])
            if new_pieces
            else self._ids
        )
        encoded = id_lookup.take(dict_array.indices[num_cached:])

        # Frequent pieces tend to appear early, so on overflow evict the newest entries down to half capacity.
        num_retained = (
            len(id_lookup) if len(id_lookup) <= CACHED_PIECES else CACHED_PIECES // 2
        )
        self._pieces, self._ids = (
            dict_array.dictionary[:num_retained],
            id_lookup[:num_retained],
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(offsets, text_offsets)), encoded.values
        )

    def _piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        start_flags = np.frombuffer(raw.translate(self._opens), np.uint8)
        end_flags = np.frombuffer(raw.translate(self._closes), np.uint8).copy()
        # Two-byte characters from U+00C0 onwards are never whitespace.
        end_flags[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = start_flags[1:] & end_flags[:-1]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)
