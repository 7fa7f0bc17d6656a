"""Speculative byte-level BPE encoding, and decoding.

A token sequence is a word's BPE encoding if and only if each adjacent pair is the encoding of its
own bytes. The encoder proposes greedy longest matches for all words in a batch, verifies every
adjacent pair with vectorised operations, and falls back to exact BPE only for words that fail.
Encoding and decoding are narrow transformations: nothing is shuffled, and only the vocabulary is broadcast.
"""

import heapq
import re
import sys
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import column
from tabwright.llm.support.frames import configure_executors, text_or_empty
from tabwright.llm.support.keys import HashIndex, lengths_to_offsets
from tabwright.llm.support.pieces import PieceCache, read_tokenizer
from tabwright.llm.support.words import to_binary_array, to_utf8_buffers

_NO_MERGE_RANK = np.iinfo(np.int32).max
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add a column of token ids for each full text, matching the tokenizers library without special tokens.

    Added tokens that appear in a text are encoded as their own ids. Null or empty text has no ids.
    Rows are encoded independently, so duplicate rows and empty tables pass through. Other columns
    are preserved, and ``output_col`` is replaced if it already exists.
    """
    vocabulary = _broadcast_vocabulary(docs, tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return vocabulary.value.pieces.encode(texts)

    return docs.withColumn(output_col, encode_texts(text_or_empty(text_col)))


def decode(
    docs: DataFrame,
    tokenizer_path: str,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each list of token ids, including special tokens.

    Null, negative and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8
    becomes U+FFFD. Other columns are preserved, and ``output_col`` is replaced if it already exists.
    """
    vocabulary = _broadcast_vocabulary(docs, tokenizer_path)

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.value.decode(id_lists)

    return docs.withColumn(output_col, decode_ids(column(ids_col)))


def round_trip(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "coded",
) -> DataFrame:
    """Encode and decode in one pass, adding a struct of ``ids`` and the ``decoded`` text.

    With two separate columns, Spark would encode each text twice, once per column.
    """
    vocabulary = _broadcast_vocabulary(docs, tokenizer_path)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.value.pieces.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.value.decode(ids)], ["ids", "decoded"]
        )

    return docs.withColumn(output_col, encode_and_decode(text_or_empty(text_col)))


def _broadcast_vocabulary(docs: DataFrame, tokenizer_path: str):
    spark = docs.sparkSession
    configure_executors(spark)
    return spark.sparkContext.broadcast(
        Vocabulary(read_tokenizer(spark, tokenizer_path))
    )


class Vocabulary:
    """The tokens and merges of a tokenizer. Lookup structures are built lazily in the process that uses them."""

    def __init__(self, spec: dict):
        ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *self.added.values()]) + 1)
        to_latin = {ord(character): byte for byte, character in enumerate(alphabet)}
        alphabet_chars = set(alphabet)
        for token, token_id in (ids | self.added).items():
            is_byte_level = alphabet_chars.issuperset(token)
            self.tokens[token_id] = (
                token.translate(to_latin).encode("latin-1")
                if is_byte_level
                else token.encode()
            )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self.merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        self.byte_ids = [ids[character] for character in alphabet]
        self.word_pattern = _word_pattern()

    @cached_property
    def pieces(self) -> PieceCache:
        return PieceCache(SpeculativeEncoder(self).encode_pieces, self.added)

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.tokens)
        data, offsets = to_utf8_buffers(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


class SpeculativeEncoder:
    """Encodes batches of words by proposing tokens, verifying them and falling back to exact BPE on failure."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._size = vocab_size = len(vocabulary.tokens)
        self._words = re.compile(vocabulary.word_pattern)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        left_ids, right_ids, merged_ids = vocabulary.merges.T
        self._merge_ranks = HashIndex(left_ids * vocab_size + right_ids)
        self._rank_of = {
            pair: rank
            for rank, pair in enumerate((left_ids * vocab_size + right_ids).tolist())
        }
        self._merged = merged_ids.tolist()
        # The rank and the two inputs of the merge that produces each token. Single-byte tokens have rank -1.
        self._rank, self._left, self._right = np.full((3, vocab_size), -1)
        self._rank[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            np.arange(len(merged_ids)),
            left_ids,
            right_ids,
        )
        self._build_trie(self._provable_tokens())

    def encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        words, word_counts, added_ids = [], [], {}
        for piece in pieces:
            previous_count = len(words)
            for part_index, part in enumerate(self._added.split(piece)):
                if part_index % 2:
                    added_ids[len(words)] = [self._vocabulary.added[part]]
                    words.append(part)
                else:
                    words += self._words.findall(part)
            word_counts.append(len(words) - previous_count)

        proposed = self.propose(pa.array(words, pa.string()))
        failed_indices = [
            index
            for index in self.failing_words(proposed).tolist()
            if index not in added_ids
        ]
        overrides = added_ids | {
            index: self.merge(words[index].encode()) for index in failed_indices
        }
        source_indices = np.arange(len(words))
        source_indices[list(overrides)] = len(words) + np.arange(len(overrides))
        ids_by_word = pa.concat_arrays(
            [proposed, pa.array(list(overrides.values()), _TOKEN_IDS_TYPE)]
        ).take(source_indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(lengths_to_offsets(word_counts)),
            ids_by_word.values,
        )

    def propose(self, words: pa.Array) -> pa.ListArray:
        """Tokenize each non-empty word by greedy longest match."""
        data, offsets = to_utf8_buffers(words)
        token_ids, lengths = self._longest_matches(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        # Pointer doubling (1, 2, 4... matches per jump) finds all token starts in few steps, even in a very long word.
        jump = np.append(np.arange(len(data)) + lengths, len(data))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        while not is_start[targets := jump[is_start]].all():
            is_start[targets] = True
            jump = jump[jump]
        starts = np.flatnonzero(is_start[:-1])
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets), token_ids[starts], _TOKEN_IDS_TYPE
        )

    def failing_words(self, proposed: pa.ListArray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        tokens = proposed.values.to_numpy().astype(np.int64)
        word_indices = proposed.value_parent_indices().to_numpy()
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        return np.unique(
            word_indices[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its concatenated bytes.

        The merges that produced the two tokens are undone in reverse order. At each step, a merge across
        the token boundary must not rank before the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pending):
            boundary_rank = self._merge_ranks.of(left * self._size + right)
            crosses_boundary = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            pending = pending[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_compatible

    def merge(self, word: bytes) -> list[int]:
        """Encode a word with exact BPE: apply the lowest-rank merge, leftmost first, until none remain."""
        vocab_size = self._size
        get_rank = self._rank_of.get
        end = len(word)
        tokens = [self._vocabulary.byte_ids[byte] for byte in word]
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        ranks = [
            get_rank(left * vocab_size + right, -1)
            for left, right in zip(tokens, tokens[1:])
        ] + [-1]
        queue = [(rank, pos) for pos, rank in enumerate(ranks) if rank >= 0]
        heapq.heapify(queue)
        while queue:
            rank, pos = heapq.heappop(queue)
            if ranks[pos] != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos], ranks[pos], ranks[right_pos] = (
                self._merged[rank],
                -1,
                -1,
                -1,
            )
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = rank = get_rank(
                        tokens[left] * vocab_size + tokens[next_pos[left]], -1
                    )
                    if rank >= 0:
                        heapq.heappush(queue, (rank, left))
        return [token for token in tokens if token >= 0]

    def _provable_tokens(self) -> list[int]:
        """Return the tokens that are safe to propose: those BPE builds from their own bytes via a unique merge."""
        provable = set(self._vocabulary.byte_ids)
        merge_counts = np.bincount(self._vocabulary.merges[:, 2], minlength=self._size)
        for left, right, merged in self._vocabulary.merges.tolist():
            if merge_counts[merged] == 1 and left in provable and right in provable:
                if self.merge(self._vocabulary.tokens[merged]) == [merged]:
                    provable.add(merged)
        return sorted(provable)

    def _build_trie(self, tokens: list[int]) -> None:
        """Build the token trie. Node 0 is the root, and edge i, keyed by parent node and byte, leads to node i + 1."""
        edges, token_by_node = {}, {}
        for token in tokens:
            node = 0
            for byte in self._vocabulary.tokens[token]:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            token_by_node[node] = token
        self._edges = HashIndex(np.fromiter(edges, np.int64))
        self._token_at = np.full(len(edges) + 1, -1, np.int32)
        self._token_at[list(token_by_node)] = list(token_by_node.values())

    def _longest_matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and length of the longest token that starts at each byte and ends within the same word."""
        token_ids, lengths = np.empty((2, len(data)), np.int32)
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        depth = 0
        while len(start):
            node = self._edges.of(node * 256 + data[start + depth]) + 1
            depth += 1
            node_tokens = self._token_at[node]
            is_match = node_tokens >= 0
            token_ids[start[is_match]], lengths[start[is_match]] = (
                node_tokens[is_match],
                depth,
            )
            active = (node > 0) & (start + depth < word_ends[start])
            start, node = start[active], node[active]
        return token_ids, lengths


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise the next code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


@cache
def _word_pattern() -> str:
    """Build the pre-tokenization regex, taking character classes from the tokenizers library to match its Unicode version."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")

    def expand_class(character_class: str) -> str:
        class_filter = tokenizers.normalizers.Replace(
            tokenizers.Regex(f"[^{character_class}]+"), ""
        )
        matched_chars = "".join(
            class_filter.normalize_str(all_chars[pos : pos + 0x10000])
            for pos in range(0, len(code_points), 0x10000)
        )
        matched_codes = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
        runs = np.split(matched_codes, np.flatnonzero(np.diff(matched_codes) != 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    letter = expand_class(r"\p{L}")
    digit = expand_class(r"\p{N}")
    space = expand_class(r"\s")
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )
