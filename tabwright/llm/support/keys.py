"""Hashing, grouping and lookups on 64-bit integers inside a task.

Rows are stored as an ``int64`` matrix of shape ``(num_cols, num_rows)``, so each column is contiguous.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd

# 2^64 divided by the golden ratio, and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Small enough for a block to stay in the CPU cache between steps.
_CACHE_BLOCK_ROWS = 1 << 14


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed hash of each ``int64``. Distinct values never collide."""
    return fingerprint(values[None])


def fingerprint(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row, computed over all columns."""
    hashes = np.full(rows.shape[1], _GOLDEN_GAMMA)
    for start in range(0, len(hashes), _CACHE_BLOCK_ROWS):
        block_hashes = hashes[start : start + _CACHE_BLOCK_ROWS]
        for values in rows[:, start : start + _CACHE_BLOCK_ROWS]:
            block_hashes ^= values.astype(np.int64, copy=False).view(np.uint64)
            block_hashes *= _MULTIPLIERS[0]
            block_hashes ^= block_hashes >> 32
            block_hashes *= _MULTIPLIERS[1]
        block_hashes ^= block_hashes >> 32
    return hashes.view(np.int64)


def spread(
    keys: np.ndarray,
    num_buckets: int | np.ndarray,
    multiplier: np.uint64 = _GOLDEN_GAMMA,
) -> np.ndarray:
    """Assign each key to a bucket from 0 to ``num_buckets - 1`` using multiplicative hashing."""
    hashes = keys.view(np.uint64) * multiplier
    hashes >>= 33
    buckets = hashes.view(np.int64)
    buckets *= num_buckets
    buckets >>= 31
    return buckets


class HashIndex:
    """A hash table mapping distinct keys to their positions.

    Most lookups are a direct array access. The few keys that collide with an earlier key go in an overflow index.
    """

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys, 0)
        self._slots = np.full(4 * len(keys) + _CACHE_BLOCK_ROWS, -1, np.int32)
        slots = self._slot_of(keys)
        positions = np.arange(len(keys), dtype=np.int32)
        self._slots[slots[::-1]] = positions[::-1]
        collisions = np.flatnonzero(self._slots.take(slots) != positions)
        self._lost = pd.Index(keys[collisions])
        self._lost_positions = np.append(collisions, -1)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is not found."""
        positions = self._slots.take(self._slot_of(keys)).astype(np.int64)
        collisions = np.flatnonzero(
            (self._keys.take(positions) != keys) & (positions >= 0)
        )
        positions[collisions] = self._lost_positions.take(
            self._lost.get_indexer(keys.take(collisions))
        )
        return positions

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        # Keys from the same shard would cluster under the default multiplier, so use a different one.
        return spread(keys, len(self._slots), _MULTIPLIERS[0])


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group id of each key and the position of one representative per group."""
    group_ids, distinct_keys = pd.factorize(keys)
    representatives = np.empty(len(distinct_keys), np.int64)
    representatives[group_ids] = np.arange(len(keys))
    return group_ids, representatives


def sum_by(rows: np.ndarray, keys: int, floats: int = 0) -> np.ndarray:
    """Group by the first ``keys`` columns and sum the rest. The last ``floats`` columns hold doubles."""
    group_ids, representatives = groups(fingerprint(rows[:keys]))
    sums = np.empty((len(rows), len(representatives)), np.int64)
    sums[:keys] = rows[:keys].take(representatives, axis=1)
    for col_index in range(keys, len(rows)):
        dtype = np.float64 if col_index >= len(rows) - floats else np.int64
        sums[col_index].view(dtype)[:] = np.bincount(
            group_ids, rows[col_index].view(dtype)
        )
    return sums


def sum_chunks(
    chunks: Iterable[np.ndarray], columns: int, keys: int, floats: int = 0
) -> np.ndarray:
    """Apply ``sum_by`` incrementally, keeping only the running totals and one chunk in memory."""
    sums = np.empty((columns, 0), np.int64)
    for chunk in chunks:
        sums = sum_by(
            np.concatenate([sums, chunk], axis=1) if sums.size else chunk, keys, floats
        )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
