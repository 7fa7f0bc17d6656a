"""Vectorised helpers for converting between Arrow batches and NumPy arrays inside tasks."""

from collections.abc import Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray

# A named tuple of equal-length arrays, used as a small columnar table inside a task.
Parallel = TypeVar("Parallel", bound=tuple)


class KeyedSums(NamedTuple):
    """A sparse partial aggregate with ascending ``keys`` and one column of ``sums`` per key."""

    keys: np.ndarray
    sums: np.ndarray

    @staticmethod
    def merged(partials: Sequence["KeyedSums"]) -> "KeyedSums":
        keys = np.concatenate([partial.keys for partial in partials])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        sums = np.concatenate([partial.sums for partial in partials], axis=1).take(
            order, axis=1
        )
        starts = run_starts(keys)
        return KeyedSums(keys[starts], np.add.reduceat(sums, starts, axis=1))


def take(table: Parallel, index: np.ndarray | slice) -> Parallel:
    """Select the elements at ``index`` from every array in ``table``."""
    if isinstance(index, slice):
        return table._make(values[index] for values in table)
    return table._make(values.take(index, axis=0) for values in table)


def concat(tables: Sequence[Parallel]) -> Parallel:
    return tables[0]._make(map(np.concatenate, zip(*tables)))


def to_matrix(list_column: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Null elements become NaN."""
    return (
        _combine_chunks(list_column)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_column), width)
    )


def to_columns(list_column: ArrowColumn, width: int) -> np.ndarray:
    """Return the transpose of ``to_matrix``, with one contiguous row per feature for faster per-feature access."""
    return np.ascontiguousarray(to_matrix(list_column, width).T)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row into one binary value, so Spark can shuffle it without per-element overhead."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())


def from_bytes(binary_column: ArrowColumn, width: int, dtype: np.dtype) -> np.ndarray:
    """Unpack a binary column produced by ``to_bytes`` into a matrix."""
    fixed_size_array = _combine_chunks(binary_column).cast(
        pa.binary(width * np.dtype(dtype).itemsize)
    )
    byte_offset = fixed_size_array.offset * fixed_size_array.type.byte_width
    return np.frombuffer(
        fixed_size_array.buffers()[1], dtype, len(binary_column) * width, byte_offset
    ).reshape(-1, width)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    return np.append(starts[1:], total_length) - starts if len(starts) else starts


def slices_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is below ``target_weight``."""
    starts = run_starts((np.cumsum(weights) - weights) // target_weight).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(weights)])
    ]


def _combine_chunks(values: ArrowColumn) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
