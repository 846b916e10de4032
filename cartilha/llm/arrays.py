"""NumPy and Arrow helpers for executor-side code.

A ragged array is a flat array with `offsets`: row `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class KeySequences(NamedTuple):
    """Dictionary-encoded sequences of keys, such as words: position `p` holds `distinct[indices[p]]`."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def as_numpy(array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def offsets_from_lengths(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return row offsets into `lists.flatten()`. The list array must not contain nulls."""
    offsets = as_numpy(lists.offsets)
    return offsets - offsets[0]


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def row_reduce(
    operation: np.ufunc, flat: np.ndarray, offsets: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduce each row of a ragged array, returning 0 for empty rows."""
    non_empty = np.diff(offsets) > 0
    result = np.zeros((len(non_empty), *flat.shape[1:]), dtype or flat.dtype)
    result[non_empty] = operation.reduceat(
        flat, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def row_sums(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return row_reduce(
        np.add, flat, offsets, np.float64 if flat.dtype.kind == "f" else np.int64
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return ragged array offsets with one row per run of equal values."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def split_into_spans(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split rows into contiguous, balanced spans. A span exceeds `target_size` by at most its last row."""
    offsets = offsets_from_lengths(sizes)
    total = max(int(offsets[-1]), 1)
    return list(
        pairwise(run_offsets(offsets[:-1] * -(-total // target_size) // total).tolist())
    )


def to_ragged_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a ragged byte array. The input must not contain nulls."""
    binaries = strings.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Convert a ragged byte array to an Arrow binary array; the inverse of `to_ragged_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def count_bytes(strings: pa.Array, byte_values: bytes) -> np.ndarray:
    """Count the bytes of each string that are in `byte_values`."""
    data, offsets = to_ragged_bytes(strings)
    return row_sums(np.isin(np.arange(256), list(byte_values))[data], offsets)


def dictionary_encode_keys(flat: pa.Array, offsets: np.ndarray) -> KeySequences:
    encoded = flat.dictionary_encode()
    return KeySequences(encoded.dictionary, as_numpy(encoded.indices), offsets)


def split_words(texts: pa.Array) -> KeySequences:
    """Split each text into words on ASCII whitespace, dropping empty tokens."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    non_empty = as_numpy(pc.binary_length(flat)) > 0
    return dictionary_encode_keys(
        flat.filter(non_empty),
        offsets_from_lengths(row_sums(non_empty, list_offsets(parts))),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    binaries = as_numpy(strings.cast(pa.large_binary()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, binaries), np.uint64, len(binaries)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def release_arrow_memory() -> None:
    """Release unused Arrow pool memory, which accumulates across an executor's workers, even idle ones."""
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_offsets(as_numpy(batch[key]))[-2])
        if last_group_start or pending and pending[0][key][0] != batch[key][0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
