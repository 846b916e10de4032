"""Word shingles and their MinHash signatures."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartilha.llm.arrays import (
    hash_strings,
    mix64,
    offsets_to_row_indices,
    sorted_distinct,
    split_words,
)

SHINGLE_WORDS = 5

# Sized so that each batch's shingle-by-hash-function matrix fits in the CPU cache.
_SHINGLES_PER_BATCH = 512


def compute_shingle_sets(
    texts: pa.Array, size: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased `size`-word shingles.

    A text shorter than `size` words yields a single shingle; a text with no words yields none.
    """
    words = split_words(pc.utf8_lower(texts))
    hashes = hash_strings(words.distinct)[words.indices]
    remaining_words = words.offsets[1:][
        offsets_to_row_indices(words.offsets)
    ] - np.arange(len(hashes))
    shingles = hashes.copy()
    for shift, multiplier in enumerate(mix64(np.arange(1, size)) | 1, start=1):
        shingles[:-shift] += (
            hashes[shift:] * multiplier * (remaining_words[:-shift] > shift)
        )
    shingles = mix64(shingles)
    return [
        sorted_distinct(shingles[start : max(end - size + 1, min(start + 1, end))])
        for start, end in pairwise(words.offsets.tolist())
    ]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_hashes: int
) -> np.ndarray:
    """Return one row of `num_hashes` MinHash values per set, truncated to their low 16 bits."""
    multipliers = mix64(np.arange(1, num_hashes + 1)).astype(np.uint32) | 1
    signatures = np.full(
        (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(signatures, shingle_sets, strict=True):
        values = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            np.minimum(
                row,
                (values[start : start + _SHINGLES_PER_BATCH] * multipliers).min(axis=0),
                out=row,
            )
    return signatures.astype(np.uint16)
