"""Compare documents within tiles: Bayesian pruning on signatures, then exact Jaccard similarity.

Each group is split into chunks of bounded size. A *tile* compares a chunk with itself or with
another chunk, so every pair in the group belongs to exactly one tile. Pairs exist only as array
indices within a task and are never materialized as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from cartilha.llm.arrays import (
    as_numpy,
    offsets_from_lengths,
    offsets_to_row_indices,
    to_ragged_bytes,
    row_sums,
    run_offsets,
    split_into_spans,
)

# Which side of its tile a row is on. Input rows are sorted by tile and side.
BOTH, LEFT, RIGHT = 0, 1, 2

_PAIRS_PER_BATCH = 1 << 15
_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class BayesianPruner:
    """Compare MinHash values `step` at a time, pruning pairs unlikely to reach the similarity threshold.

    Under a uniform prior, `m` matches among `n` values give the posterior Beta(m + 1, n - m + 1).
    A pair is pruned when its probability of reaching `threshold` falls below `tolerance`.
    """

    threshold: float
    tolerance: float
    hashes: int
    step: int = 32

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """Minimum matches required to avoid pruning, keyed by the number of hashes compared."""
        hash_counts = [*range(self.step, self.hashes, self.step), self.hashes]
        return {
            n: sum(probability < self.tolerance for probability in self.chances(n))
            for n in hash_counts
        }

    def chances(self, n: int) -> list[float]:
        """Return the posterior probability of reaching the threshold for 0 to `n` - 1 matches in `n` hashes.

        The tail of a beta distribution with integer parameters is a binomial sum.
        """
        p, q = self.threshold, 1 - self.threshold
        return list(
            accumulate(math.comb(n + 1, k) * p**k * q ** (n + 1 - k) for k in range(n))
        )

    def survivors(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of row index pairs that share a tile and pass every pruning step."""
        signatures = (
            to_ragged_bytes(tiles["signature"])[0]
            .copy()
            .view(np.uint16)
            .reshape(-1, self.hashes)
        )
        signature_chunks = [
            np.ascontiguousarray(chunk)
            for chunk in np.hsplit(signatures, list(self.fewest_matches)[:-1])
        ]
        for left, right in _iter_pair_batches(
            as_numpy(tiles["tile"]), as_numpy(tiles["side"])
        ):
            matches = np.zeros(len(left), np.int16)
            for chunk, min_matches in zip(
                signature_chunks, self.fewest_matches.values(), strict=True
            ):
                is_match = chunk.take(left, axis=0) == chunk.take(right, axis=0)
                matches += is_match.sum(axis=1, dtype=np.int16)
                keep_mask = matches >= min_matches
                left = left[keep_mask]
                right = right[keep_mask]
                matches = matches[keep_mask]
            yield left, right


class ShingleBitsets:
    """A tile's shingle sets, encoded as bitsets over the shingles that occur in more than one set."""

    def __init__(self, shingle_sets: pa.Array):
        data, offsets = to_ragged_bytes(shingle_sets)
        self.sizes = np.diff(offsets) // 8
        shingle_ids = as_numpy(
            pa.array(np.frombuffer(data.tobytes(), np.int64))
            .dictionary_encode()
            .indices
        )
        is_shared = np.bincount(shingle_ids) > 1
        rows = offsets_to_row_indices(offsets // 8)[is_shared[shingle_ids]]
        bits = (is_shared.cumsum() - 1)[shingle_ids[is_shared[shingle_ids]]]
        self.bits = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self.bits, (rows, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes = np.zeros(len(left), np.int64)
        batch_size = max(1, _WORDS_PER_BATCH // self.bits.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ):
            intersection_sizes[batch] = np.bitwise_count(
                self.bits[left[batch]] & self.bits[right[batch]]
            ).sum(axis=1)
        return intersection_sizes / (
            self.sizes[left] + self.sizes[right] - intersection_sizes
        )


def _iter_pair_batches(
    tile_ids: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    offsets = run_offsets(tile_ids)
    tile_ends = offsets[1:][offsets_to_row_indices(offsets)]
    right_counts = row_sums(sides == RIGHT, offsets)[offsets_to_row_indices(offsets)]
    pair_counts = np.select(
        [sides == BOTH, sides == LEFT],
        [tile_ends - np.arange(len(tile_ids)) - 1, right_counts],
        0,
    )
    for start, end in split_into_spans(pair_counts, _PAIRS_PER_BATCH):
        pair_offsets = offsets_from_lengths(pair_counts[start:end])
        left = offsets_to_row_indices(pair_offsets)
        yield start + left, np.arange(len(left)) + (
            tile_ends[start:end] - pair_offsets[1:]
        )[left]
