"""Text scoring with byte-level context-tree weighting (CTW).

Each byte is decomposed into eight binary decisions, with one context tree over the preceding bytes
per bit prefix. Every node mixes its Krichevsky-Trofimov (KT) estimate with its children's,
weighted by their likelihood on the training texts. The model is not updated during
scoring, so a text's code length is independent of the other texts being scored.

A *gram* packs a byte and its context into one integer: the byte in the low bits, then the most recent context byte.
A *node* has the same layout, with the byte replaced by a leading 1 followed by the bit prefix.
Subtrees are sharded by their two-byte context. Only the top two levels,
at most 257 × 255 nodes, are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from cartilha.llm.arrays import (
    KeySequences,
    as_numpy,
    mix64,
    to_ragged_bytes,
    row_sums,
    split_into_spans,
)
from cartilha.llm.lookups import Lookup, count_keys, apply_lookups
from cartilha.runtime import choose_num_partitions

# This byte never occurs in UTF-8. It pads the initial context and is encoded once as the end-of-text marker.
BOUNDARY = 0xFF

_SHARD_DEPTH = 2
_MAX_DEPTH = 6
_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Level:
    """The sorted nodes at one depth. `below` holds their children's log probability, or None for leaves."""

    depth: int
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's weighted log probability and the mixture weight of its KT estimate."""
        log_kt = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        log_kt -= _log_gamma(self.zeros + self.ones + 1) + math.log(math.pi)
        if self.below is None:
            return log_kt, np.ones(len(log_kt))
        log_total = np.logaddexp(log_kt, self.below)
        return log_total - math.log(2), np.exp(log_kt - log_total)

    def parents(self) -> "Level":
        nodes, parent_indices = np.unique(
            _truncate_context(self.nodes, self.depth - 1), return_inverse=True
        )
        sums = (
            np.bincount(parent_indices, values)
            for values in (self.zeros, self.ones, self.weigh()[0])
        )
        return Level(self.depth - 1, nodes, *sums)


@dataclass(frozen=True)
class ContextTree:
    """A trained model: the materialized `count` per gram (`key`), and the levels at depths 1 and 0 (`crown`)."""

    depth: int
    ignore_case: bool
    counts: DataFrame
    crown: tuple[Level, Level]


def byte_grams(texts: pa.Array, depth: int, ignore_case: bool) -> KeySequences:
    """Return one gram per byte of each text, plus one for its end-of-text marker."""
    data, offsets = to_ragged_bytes(pc.ascii_lower(texts) if ignore_case else texts)
    chunks = []
    for start, end in split_into_spans(np.diff(offsets) + 1, _BYTES_PER_BATCH):
        text_starts = offsets[start : end + 1] - offsets[start]
        symbols = np.insert(
            data[offsets[start] : offsets[end]], text_starts[1:], BOUNDARY
        )
        text_starts = text_starts[:-1] + np.arange(end - start)
        gram_bytes = np.zeros((len(symbols), 8), np.uint8)
        for lag in range(depth + 1):
            gram_bytes[:, lag] = symbols
            symbols = np.roll(symbols, 1)
            symbols[text_starts] = BOUNDARY
        chunks.append(gram_bytes.view("<i8").ravel())
    grams = pc.dictionary_encode(pa.chunked_array(chunks, pa.int64()))
    indices = np.concatenate([as_numpy(chunk.indices) for chunk in grams.chunks])
    return KeySequences(
        grams.chunks[-1].dictionary, indices, offsets + np.arange(len(offsets))
    )


def fit_context_tree(
    docs: DataFrame, depth: int = 4, ignore_case: bool = True
) -> ContextTree:
    """Fit a context tree by counting every byte together with its `depth` preceding bytes.

    `ignore_case` lowercases ASCII only. Null text is treated as empty, and duplicate rows are all counted.
    """
    if not _SHARD_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(f"The depth must be from {_SHARD_DEPTH} to {_MAX_DEPTH} bytes")
    counts = count_keys(docs, partial(byte_grams, depth=depth, ignore_case=ignore_case))

    def aggregate_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            top_level = _build_subtree_levels(
                pa.concat_batches(partition_batches), depth
            )[-1].parents()
            yield pa.record_batch(
                {
                    "node": top_level.nodes,
                    "zeros": top_level.zeros,
                    "ones": top_level.ones,
                    "below": top_level.below,
                }
            )

    node_totals = (
        counts.repartition(
            choose_num_partitions(counts),
            shiftright("key", 8).bitwiseAND(256**_SHARD_DEPTH - 1),
        )
        .mapInArrow(
            aggregate_subtrees, "node long, zeros double, ones double, below double"
        )
        .groupBy("node")
        .sum("zeros", "ones", "below")
        .toArrow()
    )
    top_level = Level(
        _SHARD_DEPTH - 1, *map(as_numpy, node_totals.sort_by("node").columns)
    )
    return ContextTree(depth, ignore_case, counts, (top_level, top_level.parents()))


def build_code_length_lookup(tree: ContextTree) -> Lookup:
    """Build the lookup for the `compute_code_lengths` columns, which can share a pass with other lookups."""
    depth, top_levels = tree.depth, tree.crown

    def open_shard(counts: pa.RecordBatch | None) -> Callable[[pa.Array], pa.Array]:
        levels = [
            *(_build_subtree_levels(counts, depth) if counts else ()),
            *top_levels,
        ]
        weighted_levels = [
            (level, level.weigh()[1]) for level in levels if len(level.nodes)
        ]
        return lambda grams: pa.array(
            _compute_code_bits(as_numpy(grams), weighted_levels)
        )

    schema = "n_bytes long, code_bits double, bits_per_byte double"
    grams = partial(byte_grams, depth=depth, ignore_case=tree.ignore_case)
    return Lookup(
        grams,
        _hash_shard_context,
        open_shard,
        _aggregate_code_lengths,
        schema,
        tree.counts,
    )


def compute_code_lengths(docs: DataFrame, tree: ContextTree) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `code_bits` and `bits_per_byte` for each row's full text.

    The end-of-text marker is encoded and counts as a byte in `bits_per_byte`, keeping it finite for null
    or empty text. A model fitted on no data uses 8 bits per byte. IDs may be null or duplicated.
    """
    return apply_lookups(docs, [build_code_length_lookup(tree)])


def _build_subtree_levels(counts: pa.RecordBatch, depth: int) -> list[Level]:
    """Build subtree levels from gram counts, from the leaves up."""
    nodes, bits = _get_bit_decisions(as_numpy(counts["key"]))
    nodes, leaf_indices = np.unique(nodes.ravel(), return_inverse=True)
    zeros, ones = (
        np.bincount(leaf_indices, (as_numpy(counts["count"]) * mask).ravel())
        for mask in (~bits, bits)
    )
    levels = [Level(depth, nodes, zeros, ones, None)]
    while levels[-1].depth > _SHARD_DEPTH:
        levels.append(levels[-1].parents())
    return levels


def _compute_code_bits(
    grams: np.ndarray, weighted_levels: Sequence[tuple[Level, np.ndarray]]
) -> np.ndarray:
    code_bits = np.zeros(len(grams))
    for nodes, bits in zip(*_get_bit_decisions(grams), strict=True):
        probs = np.full(len(grams), 0.5)
        for level, kt_weights in weighted_levels:
            lookup_keys = _truncate_context(nodes, level.depth)
            idx = level.nodes.searchsorted(lookup_keys).clip(max=len(level.nodes) - 1)
            zeros, ones = level.zeros[idx], level.ones[idx]
            estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            weight = kt_weights[idx] * (level.nodes[idx] == lookup_keys)
            probs = weight * estimate + (1 - weight) * probs
        code_bits -= np.log2(probs)
    return code_bits


def _get_bit_decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node and bit value for each gram's eight decisions, one row per decision."""
    byte = grams & 255
    remaining_bits = np.arange(8, 0, -1)[:, None]
    return grams - byte + ((byte + 256) >> remaining_bits), (
        byte >> (remaining_bits - 1) & 1
    ).astype(bool)


def _truncate_context(nodes: np.ndarray, depth: int) -> np.ndarray:
    return nodes & (256 ** (depth + 1) - 1)


def _hash_shard_context(grams: pa.Array) -> np.ndarray:
    return mix64(_truncate_context(as_numpy(grams), _SHARD_DEPTH) >> 8)


def _aggregate_code_lengths(grams: KeySequences, answers: pa.Array) -> list[np.ndarray]:
    bits = as_numpy(answers)
    offsets = grams.offsets
    symbol_counts = np.diff(grams.offsets)
    totals = [
        row_sums(
            bits[grams.indices[offsets[start] : offsets[end]]],
            offsets[start : end + 1] - offsets[start],
        )
        for start, end in split_into_spans(symbol_counts, _BYTES_PER_BATCH)
    ]
    code_bits = np.concatenate(totals)
    return [symbol_counts - 1, code_bits, code_bits / symbol_counts]


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), float, len(distinct))[inverse]
