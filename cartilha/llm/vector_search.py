"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Adjacent leaves are
packed into *cells* of bounded size, and an oversized leaf is split across several. A query traverses
the tree in best-bin-first order and is routed to the cells of the leaves it visits. The number of
visits is calibrated by increasing it until a sample of the queries reaches the target recall.

Indexed rows and queries both have the columns `vec_id` and `embedding`. A row is ignored if its id is
null, or its vector is null, is zero, has a null or non-finite component, or does not have the most
common dimension.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from cartilha.llm.arrays import (
    to_list_array,
    as_numpy,
    list_offsets,
    offsets_from_lengths,
    offsets_to_row_indices,
    run_offsets,
)
from cartilha.llm.frames import sample_by_key
from cartilha.llm.kmeans_tree import KMeansTree, fit_kmeans_tree
from cartilha.operators.skew import join_lookup
from cartilha.runtime import (
    create_local_dataframe,
    choose_num_partitions,
    materialize_as_parquet,
)

_MATCH_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_QUERIES_PER_BATCH = 256

# Matrix products select the candidates. Rows within this tolerance of the cutoff are also scored exactly.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `rows` with a `leaf` and a random salt (`draw`), plus row counts per leaf (`sizes`).

    `tree` is None for an empty index.
    """

    rows: DataFrame
    dimension: int
    tree: KMeansTree | None
    sizes: np.ndarray


class VectorBatch:
    """A batch of vectors in double precision."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids = as_numpy(rows["vec_id"])
        values = (
            as_numpy(rows["embedding"].flatten())
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        # Scaling by a power of two preserves cosine similarity and keeps the squares from overflowing.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        self.units = self.values / self.norms[:, None]


class Cell:
    """Indexed rows sorted by leaf for in-memory search."""

    def __init__(self, rows: pa.RecordBatch):
        rows = rows.sort_by("leaf")
        self.vectors = VectorBatch(rows)
        self.leaf = as_numpy(rows["leaf"])
        self.offsets = run_offsets(self.leaf)

    def nearest(
        self, queries: VectorBatch, k: int, leaves: pa.ListArray | None = None
    ) -> pa.RecordBatch:
        """Return each query's `k` nearest rows, restricted to its `leaves` if given."""
        vectors = self.vectors
        approx_scores = (
            queries.units @ vectors.units.T
            if leaves is None
            else self._visit(queries, leaves)
        )
        approx_scores[queries.ids[:, None] == vectors.ids] = -np.inf
        cutoffs = np.partition(approx_scores, -min(k, len(vectors.ids)), axis=1)[
            :, -min(k, len(vectors.ids))
        ]
        matches = []
        for query_idx, is_candidate in enumerate(
            approx_scores > (cutoffs - _ROUNDING_TOLERANCE)[:, None]
        ):
            indices = np.flatnonzero(is_candidate)
            dot_products = (vectors.values[indices] * queries.values[query_idx]).sum(
                axis=1
            )
            scores = dot_products / (vectors.norms[indices] * queries.norms[query_idx])
            top_k = np.lexsort((vectors.ids[indices], -scores))[:k]
            matches.append(
                (
                    np.full(len(top_k), queries.ids[query_idx]),
                    indices[top_k],
                    scores[top_k],
                )
            )
        query_ids, indices, scores = map(np.concatenate, zip(*matches, strict=True))
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": vectors.ids[indices],
                "score": scores,
                "leaf": self.leaf[indices],
            }
        )

    def _visit(self, queries: VectorBatch, leaves: pa.ListArray) -> np.ndarray:
        approx_scores = np.full((len(queries.ids), len(self.leaf)), -np.inf)
        query_indices = offsets_to_row_indices(list_offsets(leaves))
        leaf_ids = as_numpy(leaves.flatten())
        for start, end in pairwise(self.offsets.tolist()):
            selected = query_indices[leaf_ids == self.leaf[start]]
            approx_scores[selected, start:end] = (
                queries.units[selected] @ self.vectors.units[start:end].T
            )
        return approx_scores


def build_index(
    vectors: DataFrame,
    branching: int = 32,
    leaf_rows: int = 16,
    max_sample_rows: int = 30_000,
) -> VectorIndex:
    """Fit the tree on at most `max_sample_rows` rows, `leaf_rows` per leaf, and assign all rows to leaves."""
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("dimension"))
        .count()
    )
    most_common = dim_counts.orderBy(desc("count"), "dimension").first()
    if most_common is None:
        return VectorIndex(
            _filter_valid_vectors(vectors), 0, None, np.zeros(0, np.int64)
        )
    rows = _filter_valid_vectors(vectors).filter(
        F.size("embedding") == most_common.dimension
    )
    tree = fit_kmeans_tree(
        VectorBatch(_collect_sample(rows, max_sample_rows)).units, branching, leaf_rows
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf", pa.array(tree.leaf_of(VectorBatch(batch).units))
            )

    indexed = materialize_as_parquet(
        rows.mapInArrow(
            assign_leaves, rows.withColumn("leaf", lit(0)).schema.toNullable()
        )
    )
    # Salt by file name and row index so that even identical rows are distributed evenly.
    salted = indexed.withColumn(
        "draw", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    return VectorIndex(
        salted, most_common.dimension, tree, _count_rows_per_leaf(indexed, tree)
    )


def prune_duplicate_vectors(index: VectorIndex, k: int) -> VectorIndex:
    """Drop duplicate vectors that cannot be in any query's top `k`. Search results are unchanged.

    Equal vectors tie for every query, and ties go to the smaller id. So only the `k` + 1 smallest
    ids of a vector are needed, one of which may be the query's own. Without this step, a vector
    shared by many rows and queries would cost one comparison per row-query pair.
    """
    hash_cols = {"digest": xxhash64("embedding"), "checksum": F.hash("embedding")}
    rows = index.rows.withColumns(hash_cols)
    vector_key = ["leaf", *hash_cols]
    id_rank = row_number().over(Window.partitionBy(*vector_key).orderBy("last_id"))
    ids = rows.select(*vector_key, col("vec_id").alias("last_id")).distinct()
    cutoff_ids = materialize_as_parquet(
        ids.withColumn("place", id_rank).filter(col("place") == k + 1).drop("place")
    )
    if cutoff_ids.isEmpty():
        return index
    pruned = join_lookup(rows, cutoff_ids, vector_key).filter(
        col("vec_id") <= coalesce("last_id", "vec_id")
    )
    return replace(
        index,
        rows=pruned.select(index.rows.columns),
        sizes=_count_rows_per_leaf(pruned, index.tree),
    )


def find_exact_neighbours(
    index: VectorIndex, queries: VectorBatch, k: int
) -> DataFrame:
    """Find the exact neighbours of a bounded batch of queries with a full scan of the index."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield Cell(batch).nearest(queries, k)

    return _rank_top_k(index.rows.mapInArrow(scan, _MATCH_SCHEMA), k)


def calibrate_visits(
    index: VectorIndex, probes: VectorBatch, k: int, recall: float
) -> int:
    """Return the minimum number of leaf visits for the probe queries to reach the target `recall`.

    The target is raised by one standard error, since other queries will differ slightly from the probes.
    """
    ground_truth = (
        find_exact_neighbours(index, probes, k).select("query_id", "leaf").toArrow()
    )
    query_ids, leaves = map(as_numpy, ground_truth.columns)
    traversals = [index.tree.best_bins(probe) for probe in probes.units]
    hits_per_leaf = [
        np.bincount(leaves[query_ids == query_id], minlength=index.tree.leaves)
        for query_id in probes.ids
    ]
    required_hits = min(
        len(leaves), recall * len(leaves) + np.sqrt(recall * (1 - recall) * len(leaves))
    )
    num_visits = num_hits = 0
    while num_hits < required_hits:
        num_visits += 1
        num_hits += sum(
            hits[next(traversal)]
            for traversal, hits in zip(traversals, hits_per_leaf, strict=True)
        )
    return max(num_visits, 1)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    max_probes: int = _QUERIES_PER_BATCH,
    cell_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and exact cosine `score`.

    Ties go to the smaller id. Rows with the query's own id are excluded. Duplicate index rows count
    as separate neighbours; queries are deduplicated by id, keeping the smallest vector. The result is
    empty if there are no queries or no indexed rows. At most `max_probes` queries are collected.
    """
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimension
    )
    probes = _collect_sample(valid_queries, max_probes)
    if probes is None:
        return _rank_top_k(
            create_local_dataframe(queries.sparkSession, [], _MATCH_SCHEMA), k
        ).drop("leaf")
    num_partitions = choose_num_partitions(index.rows)
    index = prune_duplicate_vectors(index, k)
    num_visits = calibrate_visits(index, VectorBatch(probes), k, recall)
    layout = _allocate_cells(index.sizes, cell_rows)
    routed = _route_queries(
        _deduplicate_by_id(valid_queries).repartition(num_partitions, "vec_id"),
        index,
        *layout,
        num_visits,
        k + 1,
    )
    colocated = (
        _assign_rows_to_cells(index, *layout)
        .unionByName(routed, allowMissingColumns=True)
        .repartition(num_partitions, "cell")
    )
    sorted_rows = colocated.sortWithinPartitions("cell", col("leaves").isNotNull())
    return _rank_top_k(
        sorted_rows.mapInArrow(
            lambda batches: _search_cells(batches, k), _MATCH_SCHEMA
        ),
        k,
    ).drop("leaf")


def _count_rows_per_leaf(rows: DataFrame, tree: KMeansTree) -> np.ndarray:
    leaves, counts = map(as_numpy, rows.groupBy("leaf").count().toArrow().columns)
    return np.bincount(leaves, counts, tree.leaves).astype(np.int64)


def _assign_rows_to_cells(
    index: VectorIndex, first_cell: np.ndarray, cell_counts: np.ndarray
) -> DataFrame:
    """Return the indexed rows with their assigned `cell`."""
    entries = zip(
        range(len(cell_counts)), first_cell.tolist(), cell_counts.tolist(), strict=True
    )
    layout = create_local_dataframe(
        index.rows.sparkSession, entries, "leaf int, first_cell long, cells long"
    )
    cell = (col("first_cell") + pmod("draw", "cells")).alias("cell")
    return index.rows.join(broadcast(layout), "leaf").select(
        "vec_id", "embedding", "leaf", cell
    )


def _route_queries(
    queries: DataFrame,
    index: VectorIndex,
    first_cell: np.ndarray,
    cell_counts: np.ndarray,
    num_visits: int,
    rows: int,
) -> DataFrame:
    """Replicate each query once per target `cell`, with the `leaves` to search in that cell."""
    tree, leaf_sizes = index.tree, index.sizes

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, query in enumerate(VectorBatch(batch).units):
                selected_leaves = _select_leaves_to_visit(
                    tree, leaf_sizes, query, num_visits, rows
                )
                leaf_offsets = offsets_from_lengths(cell_counts[selected_leaves])
                leaves = selected_leaves[offsets_to_row_indices(leaf_offsets)]
                cell_ids = (
                    first_cell[leaves]
                    + np.arange(len(leaves))
                    - leaf_offsets[offsets_to_row_indices(leaf_offsets)]
                )
                cell_offsets = run_offsets(cell_ids)
                copies = batch.take(np.full(len(cell_offsets) - 1, row_idx))
                routed = copies.append_column(
                    "cell", pa.array(cell_ids[cell_offsets[:-1]])
                )
                yield routed.append_column(
                    "leaves", to_list_array(leaves, cell_offsets)
                )

    routing_cols = {"cell": lit(0).cast("long"), "leaves": array(lit(0))}
    return queries.mapInArrow(
        route, queries.withColumns(routing_cols).schema.toNullable()
    )


def _search_cells(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's indexed rows, which must come first, then stream its queries against them."""
    cell_id, buffered, cell = None, [], None
    for batch in batches:
        for start, end in pairwise(run_offsets(as_numpy(batch["cell"])).tolist()):
            if cell_id != batch["cell"][start]:
                cell_id = batch["cell"][start]
                buffered = []
                cell = None
            query_start = start + batch["leaves"][start:end].null_count
            if query_start > start:
                buffered.append(batch[start:query_start])
            for offset in (
                range(query_start, end, _QUERIES_PER_BATCH) if buffered else ()
            ):
                cell = cell or Cell(pa.concat_batches(buffered))
                query_batch = batch[offset : min(offset + _QUERIES_PER_BATCH, end)]
                yield cell.nearest(VectorBatch(query_batch), k, query_batch["leaves"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    return rows.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _collect_sample(rows: DataFrame, limit: int) -> pa.RecordBatch | None:
    sample = _deduplicate_by_id(sample_by_key(rows, "vec_id", limit)).toArrow()
    return sample.combine_chunks().to_batches()[0] if len(sample) else None


def _allocate_cells(
    leaf_sizes: np.ndarray, cell_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first cell id and the number of cells it spans."""
    cell_counts = -(-leaf_sizes.clip(min=1) // cell_rows)
    first_cell = np.zeros(len(leaf_sizes), np.int64)
    cell_id = 0
    row_count = 0
    for leaf, size in enumerate(leaf_sizes):
        if row_count + size > cell_rows:
            cell_id, row_count = cell_id + 1, 0
        first_cell[leaf], cell_id, row_count = (
            cell_id,
            cell_id + cell_counts[leaf] - 1,
            row_count + size,
        )
    return first_cell, cell_counts


def _select_leaves_to_visit(
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    query: np.ndarray,
    num_visits: int,
    rows: int,
) -> np.ndarray:
    """Return the sorted ids of the best `num_visits` leaves, adding more if needed to cover `rows` rows."""
    traversal = tree.best_bins(query)
    leaves = list(islice(traversal, num_visits))
    while leaf_sizes[leaves].sum() < rows and len(leaves) < tree.leaves:
        leaves.append(next(traversal))
    return np.sort(np.array(leaves, np.int32))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).filter(col("rank") <= k)
