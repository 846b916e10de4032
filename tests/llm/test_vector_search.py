import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartilha.llm.kmeans_tree import fit_kmeans_tree
from cartilha.llm.vector_search import build_index, prune_duplicate_vectors, search
from cartilha.runtime import create_local_dataframe
from tests.support import assert_same_rows, collect_rows


def make_embeddings_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


def recall_at_k(results, vectors, k=5):
    """Return the fraction of results at least as close as the true k-th nearest neighbour.

    Also assert that each score is the exact cosine similarity and that no query matches itself.
    """
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id, _, vec_id, score in results:
        similarities = unit_vectors @ unit_vectors[query_id]
        assert vec_id != query_id and score == pytest.approx(
            similarities[vec_id], abs=1e-12
        )
        hits += score >= np.sort(np.delete(similarities, query_id))[-k] - 1e-12
    return hits / len(results)


def test_best_bins_starts_at_assigned_leaf_and_visits_each_leaf_once():
    vectors = np.random.default_rng(0).normal(size=(500, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = fit_kmeans_tree(vectors, branching=3, leaf_rows=10)
    for vector, leaf in zip(vectors[:20], tree.leaf_of(vectors), strict=False):
        probe_order = list(tree.best_bins(vector))
        assert probe_order[0] == leaf and sorted(probe_order) == list(
            range(tree.leaves)
        )


def test_search_meets_recall_target_with_sampled_tree_and_skewed_data(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 16))
    vectors[1::3] = vectors[1]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, branching=8, max_sample_rows=1000)
    results = collect_rows(
        search(
            index,
            embeddings_df.filter("vec_id % 10 = 0"),
            max_probes=100,
            cell_rows=200,
        )
    )
    assert index.sizes.sum() == 3000 and len(results) == 1500
    assert recall_at_k(results, vectors) >= 0.9
    assert sorted(row[1:3] for row in results if row[0] == 10) == list(
        enumerate([1, 4, 7, 13, 16], start=1)
    )


def test_duplicate_vectors_are_pruned_to_top_k_candidates(spark):
    duplicates = [(vec_id, [1.0, 2.0]) for vec_id in [0, 0, 0, *range(2000)]]
    embeddings_df = make_embeddings_df(spark, [*duplicates, (5000, [2.0, 1.0])])
    index = build_index(embeddings_df)
    assert (index.sizes.sum(), prune_duplicate_vectors(index, 2).sizes.sum()) == (
        2004,
        7,
    )
    result_df = search(index, embeddings_df.filter("vec_id IN (0, 1, 1999, 5000)"), k=2)
    expected = [
        (0, 1, 1),
        (0, 2, 2),
        *((query_id, rank, 0) for query_id in (1, 1999, 5000) for rank in (1, 2)),
    ]
    assert sorted(collect_rows(result_df, "query_id", "rank", "vec_id")) == expected


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (2, [3e200, 3e200]),
        (1, [3e200, 3e200]),
        (3, [-1e-200, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 2, 3],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1, 0])]
    )
    embeddings_df = embeddings_df.withColumn("leaf", lit("x"))
    result_df = search(
        build_index(embeddings_df, leaf_rows=1),
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"),
    )
    assert_same_rows(
        collect_rows(result_df),
        [(0, 1, 1, math.sqrt(0.5)), (0, 2, 2, math.sqrt(0.5)), (0, 3, 3, -1.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    result_df = search(
        build_index(make_embeddings_df(spark, rows)),
        make_embeddings_df(spark, [(0, [1.0])]),
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and collect_rows(result_df) == []
    )
