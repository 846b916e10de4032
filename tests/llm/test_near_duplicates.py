import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cartilha.llm.components import find_connected_components
from cartilha.llm.near_duplicates import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicates,
)
from cartilha.llm.shingles import compute_minhash_signatures, compute_shingle_sets
from cartilha.llm.tiles import BayesianPruner
from cartilha.runtime import overridden, create_local_dataframe
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, make_prose
from tests.support import assert_same_rows, collect_rows


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    degrees = Counter()
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            0
            < 4 * len(shingle_sets[a] | shingle_sets[b])
            <= 5 * len(shingle_sets[a] & shingle_sets[b])
        ):
            degrees.update((a, b))
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    member_ids = [
        [rows[i][0] for i in cluster if rows[i][0] is not None] for cluster in clusters
    ]
    return [
        (rows[i][0], min(member_ids[i], default=None), degrees[i], len(clusters[i]))
        for i in range(len(rows))
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_corpus():
    """Build a corpus for the near-duplicate tests.

    It contains a large group of variants near the similarity threshold, a chain of overlapping texts,
    exact duplicates, texts that share a passage, and a pair with a Jaccard similarity of exactly 0.8.
    """
    tokens = [f"w{n}" for n in range(400)]
    texts = [
        apply_random_edits(make_prose(1, 150), seed, seed % 4) for seed in range(80)
    ]
    texts += [" ".join(tokens[start : start + 104]) for start in range(0, 200, 10)]
    texts += [make_prose(2)] * 100 + [make_prose(2).upper()]
    texts += [
        f"{make_prose(3, 55)} {make_prose(seed, seed % 25)}" for seed in range(100, 140)
    ]
    texts += [" ".join(tokens[350 : 350 + num_words]) for num_words in (14, 12, 11)]
    ids = random.Random(0).sample(range(1000), len(texts))
    return [*zip(ids, texts, strict=True), *EDGE_CASE_ROWS, (None, make_prose(2))]


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(part_nodes=8, block_shingles=900)]
)
def test_clusters_and_link_counts_match_brute_force(spark, join):
    rows = make_corpus()
    assert_same_rows(
        collect_rows(find_near_duplicates(make_documents_df(spark, rows), join)),
        brute_force_clusters(rows),
    )


def test_deduplication_without_broadcast_matches_brute_force(spark):
    rows = [row for row in make_corpus() if row not in EDGE_CASE_ROWS]
    expected = {(cluster_id,) for _, cluster_id, _, _ in brute_force_clusters(rows)}
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(
            make_documents_df(spark, rows), JaccardJoin(max_broadcast_rows=0)
        )
        assert (
            "Broadcast"
            not in deduped_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_same_rows(collect_rows(deduped_df, "doc_id"), list(expected))


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    long_text = make_prose(5, 100_000)
    rows = [
        *EDGE_CASE_ROWS,
        (3, long_text),
        (2, apply_random_edits(long_text, 0, 50)),
        (4, long_text[: len(long_text) // 2]),
        (7, "a b"),
        (7, "A  b"),
    ]
    conflicting_columns = dict.fromkeys(
        ("doc", "digest", "stays", "row", "size"), lit("x")
    )
    docs_df = make_documents_df(spark, rows).withColumns(conflicting_columns)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [2, 4, 7, 9001, 9002, 9003, 9004, 9004, 9005, None]
    assert_same_rows(
        collect_rows(deduped_df, "doc_id", "digest"),
        [(doc_id, "x") for doc_id in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicates(make_documents_df(spark, []))) == []


def test_minhash_estimates_jaccard_similarity():
    words = [f"w{n}" for n in range(3004)]
    signature_a, signature_b = compute_minhash_signatures(
        compute_shingle_sets(
            pa.array([" ".join(words[:2004]), " ".join(words[1000:])])
        ),
        2000,
    )
    assert (signature_a == signature_b).mean() == pytest.approx(1 / 3, abs=0.04)


def test_pruner_posterior_matches_beta_tail_probability():
    pruner = BayesianPruner(threshold=0.8, tolerance=0.01, hashes=40)
    similarity = np.linspace(0, 1, 200_001)
    density = similarity**22 * (1 - similarity) ** 10
    assert pruner.chances(32)[22] == pytest.approx(
        density[similarity >= 0.8].sum() / density.sum(), rel=1e-3
    )
    for num_hashes, min_matches in pruner.fewest_matches.items():
        assert (
            pruner.chances(num_hashes)[min_matches - 1]
            < 0.01
            <= pruner.chances(num_hashes)[min_matches]
        )


def test_shuffled_chain_and_star_form_two_connected_components(spark):
    chain = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((150, leaf) for leaf in range(100, 120)),
        (7, 7),
        (900, 900),
    ]
    roots = dict(
        collect_rows(
            find_connected_components(
                create_local_dataframe(spark, edges, "node long, root long")
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 20), 0) | dict.fromkeys(
        [*range(101, 120), 150], 100
    )
