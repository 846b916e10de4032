import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lag,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from cartilha.operators import distributions, ordering
from cartilha.runtime import create_local_dataframe
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with one hot key, mostly tied values, and null keys and values."""
    choose = random.Random(1).choice
    groups = ["hot"] * 8 + ["a", "b", None]
    values = [5.0] * 9 + [1.0, 2.0, 7.5, None]
    return create_local_dataframe(
        spark,
        [(row_id, choose(groups), choose(values)) for row_id in range(600)],
        "id long, g string, v double",
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("group", [["g"], []])
def test_ranks_match_builtin_window_functions(skewed, group, descending):
    sort_order = desc_nulls_last("v") if descending else asc_nulls_last("v")
    window = Window.partitionBy(*group)
    expected_df = skewed.select(
        "id",
        rank().over(window.orderBy(sort_order)),
        row_number().over(window.orderBy(sort_order, "id")),
        count("*").over(window),
    )
    ranked_df = ordering.with_ranks(skewed, group, "v", ["id"], descending)
    assert_same_rows(
        collect_rows(ranked_df, "id", "rank", "position", "group_size"),
        collect_rows(expected_df),
    )


def test_tied_rows_of_hot_key_are_split_across_partitions(spark):
    tied_df = spark.range(20_000).withColumns({"g": lit("hot"), "v": lit(1.0)})
    ranked_df = ordering.with_ranks(tied_df, ["g"], "v", ["id"])
    partition_stats = (
        ranked_df.groupBy(spark_partition_id()).agg(count("*"), F.max("rank")).collect()
    )
    assert max(row[1] for row in partition_stats) < 8_000
    assert {row[2] for row in partition_stats} == {1}


def test_previous_row_matches_lag_across_partitions(skewed):
    lag_expr = lag(struct("id", "v")).over(Window.partitionBy("g").orderBy("id"))
    lagged_df = ordering.with_previous_row(skewed, ["g"], "id", ["id", "v"])
    assert dict(collect_rows(lagged_df, "id", "previous")) == dict(
        collect_rows(skewed.select("id", lag_expr))
    )


def test_ranking_empty_input_returns_no_rows(skewed):
    assert ordering.with_ranks(skewed.limit(0), ["g"], "v", ["id"]).count() == 0


def test_top_n_returns_exactly_n_rows_despite_ties(skewed):
    top_df = ordering.top_n(skewed, [desc_nulls_last("v"), col("id")], 3)
    assert collect_rows(top_df, "posicao", "v") == [(1, 7.5), (2, 7.5), (3, 7.5)]
    top_per_group_df = ordering.top_n_per_group(skewed, ["g"], ["v", "id"], 2)
    assert_same_rows(
        collect_rows(top_per_group_df, "g", "posicao"),
        [(g, n) for g in ("hot", "a", "b", None) for n in (1, 2)],
    )


def test_latest_per_key_keeps_latest_row_even_with_nulls(spark):
    df = create_local_dataframe(
        spark,
        [("k", 1, 5.0), ("k", 2, None), (None, 1, 1.0)],
        "key string, seq long, v double",
    )
    assert_same_rows(
        collect_rows(ordering.latest_per_key(df, ["key"], ["seq"])),
        [("k", 2, None), (None, 1, 1.0)],
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([0.0, 50.0]) | st.floats(0.01, 100), min_size=1, max_size=60
    )
)
def test_histogram_statistics_match_numpy(spark, values):
    df = create_local_dataframe(
        spark, [("g", value) for value in values], "g string, v double"
    )
    histogram_df = distributions.cumulative_histogram(
        distributions.histogram(df, ["g"], "v"), ["g"], "v"
    )
    probabilities = (0, 0.1, 0.5, 0.9, 1)
    stats_df = histogram_df.agg(
        distributions.mean("v"),
        distributions.gini("v"),
        *(distributions.quantile("v", p) for p in probabilities),
    )
    differences = np.abs(np.subtract.outer(values, values))
    gini = differences.mean() / (2 * np.mean(values)) if any(values) else None
    assert_same_rows(
        collect_rows(stats_df),
        [(np.mean(values), gini, *np.quantile(values, probabilities))],
    )
