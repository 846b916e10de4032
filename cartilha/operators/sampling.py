"""Deterministic sampling. Random values are derived from a hash of the row's key, so retries and
row order never change a result.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    lit,
    posexplode,
    shiftrightunsigned,
    stddev_samp,
    try_divide,
    xxhash64,
)

from cartilha.operators.ordering import with_ranks
from cartilha.operators.skew import join_lookup
from cartilha.runtime import choose_num_partitions


def uniform(*key_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on `key_cols`."""
    return shiftrightunsigned(xxhash64(*key_cols), 11) / float(1 << 53)


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], key_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) keys from each stratum of n keys, and add their sampling `weight`.

    Rows that share a key must be exact duplicates. The keys with the lowest random values are selected. Only
    those below twice the sampling rate are sorted, unless a stratum has too few, in which case all its keys are.
    """
    random_value = uniform(key_col, lit(seed))
    is_below_threshold = random_value < 2 / one_in
    sample_size = ceil(count("*") / one_in)
    sample_sizes = (
        df.select(*strata_cols, key_col)
        .distinct()
        .groupBy(*strata_cols)
        .agg(
            sample_size.alias("_quota"),
            (count("*") / sample_size).alias("weight"),
            (count_if(is_below_threshold) < sample_size).alias("_short"),
        )
    )
    candidates = (
        join_lookup(df, sample_sizes, strata_cols)
        .filter(is_below_threshold | col("_short"))
        .distinct()
    )
    ranked = with_ranks(
        candidates.withColumn("_lot", random_value), strata_cols, "_lot", [key_col]
    )
    return ranked.filter(col("position") <= col("_quota")).select(*df.columns, "weight")


def bootstrap_ratio_error(
    clusters: DataFrame,
    group_cols: Sequence[str],
    numerator_col: str,
    denominator_col: str,
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Return each group's count of `clusters`, both column sums, and the standard `error` of their ratio.

    Uses the Poisson bootstrap, in which each cluster's resampling count is drawn independently.
    Clusters with equal values share one draw, since a sum of independent Poisson variables is also
    Poisson, so the cost scales with the number of distinct value pairs rather than of clusters.
    """

    @arrow_udf("array<long>")
    def draw_poisson_counts(seeds: pa.Array, cluster_counts: pa.Array) -> pa.Array:
        params = zip(
            seeds.to_numpy().view(np.uint64), cluster_counts.to_numpy(), strict=True
        )
        draws = [
            np.random.default_rng(row_seed).poisson(mean, num_resamples)
            for row_seed, mean in params
        ]
        return pa.array(draws, pa.list_(pa.int64()))

    key_cols = [*group_cols, numerator_col, denominator_col]
    # Each row explodes into hundreds of draws, so the small input size must not determine the parallelism.
    value_counts = (
        clusters.groupBy(*key_cols)
        .count()
        .repartition(choose_num_partitions(clusters), *key_cols)
    )
    draws = value_counts.select(
        "*", posexplode(draw_poisson_counts(xxhash64(*key_cols, lit(seed)), "count"))
    )

    def weighted_sum(value_col: str, weight_col: str) -> Column:
        return F.sum(col(value_col) * col(weight_col))

    ratios = draws.groupBy(*group_cols, "pos").agg(
        F.sum("count").alias("clusters"),
        weighted_sum(numerator_col, "count").alias(numerator_col),
        weighted_sum(denominator_col, "count").alias(denominator_col),
        try_divide(
            weighted_sum(numerator_col, "col"), weighted_sum(denominator_col, "col")
        ).alias("ratio"),
    )
    return ratios.groupBy(*group_cols, "clusters", numerator_col, denominator_col).agg(
        stddev_samp("ratio").alias("error")
    )
