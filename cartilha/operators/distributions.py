"""Exact order statistics from histograms, and approximate quantiles from sketches.

Spark's exact `percentile` collects a group's values in one task. A cumulative histogram stays
distributed, and quantiles, means and the Gini index are ordinary aggregates over it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    percentile_approx,
    try_divide,
    var_pop,
    when,
)

from cartilha.operators.ordering import with_running_total
from cartilha.operators.skew import join_lookup

# Maximum rows per group that a plain window may sort in a single task.
MAX_WINDOW_ROWS = 200_000


def histogram(
    df: DataFrame, group_cols: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Count the `frequency` of each distinct value in each group."""
    return df.groupBy(*group_cols, value_col).agg(count("*").alias("frequency"))


def cumulative_histogram(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Re-aggregate a histogram by `group_cols` and add `running_total` and `group_total`."""
    merged_df = histogram_df.groupBy(*group_cols, value_col).agg(
        F.sum("frequency").alias("frequency")
    )
    return with_running_total(merged_df, group_cols, value_col, "frequency")


def with_cume_dist_by_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the per-group cumulative distribution of `value_col` as `output_col`, sorting only the histogram."""
    totals_df = with_running_total(
        histogram(df, group_cols, value_col), group_cols, value_col, "frequency"
    )
    cdf_df = totals_df.select(
        *group_cols,
        value_col,
        (col("running_total") / col("group_total")).alias(output_col),
    )
    return join_lookup(df, cdf_df, [*group_cols, value_col])


def with_cume_dist_by_window(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add the cumulative distribution for many small groups in one shuffle. Oversized groups use a histogram."""
    large_groups_df = (
        df.groupBy(*group_cols)
        .agg(count("*").alias("_crowd"))
        .filter(col("_crowd") > max_window_rows)
    )
    flagged_df = join_lookup(df, large_groups_df, group_cols)
    cume_dist = F.cume_dist().over(Window.partitionBy(*group_cols).orderBy(value_col))
    small_df = flagged_df.filter(col("_crowd").isNull()).withColumn(
        output_col, cume_dist
    )
    large_df = with_cume_dist_by_histogram(
        flagged_df.dropna(subset="_crowd"), group_cols, value_col, output_col
    )
    return small_df.unionByName(large_df).drop("_crowd")


def variance(value_col: str) -> Column:
    """Aggregate raw rows into the population variance, which is exactly 0 if all values are equal."""
    return when(F.min(value_col) == F.max(value_col), 0.0).otherwise(var_pop(value_col))


def mean(value_col: str) -> Column:
    """Aggregate a histogram into its frequency-weighted mean."""
    return F.sum(col(value_col) * col("frequency")) / F.sum("frequency")


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a cumulative histogram into an exact, linearly interpolated quantile."""
    position = (col("group_total") - 1) * probability
    lower = F.min(when(col("running_total") > floor(position), col(value_col)))
    upper = F.min(when(col("running_total") > ceil(position), col(value_col)))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def gini(value_col: str) -> Column:
    """Aggregate a cumulative histogram into the Gini index, or null if the values sum to 0.

    In the sum of all pairwise differences, a value is added once for each smaller value and
    subtracted once for each larger one, so no self-join is needed.
    """
    smaller_count = col("running_total") - col("frequency")
    larger_count = col("group_total") - col("running_total")
    weighted_value = col(value_col) * col("frequency")
    return try_divide(
        F.sum(weighted_value * (smaller_count - larger_count)),
        F.sum(weighted_value) * F.sum("frequency"),
    )


def approximate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return one row per group and `percentil`, with the exact `group_size` and an estimate in `valor`.

    The estimate is one of the group's values, and its rank is off by at most `rank_error * group_size`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    # Target half the error tolerance to leave room for rank rounding and sketch merging.
    accuracy = round(2 / rank_error)
    summary_df = df.groupBy(*group_cols).agg(
        count("*").alias("group_size"),
        percentile_approx(value_col, probabilities, accuracy).alias("valor"),
    )
    labels = lit(list(percentiles)).cast("array<long>").alias("percentil")
    return summary_df.select(
        *group_cols, "group_size", inline(arrays_zip(labels, "valor"))
    )
