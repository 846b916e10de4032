"""Shrinkage estimates of school means from a random-effects model fitted by maximum likelihood.

A score is the national mean plus a school effect plus a pupil-level residual. The likelihood only
needs aggregates per school size, and N pupils yield fewer than sqrt(2N) distinct sizes, so one pass
reduces any number of pupils to a table small enough to fit on the driver.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, var_pop

from cartilha.analytics.pupils import SCORE, get_scored_pupils
from cartilha.operators.distributions import variance
from cartilha.runtime import materialize, create_local_dataframe
from cartilha.sources.tables import read_table

# Search grid for the ratio of between-school variance to within-school variance.
_RATIO_GRID = np.concatenate([[0.0], np.logspace(-9, 15, 241)])
_BISECTION_STEPS = 60

# Differences between means up to this tolerance are treated as floating-point error.
_MEAN_TOLERANCE = 1e-9


def shrink_school_means(pupils_df: DataFrame) -> DataFrame:
    """Shrink each school's mean score toward that year's national mean. Smaller schools shrink more."""
    schools_df = materialize(
        get_scored_pupils(pupils_df, "id_escola")
        .groupBy("ano", "id_escola")
        .agg(
            count("*").alias("avaliados"),
            avg(SCORE).alias("media"),
            variance(SCORE).alias("variance"),
        )
    )
    size_stats_df = schools_df.groupBy("ano", "avaliados").agg(
        count("*"),
        avg("media"),
        var_pop("media"),
        F.sum(col("variance") * col("avaliados")),
    )
    stats_by_year = defaultdict(list)
    for year, *stats in size_stats_df.collect():
        stats_by_year[year].append(stats)
    fits = [
        (year, *_fit_random_intercept(*np.array(sorted(rows), dtype=float).T))
        for year, rows in stats_by_year.items()
    ]
    params_df = create_local_dataframe(
        pupils_df.sparkSession, fits, "ano long, national double, ratio double"
    )
    fitted_df = schools_df.join(broadcast(params_df), "ano")

    reliability = 1 - 1 / (1 + col("avaliados") * col("ratio"))
    adjusted_mean = col("national") + reliability * (col("media") - col("national"))
    return fitted_df.select(
        "ano",
        "id_escola",
        "avaliados",
        "media",
        reliability.alias("confiabilidade"),
        adjusted_mean.alias("media_ajustada"),
    )


def shrunken_school_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return school means adjusted so that sampling noise in small schools does not dominate rankings."""
    return shrink_school_means(read_table(spark, data_dir, "aluno"))


def _fit_random_intercept(
    sizes: np.ndarray,
    school_counts: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    ss_within: np.ndarray,
) -> tuple[float, float]:
    """Return the maximum likelihood estimates of the national mean and the variance ratio.

    Each array has one entry per school size. `means` and `variances` summarise the school means
    for that size, and `ss_within` is the within-school sum of squares.
    """
    num_pupils = sizes @ school_counts

    def evaluate_profile(ratio: float) -> tuple[float, float, float]:
        """Return the optimal mean, the profile deviance and its derivative at a variance ratio."""
        weights = sizes / (1 + sizes * ratio)
        national_mean = np.average(means, weights=school_counts * weights)
        ss_between = school_counts * (variances + (means - national_mean) ** 2)
        ss_total = ss_within.sum() + weights @ ss_between
        deviance = num_pupils * np.log(ss_total) + school_counts @ np.log1p(
            sizes * ratio
        )
        return (
            float(national_mean),
            deviance,
            school_counts @ weights - num_pupils * (weights**2 @ ss_between) / ss_total,
        )

    if ss_within.sum() == 0:
        # Identical scores within schools imply zero residual variance. If every school has
        # only one pupil, however, the school effect is not identifiable.
        schools_differ = np.sqrt(variances.max()) + np.ptp(means) > _MEAN_TOLERANCE
        return float(np.average(means, weights=school_counts)), (
            np.inf if schools_differ and sizes.max() > 1 else 0.0
        )

    best_index = int(np.argmin([evaluate_profile(ratio)[1] for ratio in _RATIO_GRID]))
    low = _RATIO_GRID[max(best_index - 1, 0)]
    high = _RATIO_GRID[min(best_index + 1, len(_RATIO_GRID) - 1)]
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if evaluate_profile(middle)[2] < 0 else (low, middle)
    return evaluate_profile(low)[0], float(low)
