"""Standardisation and least squares regression from moments aggregated in a single Spark pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, sqrt, struct

from cartilha.operators.distributions import variance

# Eigenvalue cutoff for the correlation matrix, below which features are treated as linearly dependent.
_RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearFit:
    """An ordinary least squares fit with an intercept. Arrays follow the order of `features`."""

    features: Sequence[str]
    rows: int
    feature_means: np.ndarray
    feature_deviations: np.ndarray
    outcome_mean: float
    outcome_deviation: float
    correlations: np.ndarray
    standard_coefficients: np.ndarray
    is_unique: bool

    @property
    def r_squared(self) -> float:
        return float(
            self.standard_coefficients @ self.correlations / self.outcome_deviation
        )

    def slope(self, feature: str) -> float:
        """Return the change in the outcome per unit of `feature`, or 0 for a constant feature."""
        index = self.features.index(feature)
        stddev = self.feature_deviations[index]
        return float(self.standard_coefficients[index] / stddev) if stddev else 0.0

    def fitted_deviation(self) -> Column:
        """Return each row's fitted outcome minus the mean outcome."""
        means = zip(self.features, self.feature_means.tolist(), strict=True)
        return sum((col(name) - mean) * self.slope(name) for name, mean in means)


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], outcome_col: str
) -> LinearFit:
    """Regress `outcome_col` on `feature_cols`, all non-null. Only the aggregated moments are collected.

    Collinear features share their effect, which still gives the correct fitted values.
    """
    columns = [*feature_cols, outcome_col]
    upper_indices = np.triu_indices(len(columns))
    pairs = combinations_with_replacement(columns, 2)
    moments = df.agg(
        count("*").alias("rows"),
        array([avg(name) for name in columns]).alias("means"),
        array([variance(a) if a == b else covar_pop(a, b) for a, b in pairs]).alias(
            "products"
        ),
    ).first()
    means = np.nan_to_num(np.array(moments.means, dtype=float))
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = np.nan_to_num(
        np.array(moments.products, dtype=float)
    )

    stddevs = np.sqrt(covariance.diagonal())
    scale = np.where(stddevs > 0, stddevs, 1.0)
    correlation = covariance / np.outer(scale, scale)
    outcome_correlations = correlation[:-1, -1]
    solution, _, rank, _ = np.linalg.lstsq(
        correlation[:-1, :-1], outcome_correlations, rcond=_RANK_TOLERANCE
    )
    return LinearFit(
        features=list(feature_cols),
        rows=moments.rows,
        feature_means=means[:-1],
        feature_deviations=stddevs[:-1],
        outcome_mean=float(means[-1]),
        outcome_deviation=float(stddevs[-1]),
        correlations=outcome_correlations,
        standard_coefficients=solution * stddevs[-1],
        is_unique=rank == len(feature_cols),
    )


def z_score_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Standardise `columns` over `df` to mean 0 and population standard deviation 1; constants become 0."""
    stats = df.agg(
        *(struct(avg(name), sqrt(variance(name))) for name in columns)
    ).first()
    return [
        (
            (col(name) - _round_moment(mean)) / _round_moment(stddev)
            if stddev
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(columns, stats, strict=True)
    ]


def _round_moment(moment: float) -> float:
    """Round a moment to 12 significant digits, since the remaining digits depend on summation order."""
    return float(f"{moment:.12g}")
