"""Anomaly detection and missing-year imputation for yearly rate series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, try_divide

from cartilha.analytics.municipalities import compute_yearly_changes
from cartilha.analytics.rates import load_rates, get_yearly_rates
from cartilha.functions.numbers import clamp
from cartilha.literacy import LEVELS, RATE_RANGE
from cartilha.operators.distributions import cumulative_histogram, quantile
from cartilha.operators.joins import union_all
from cartilha.operators.two_way import fit_additive_effects
from cartilha.runtime import materialize
from cartilha.sources.tables import read_tables

# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
_MAD_SCALE_FACTOR = 1.4826


def detect_anomalous_drops(changes_df: DataFrame, threshold: float = -3.5) -> DataFrame:
    """Return rate drops whose robust z-score within their level and year is below `threshold`.

    `changes_df` has `nivel`, `entidade`, `ano` and `variacao`. The median and MAD are exact, and
    have one row per level and year, which bounds the broadcast size.
    """
    group_cols = ["nivel", "ano"]
    changes_df = materialize(changes_df)
    histogram_df = cumulative_histogram(
        changes_df.withColumn("frequency", lit(1)), group_cols, "variacao"
    )
    medians_df = histogram_df.groupBy(*group_cols).agg(
        quantile("variacao", 0.5).alias("mediana")
    )

    deviation = col("variacao") - col("mediana")
    deviations_df = histogram_df.join(broadcast(medians_df), group_cols).withColumn(
        "distance", F.abs(deviation)
    )
    mad_df = (
        cumulative_histogram(deviations_df, [*group_cols, "mediana"], "distance")
        .groupBy(*group_cols, "mediana")
        .agg(quantile("distance", 0.5).alias("desvio"))
    )
    z_score = try_divide(deviation, col("desvio") * _MAD_SCALE_FACTOR)
    return (
        changes_df.join(broadcast(mad_df), group_cols)
        .select(*changes_df.columns, "mediana", "desvio", z_score.alias("escore"))
        .filter((col("variacao") < 0) & (col("escore") < threshold))
    )


def estimate_all_years(rates_df: DataFrame) -> DataFrame:
    """Estimate every municipality-year rate from additive effects, alongside any reported rate."""
    fitted_df = fit_additive_effects(rates_df, "id_municipio", "ano", "taxa")
    return fitted_df.select(
        "id_municipio",
        "ano",
        "taxa",
        clamp(col("fitted"), *RATE_RANGE).alias("estimada"),
    )


def anomalous_rate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drops in state and municipal rates that are outliers relative to that year's median change."""
    tables = read_tables(spark, data_dir, [level.results for level in LEVELS])
    changes_df = union_all(
        compute_yearly_changes(
            get_yearly_rates(tables[level.results], level.place), level.place
        ).select(
            lit(level.results).alias("nivel"),
            col(level.place).cast("string").alias("entidade"),
            "ano",
            col("variacao_pontos").alias("variacao"),
        )
        for level in LEVELS
    )
    return detect_anomalous_drops(changes_df)


def fill_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a complete series for every municipality, with estimates for unreported years."""
    return estimate_all_years(load_rates(spark, data_dir))
