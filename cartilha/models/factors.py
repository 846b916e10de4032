"""Associations between literacy and socioeconomic factors.

These are measured across municipalities with the other factors held fixed, and do not establish causation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from cartilha.analytics.rates import load_rates, with_region
from cartilha.functions.numbers import finite
from cartilha.literacy import REPORT_YEAR
from cartilha.operators.regression import fit_least_squares
from cartilha.runtime import create_local_dataframe
from cartilha.sources.tables import read_table

INCOME = "renda_per_capita"
URBAN_SHARE = "pct_urbana"
ADULT_SCHOOLING = "anos_estudo_adultos"
SPENDING = "gasto_por_aluno"
CLASS_SIZE = "alunos_por_turma"
FACTORS = (INCOME, URBAN_SHARE, ADULT_SCHOOLING, SPENDING, CLASS_SIZE)


def filter_complete_profiles(
    profiles: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Select the municipality id and `factors`, dropping rows with null or non-finite values."""
    return profiles.select(
        "id_municipio", *(finite(col(name)).alias(name) for name in factors)
    ).dropna()


def join_rates_with_profiles(
    rates: DataFrame,
    profiles: DataFrame,
    factors: Sequence[str] = FACTORS,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Inner join the rates for `year` with the complete municipality profiles."""
    year_rates = rates.filter(col("ano") == year).drop("ano")
    return year_rates.join(filter_complete_profiles(profiles, factors), "id_municipio")


def rank_factors(municipalities: DataFrame) -> DataFrame:
    """Rank factors by absolute coefficient (rate points per standard deviation), with their correlations.

    The result is empty if the fit has no unique solution or the rate has zero variance.
    """
    fit = fit_least_squares(municipalities, FACTORS, "taxa")
    effects = zip(
        FACTORS,
        fit.standard_coefficients.tolist(),
        fit.correlations.tolist(),
        strict=True,
    )
    ranked_effects = sorted(effects, key=lambda effect: (-abs(effect[1]), effect[0]))
    if not (fit.is_unique and fit.outcome_deviation):
        ranked_effects = []
    return create_local_dataframe(
        municipalities.sparkSession,
        [
            (*effect, rank, fit.rows, fit.r_squared)
            for rank, effect in enumerate(ranked_effects, start=1)
        ],
        "fator string, coeficiente double, correlacao double, importancia long, municipios long, r2 double",
    )


def decompose_regional_gaps(municipalities: DataFrame, states: DataFrame) -> DataFrame:
    """Split each region's gap from the national mean into the part its factors explain and a residual."""
    fit = fit_least_squares(municipalities, FACTORS, "taxa")
    gap = avg("taxa") - fit.outcome_mean
    explained = avg(fit.fitted_deviation())
    return (
        with_region(municipalities, states)
        .groupBy("regiao")
        .agg(
            count("*").alias("municipios"),
            avg("taxa").alias("taxa_media"),
            gap.alias("diferenca"),
            explained.alias("explicada"),
            (gap - explained).alias("inexplicada"),
        )
    )


def socioeconomic_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank socioeconomic factors by the strength of their association with the 2024 municipal rate."""
    return rank_factors(_load_rates_with_profiles(spark, data_dir))


def explain_regional_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each region's gap from the national mean socioeconomic factors explain."""
    return decompose_regional_gaps(
        _load_rates_with_profiles(spark, data_dir),
        read_table(spark, data_dir, "estados"),
    )


def _load_rates_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_rates_with_profiles(
        load_rates(spark, data_dir), read_table(spark, data_dir, "municipio_perfil")
    )
