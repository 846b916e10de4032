"""Forecast each municipality's rate for the next year, and the probability that it is critical.

Rates rise and fall together from year to year, so the models learn a municipality's change relative
to the national mean. The baseline is the `carried` rate, which a municipality would have if it tracked
the national change exactly. For the forecast year, the national mean is extrapolated from its past trend.
"""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    regr_slope,
    sqrt,
    when,
)

from cartilha.analytics.rates import load_rates, previous_year_value, get_yearly_rates
from cartilha.functions.numbers import clamp, finite
from cartilha.functions.text import state_code
from cartilha.literacy import CRITICAL_RATE, RATE_RANGE, REPORT_YEAR
from cartilha.models.factors import FACTORS
from cartilha.operators.regression import z_score_columns
from cartilha.runtime import cached, materialize, new_scratch_path
from cartilha.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

_RECENT_YEARS = 3

# Clip factors at this many standard deviations so that outliers do not dominate the fit.
_FACTOR_LIMIT = 4.0

# Enough regularization to keep the fit unique with a constant feature or perfect separation.
_RIDGE_PENALTY = 1e-4

# Round for reproducibility: further digits depend on the order in which training rows are summed.
_DECIMALS = 6


def build_history_features(
    rates: DataFrame,
    profiles: DataFrame,
    state_rates: DataFrame | None = None,
    base_year: int = REPORT_YEAR,
) -> DataFrame:
    """Build one row per municipality and year up to `base_year`: `taxa`, `carried`, `features`, `next`.

    `state_rates` has `cod_uf`, `ano` and `taxa`; if omitted, a state's rate is the mean of its
    municipalities. Features use no data after `base_year`, whose `next` rate is included only to
    evaluate the predictions.
    """
    rates = materialize(rates)
    if state_rates is None:
        state_rates = rates.groupBy(state_code(), "ano").agg(avg("taxa").alias("taxa"))
    year_window = Window.partitionBy("id_municipio").orderBy("ano")
    recent_window = year_window.rangeBetween(1 - _RECENT_YEARS, 0)
    next_rate = when(
        lead("ano").over(year_window) == col("ano") + 1, lead("taxa").over(year_window)
    )
    national_gap = col("lead")
    trend_features = {
        "from_last_year": coalesce(
            previous_year_value("lead") - national_gap, lit(0.0)
        ),
        "from_usual": avg("lead").over(year_window) - national_gap,
        "from_recent": avg("lead").over(recent_window) - national_gap,
        "from_recent_best": F.max("lead").over(recent_window) - national_gap,
    }
    factors = profiles.select(
        "id_municipio", *(finite(col(name)).alias(name) for name in FACTORS)
    )
    z_scores = [
        clamp(score, -_FACTOR_LIMIT, _FACTOR_LIMIT)
        for score in z_score_columns(factors, FACTORS)
    ]
    covariates = [
        coalesce(value, lit(0.0)) for value in (col("state") - col("taxa"), *z_scores)
    ]
    features = array(col("carried") - CRITICAL_RATE, *trend_features, *covariates)
    # Both tables are small enough to broadcast: one row per year, or per year and two-character state code.
    national_trend = broadcast(
        _compute_national_trend(rates.filter(col("ano") <= base_year))
    )
    state_lookup = broadcast(
        state_rates.select("cod_uf", "ano", col("taxa").alias("state"))
    )
    return materialize(
        rates.withColumn("next", next_rate)
        .join(national_trend, "ano")
        .withColumns({"lead": col("taxa") - col("national"), "cod_uf": state_code()})
        .withColumns({"carried": national_gap + col("national_next"), **trend_features})
        .join(state_lookup, ["cod_uf", "ano"], "left")
        .join(factors, "id_municipio", "left")
        .select(
            "id_municipio",
            "ano",
            "taxa",
            "carried",
            "next",
            array_to_vector(features).alias("features"),
        )
    )


def predict_rates(
    history: DataFrame, model_path: str, base_year: int = REPORT_YEAR
) -> DataFrame:
    """Train on the years up to `base_year`, save the model, and predict the next year's rates."""
    residual = col("next") - col("carried")
    scored = _train_and_score(
        history, residual, "gaussian", lit(0.0), model_path, base_year
    )
    predicted = clamp(
        F.round(col("carried") + col("prediction"), _DECIMALS), *RATE_RANGE
    )
    return scored.select(
        "id_municipio", "taxa", predicted.alias("prevista"), col("next").alias("real")
    )


def predict_risks(
    history: DataFrame, model_path: str, base_year: int = REPORT_YEAR
) -> DataFrame:
    """Train on the years up to `base_year`, save the model, and score the next year's risk."""
    is_critical = col("next") < CRITICAL_RATE
    scored = _train_and_score(
        history,
        is_critical,
        "binomial",
        _critical_rate_indicator(),
        model_path,
        base_year,
    )
    probability = F.round("prediction", _DECIMALS).alias("probabilidade")
    return scored.select(
        "id_municipio", "taxa", probability, is_critical.alias("critico")
    )


def evaluate_rate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the RMSE of `predict_rates` and of a naive baseline that repeats the base year's rate."""
    metric_cols = {"rmse": "prevista", "rmse_of_repeating": "taxa"}
    return (
        predictions.agg(
            count("real").alias("municipalities"),
            *(
                sqrt(avg((col(column) - col("real")) ** 2)).alias(name)
                for name, column in metric_cols.items()
            ),
        )
        .first()
        .asDict()
    )


def evaluate_risk_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the ROC AUC and Brier score of `predict_risks`, and the Brier score of a no-change baseline."""
    labelled = predictions.dropna(subset="critico").withColumn(
        "label", col("critico").cast("double")
    )
    metrics = (
        labelled.agg(
            count("*").alias("municipalities"),
            avg((col("probabilidade") - col("label")) ** 2).alias("brier"),
            avg((_critical_rate_indicator() - col("label")) ** 2).alias(
                "brier_of_repeating"
            ),
        )
        .first()
        .asDict()
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probabilidade")
    return metrics | {
        "auc": evaluator.evaluate(labelled) if metrics["municipalities"] else None
    }


def predict_next_year_rate(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each municipality's rate in `year` (default 2024) with next year's predicted and actual rates."""
    tables = read_tables(
        spark, data_dir, ("municipio", "uf", "municipio_perfil", "estados")
    )
    state_rates = get_yearly_rates(tables["uf"], "sigla_uf").join(
        tables["estados"], "sigla_uf"
    )
    history = build_history_features(
        get_yearly_rates(tables["municipio"]),
        tables["municipio_perfil"],
        state_rates,
        year,
    )
    predictions = predict_rates(history, new_scratch_path(spark, "rate-model"), year)
    log.info(
        "Predicted rates for %d: %s", year + 1, evaluate_rate_predictions(predictions)
    )
    return predictions.toDF(
        "id_municipio", f"taxa_{year}", f"prevista_{year + 1}", f"taxa_{year + 1}"
    )


def classify_at_risk(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each municipality's probability of a rate below 40 in `year` + 1, with the actual outcome."""
    profiles = read_table(spark, data_dir, "municipio_perfil")
    history = build_history_features(
        load_rates(spark, data_dir), profiles, base_year=year
    )
    predictions = predict_risks(history, new_scratch_path(spark, "risk-model"), year)
    log.info(
        "Predicted risks for %d: %s", year + 1, evaluate_risk_predictions(predictions)
    )
    return predictions.toDF(
        "id_municipio", f"taxa_{year}", "probabilidade", f"critico_{year + 1}"
    )


def _compute_national_trend(rates: DataFrame) -> DataFrame:
    """Return each year's `national` mean rate and the next year's mean, observed or extrapolated."""
    slope = rates.agg(coalesce(regr_slope("taxa", "ano"), lit(0.0))).scalar()
    next_mean = lead("national").over(Window.orderBy("ano"))
    means = rates.groupBy("ano").agg(avg("taxa").alias("national"))
    return means.withColumn(
        "national_next", coalesce(next_mean, col("national") + slope)
    )


def _train_and_score(
    history: DataFrame,
    label: Column,
    family: str,
    fallback: Column,
    model_path: str,
    base_year: int,
) -> DataFrame:
    """Train and save a model, then return the base year's rows with a `prediction` column.

    The prediction is `fallback` if there are no two consecutive years to train on.
    """
    examples = history.filter((col("ano") < base_year) & col("next").isNotNull())
    base_year_rows = history.filter(col("ano") == base_year)
    if examples.isEmpty():
        log.warning("There is no history before %d to learn from", base_year)
        return base_year_rows.withColumn("prediction", fallback)
    estimator = GeneralizedLinearRegression(family=family, regParam=_RIDGE_PENALTY)
    with cached(
        examples.select("features", label.cast("double").alias("label"))
    ) as training_data:
        estimator.fit(training_data).save(model_path)
    return GeneralizedLinearRegressionModel.load(model_path).transform(base_year_rows)


def _critical_rate_indicator() -> Column:
    return (col("taxa") < CRITICAL_RATE).cast("double")
