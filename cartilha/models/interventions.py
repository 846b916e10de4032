"""Estimate the effect of each intervention type on municipal literacy rates, and allocate a budget.

Classes in a trial were randomly assigned, so the difference between treatment and control classes
is a causal effect. Municipalities were not randomly selected, so the mean over a region's trials
would be biased. Each type's effect is therefore regressed on the municipality's covariates and region,
predicted for every municipality, and only then averaged per region, weighted by pupil count.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartilha.analytics.pupils import get_enrolled_pupils
from cartilha.analytics.rates import with_region, get_yearly_rates
from cartilha.functions.numbers import finite, null_if_out_of_range
from cartilha.literacy import RATE_RANGE, REPORT_YEAR
from cartilha.models.factors import (
    ADULT_SCHOOLING,
    CLASS_SIZE,
    INCOME,
    SPENDING,
    URBAN_SHARE,
)
from cartilha.operators.knapsack import choose_options
from cartilha.operators.regression import z_score_columns
from cartilha.operators.skew import find_skewed_keys, join_salted
from cartilha.runtime import materialize, new_scratch_path, create_local_dataframe
from cartilha.sources.tables import read_tables
from cartilha.sources.versioned import VersionedTable

MUNICIPAL, REGIONAL = "municipio", "regiao"

_TABLES = ("intervencoes", "municipio", "municipio_perfil", "aluno", "estados")

# L2 penalty on every coefficient except the intercept, equivalent to this many zero-effect trials.
_RIDGE_PENALTY = 2.0

# One municipality in this many is held out for validation. The stored model is fitted on all of them.
_CV_FOLDS = 5

_MODEL_SCHEMA = (
    "tipo string, regiao string, coefficients array<double>, covariance array<array<double>>, "
    "ensaios long, erro_validacao double, erro_sem_modelo double"
)


def build_municipality_features(
    results: DataFrame, profiles: DataFrame, records: DataFrame, states: DataFrame
) -> DataFrame:
    """Return each municipality's region, pupil count across all years (`pupils`) and `features`.

    The features are an intercept term of 1, then the z-scores of the covariates and the mean rate.
    Missing values are imputed with the mean.
    """
    rates = (
        get_yearly_rates(results).groupBy("id_municipio").agg(avg("taxa").alias("taxa"))
    )
    pupil_counts = (
        get_enrolled_pupils(records, "id_municipio")
        .groupBy("id_municipio")
        .agg(count("*").alias("pupils"))
    )
    covariates = {name: finite(log(name)) for name in (INCOME, SPENDING, "populacao")}
    covariates |= {
        name: finite(col(name))
        for name in (URBAN_SHARE, ADULT_SCHOOLING, CLASS_SIZE, "taxa")
    }
    joined = profiles.join(rates, "id_municipio", "full").join(
        pupil_counts, "id_municipio", "full"
    )
    municipalities = materialize(
        with_region(joined, states).withColumns(covariates).drop("nome")
    )
    z_scores = (
        coalesce(score, lit(0.0))
        for score in z_score_columns(municipalities, list(covariates))
    )
    return municipalities.select(
        "id_municipio", "regiao", "pupils", array(lit(1.0), *z_scores).alias("features")
    )


def fit_effects(trials: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Fit the model on deduplicated trials from all years, with one row per intervention type and region.

    `erro_validacao` is the RMSE on the trials of held-out municipalities, and `erro_sem_modelo` is the
    baseline RMSE of predicting the type's mean effect. Only sums per type and region are collected.
    """
    effect = null_if_out_of_range(
        col("taxa_atendidos"), *RATE_RANGE
    ) - null_if_out_of_range(col("taxa_controle"), *RATE_RANGE)
    join_keys = ["id_municipio"]
    trial_effects = (
        trials.select("id_intervencao", *join_keys, "tipo", effect.alias("effect"))
        .dropna()
        .distinct()
    )
    examples = join_salted(
        trial_effects, municipalities, join_keys, find_skewed_keys(trials, join_keys)
    ).select(
        "tipo",
        "regiao",
        (pmod(xxhash64(*join_keys), lit(_CV_FOLDS)) == 0).alias("held_out"),
        array_append("features", col("effect")).alias("row"),
    )
    outer_product = flatten(
        transform("row", lambda a: transform("row", lambda b: a * b))
    )
    sums = (
        examples.select("*", posexplode(outer_product))
        .groupBy("tipo", "regiao", "held_out", "pos")
        .sum("col")
    )
    regions = sorted(
        row.regiao for row in municipalities.select("regiao").distinct().collect()
    )
    sums_by_type = groupby(sorted(sums.collect()), lambda row: row.tipo)
    model_rows = [
        (type_name, *row)
        for type_name, group in sums_by_type
        for row in _fit_intervention_type(list(group), regions)
    ]
    return create_local_dataframe(
        municipalities.sparkSession, model_rows, _MODEL_SCHEMA
    )


def predict_effects(model: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Predict each type's effect in rate points, with its standard error, per municipality and region.

    `prioridade` ranks the regions within each intervention type, and the types within each municipality.
    """
    # A municipality without tested pupils is still included, with a weight of one pupil.
    weight = coalesce("pupils", lit(1))
    means = municipalities.select("regiao", "pupils", posexplode("features")).groupBy(
        "regiao", "pos"
    )
    means = means.agg((F.sum(col("col") * weight) / F.sum(weight)).alias("mean"))
    regions = means.groupBy("regiao").agg(
        sort_array(collect_list(struct("pos", "mean")))["mean"].alias("features")
    )
    areas = municipalities.drop("pupils").unionByName(regions, allowMissingColumns=True)

    variance = _dot(transform("covariance", lambda row: _dot(row)))
    is_region = col("id_municipio").isNull()
    rank_window = Window.partitionBy("id_municipio", when(is_region, col("tipo")))
    priority = (
        row_number()
        .over(rank_window.orderBy(desc("efeito"), "regiao", "tipo"))
        .cast("long")
    )
    return (
        areas.join(broadcast(model), "regiao")
        .select(
            when(is_region, REGIONAL).otherwise(MUNICIPAL).alias("nivel"),
            "regiao",
            "id_municipio",
            "tipo",
            F.round(_dot(col("coefficients")), 6).alias("efeito"),
            F.round(sqrt(variance), 6).alias("erro_padrao"),
            "ensaios",
            "erro_validacao",
            "erro_sem_modelo",
        )
        .withColumn("prioridade", priority)
    )


def allocate_budget(
    effects: DataFrame,
    trials: DataFrame,
    records: DataFrame,
    budget_per_pupil: float,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Cost each type for each municipality's pupils in `year`, and flag the rows to fund (`escolhida`)."""
    valid_trials = trials.filter(
        (finite(col("custo")) > 0) & (col("alunos") > 0)
    ).distinct()
    unit_costs = valid_trials.groupBy("tipo").agg(
        (F.sum("custo") / F.sum("alunos")).alias("price")
    )
    enrolled = get_enrolled_pupils(records.filter(col("ano") == year), "id_municipio")
    pupil_count = col("matriculados")
    options = materialize(
        effects.join(
            enrolled.groupBy("id_municipio").agg(count("*").alias("matriculados")),
            "id_municipio",
        )
        .join(unit_costs, "tipo")
        .select(
            "id_municipio",
            "tipo",
            pupil_count,
            "efeito",
            (col("price") * pupil_count).alias("custo"),
            (pupil_count * col("efeito") / 100).alias("ganho"),
        )
    )
    (total_pupils,) = (
        options.select("id_municipio", pupil_count)
        .distinct()
        .agg(F.sum(pupil_count))
        .first()
    )
    join_keys = ["id_municipio", "tipo"]
    candidates = options.select(*join_keys, "custo", "ganho").toDF(
        "unit", "option", "cost", "gain"
    )
    selected = (
        choose_options(candidates, budget_per_pupil * (total_pupils or 0))
        .toDF(*join_keys)
        .withColumn("escolhida", lit(True))
    )
    return options.join(selected, join_keys, "left").fillna({"escolhida": False})


def intervention_impact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each intervention type's effect on the literacy rate of each municipality and region."""
    return _predict_from_stored_model(spark, read_tables(spark, data_dir, _TABLES))


def allocate_intervention_budget(
    spark: SparkSession, data_dir: str, budget_per_pupil: float = 100.0
) -> DataFrame:
    """Select which intervention to fund where, maximizing the gain in literate pupils within the budget."""
    tables = read_tables(spark, data_dir, _TABLES)
    effects = _predict_from_stored_model(spark, tables)
    return allocate_budget(
        effects, tables["intervencoes"], tables["aluno"], budget_per_pupil
    )


def _predict_from_stored_model(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    trials, *feature_tables = tables.values()
    municipalities = build_municipality_features(*feature_tables)
    model_table = VersionedTable(spark, new_scratch_path(spark, "impact-model"))
    model_table.replace(fit_effects(trials, municipalities))
    return predict_effects(model_table.read(), municipalities)


def _fit_intervention_type(
    sums: Sequence[Row], regions: Sequence[str]
) -> Iterator[tuple]:
    """Fit one type's model from summed outer products of features and effects, yielding a row per region."""
    num_features = int(np.sqrt(max(row.pos for row in sums) + 1)) - 1
    # For each region, a matrix that inserts one-hot region indicators between the features and the effect.
    expansions = {}
    for region_idx, region in enumerate(regions):
        expansions[region] = np.insert(
            np.eye(num_features + 1), [num_features] * len(regions), 0, axis=0
        )
        expansions[region][num_features + region_idx, 0] = 1

    size = num_features + len(regions) + 1
    train = np.zeros((size, size))
    holdout = np.zeros((size, size))
    trial_counts = dict.fromkeys(regions, 0)
    for (region, is_holdout), group in groupby(
        sums, lambda row: (row.regiao, row.held_out)
    ):
        moments = np.reshape(
            [row[-1] for row in group], (num_features + 1, num_features + 1)
        )
        (holdout if is_holdout else train)[:] += (
            expansions[region] @ moments @ expansions[region].T
        )
        trial_counts[region] += round(moments[0, 0])

    errors = [None, None]
    if train[0, 0] and holdout[0, 0]:
        baseline_weights = np.eye(size - 1)[0] * train[0, -1] / train[0, 0]
        errors = [
            round(
                np.sqrt(_residual_sum_of_squares(holdout, weights) / holdout[0, 0]), 6
            )
            for weights in (_solve_ridge(train)[0], baseline_weights)
        ]

    moments = train + holdout
    coefficients, inverse = _solve_ridge(moments)
    rss = _residual_sum_of_squares(moments, coefficients)
    dof = moments[0, 0] - np.trace(inverse @ moments[:-1, :-1])
    for region, expansion in expansions.items():
        feature_map = expansion[:-1, :-1]
        covariance = (
            (feature_map.T @ inverse @ feature_map * rss / dof).tolist()
            if dof >= 1
            else None
        )
        yield region, (coefficients @ feature_map).tolist(), covariance, trial_counts[
            region
        ], *errors


def _solve_ridge(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.linalg.inv(
        moments[:-1, :-1] + np.diag([0.0] + [_RIDGE_PENALTY] * (len(moments) - 2))
    )
    return inverse @ moments[:-1, -1], inverse


def _residual_sum_of_squares(moments: np.ndarray, coefficients: np.ndarray) -> float:
    """Compute the residual sum of squares from the moment matrix."""
    residual_weights = np.append(-coefficients, 1.0)
    return max(residual_weights @ moments @ residual_weights, 0.0)


def _dot(weights: Column) -> Column:
    return aggregate(
        zip_with("features", weights, lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )
