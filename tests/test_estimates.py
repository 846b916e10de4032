"""Test sketches, samples and iterative fits against exact or brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from cartilha.analytics.pupils import approx_score_quantiles
from cartilha.models import measurement, schools, series
from cartilha.operators import two_way
from cartilha.operators.sampling import stratified_sample
from cartilha.plans.metrics import approx_ingestion_time_percentiles
from cartilha.runtime import create_local_dataframe
from cartilha.sources.tables import read_table
from cartilha.streaming.traffic import approx_distinct_events
from tests.builders import make_rates_df, table
from tests.support import assert_same_rows, assert_same_table, collect_rows, run_sql


@pytest.fixture(scope="module")
def scored(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, "FROM ${scored_pupils}").to_pandas()


def assert_rank_error(estimates_df, groups, percentiles, tolerance):
    """Assert that each percentile estimate has a rank error within `tolerance`.

    `estimates_df` holds the group key, percentile, size and value; `groups` holds each key and all its values.
    """
    values_by_group = {
        tuple(row.values())[:-1]: np.array(row["all"]) for row in groups.to_pylist()
    }
    rows = collect_rows(estimates_df)
    assert sorted(row[:-2] for row in rows) == sorted(
        (*group, p) for group in values_by_group for p in percentiles
    )
    for *group, percentile, size, estimate in rows:
        group_values = values_by_group[tuple(group)]
        assert size == len(group_values) and estimate in group_values
        assert (group_values < estimate).mean() <= percentile / 100 + tolerance
        assert (group_values <= estimate).mean() >= percentile / 100 - tolerance


def test_approx_score_quantiles_are_within_rank_tolerance(spark, data_dir):
    scores_sql = "SELECT ano, unnest([coalesce(cod_uf, '?'), '*']) AS area, proficiencia FROM ${scored_pupils}"
    groups = run_sql(
        data_dir,
        f'SELECT ano, area, list(proficiencia) AS "all" FROM ({scores_sql}) GROUP BY 1, 2',
    )
    assert_rank_error(
        approx_score_quantiles(spark, data_dir), groups, (10, 25, 50, 75, 90), 0.005
    )


def test_approx_ingestion_time_percentiles_are_within_rank_tolerance(spark, data_dir):
    groups = run_sql(
        data_dir,
        """SELECT coalesce(tabela, '*'), dia, list(valor) AS "all"
           FROM ${dated_points} WHERE nome = 'TempoIngestao' GROUP BY 1, 2""",
    )
    assert_rank_error(
        approx_ingestion_time_percentiles(spark, data_dir), groups, (50, 95, 99), 0.002
    )


def test_approx_distinct_event_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT coalesce(uf, '*'), coalesce(day::VARCHAR, '*'), count(*), count(DISTINCT evento_id)
           FROM (SELECT *, make_timestamp(epoch_us(recebido_em))::DATE AS day FROM mensagens)
           JOIN ${parse_events} USING (seq) GROUP BY CUBE (uf, day)""",
    )
    expected_rows = sorted(tuple(row.values()) for row in exact_counts.to_pylist())
    for estimate, expected in zip(
        sorted(collect_rows(approx_distinct_events(spark, data_dir))),
        expected_rows,
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert abs(estimate[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_audit_sample_has_exact_quotas_and_is_unbiased(spark, data_dir, scored):
    strata_cols = ["ano", "cod_uf", "rede"]
    sample = (
        measurement.stratified_audit_sample(spark, data_dir)
        .orderBy("id_aluno")
        .toPandas()
    )
    stratum_sizes = scored.groupby(strata_cols, dropna=False).size()
    sample_by_stratum = sample.groupby(strata_cols, dropna=False)
    assert sample_by_stratum.size().tolist() == np.ceil(stratum_sizes / 100).tolist()
    assert sample_by_stratum.peso.sum().to_numpy() == pytest.approx(
        stratum_sizes.to_numpy()
    )
    assert (
        sample.id_aluno.is_unique
        and (sample_by_stratum.cumcount() + 1 == sample.ordem).all()
    )
    for sort_cols in (["id_aluno"], ["proficiencia", "id_aluno"]):
        sorted_strata = scored.sort_values(sort_cols).groupby(strata_cols, dropna=False)
        relative_rank = (
            sorted_strata.cumcount() + 0.5
        ) / sorted_strata.id_aluno.transform("size")
        assert abs(
            relative_rank[scored.id_aluno.isin(sample.id_aluno)].mean() - 0.5
        ) < 1.5 / math.sqrt(len(sample))


@pytest.mark.parametrize(
    "draw", [measurement.audit_sample, measurement.state_rate_errors]
)
def test_sampling_is_independent_of_row_order(spark, data_dir, draw):
    pupils_df = read_table(spark, data_dir, "aluno")
    shuffled_df = pupils_df.repartition(7).sortWithinPartitions("proficiencia")
    assert set(collect_rows(draw(pupils_df))) == set(collect_rows(draw(shuffled_df)))


def test_stratified_sample_includes_single_row_strata(spark):
    df = spark.range(1101).withColumn("stratum", when(col("id") < 100, col("id")))
    sample_df = stratified_sample(df, ["stratum"], "id", one_in=100, seed=3)
    assert dict(collect_rows(sample_df.groupBy("stratum").count())) == dict.fromkeys(
        range(100), 1
    ) | {None: 11}


def test_bootstrap_errors_match_analytic_clustered_standard_errors(
    spark, data_dir, scored
):
    valid_pupils = scored.dropna(subset=["id_municipio", "id_escola"])
    school_counts = valid_pupils.groupby(["ano", "cod_uf", "id_escola"]).literate.agg(
        ["size", "sum"]
    )
    errors = measurement.bootstrap_rate_errors(spark, data_dir).collect()
    assert len(errors) == valid_pupils.groupby(["ano", "cod_uf"]).ngroups and any(
        row.erro_padrao for row in errors
    )
    for row in errors:
        sizes, literate_counts = school_counts.loc[row.ano, row.cod_uf].to_numpy().T
        rate = literate_counts.sum() / sizes.sum()
        expected_error = (
            100 * np.linalg.norm(literate_counts - rate * sizes) / sizes.sum()
        )
        assert (row.escolas, row.avaliados, row.taxa) == (
            len(sizes),
            sizes.sum(),
            pytest.approx(100 * rate),
        )
        assert row.erro_padrao == (
            pytest.approx(expected_error, rel=0.25) if len(sizes) >= 30 else None
        )


def assert_raked(cells: pd.DataFrame):
    """Assert that the weights match naive iterative proportional fitting run to convergence."""
    weighted_counts = cells.avaliados.to_numpy(float)
    margins = [
        cells.groupby(["ano", margin_col]).ngroup().to_numpy()
        for margin_col in ("id_municipio", "rede")
    ]
    for groups in margins * 20_000:
        weighted_counts = (
            weighted_counts
            * (
                np.bincount(groups, cells.alunos) / np.bincount(groups, weighted_counts)
            )[groups]
        )
    assert cells.peso.to_numpy() == pytest.approx(
        weighted_counts / cells.avaliados.to_numpy(), rel=1e-7
    )


def test_nonresponse_weights(spark, data_dir, scored):
    weights = (
        measurement.rake_nonresponse_weights(spark, data_dir).toArrow().to_pandas()
    )
    key_cols = ["ano", "id_municipio", "rede"]
    assert (
        weights.sort_values(key_cols).avaliados.tolist()
        == scored.groupby(key_cols).size().tolist()
    )
    assert_raked(weights)


def test_raking_handles_extreme_nonresponse_and_disconnected_networks(spark):
    cells = [
        (1, 1, 2, 1, 1000),
        (1, 1, 3, 500, 500),
        (1, 2, 2, 2, 900),
        (1, 2, 3, 10, 11),
        (1, 3, 9, 1, 4),
    ]
    cells += [(2, 1, 2, 5, 5), (2, 1, 3, 7, 7)]
    df = create_local_dataframe(
        spark,
        cells,
        "ano long, id_municipio long, rede long, avaliados long, alunos long",
    )
    raked_df = two_way.rake(df, *df.columns).withColumnRenamed("weight", "peso")
    assert_raked(raked_df.toArrow().to_pandas())
    assert collect_rows(raked_df.where("ano = 2"), "peso") == [(1,), (1,)]


def test_imputed_years_match_dense_least_squares_fit(spark, small_data_dir):
    imputed_df = series.fill_missing_years(spark, small_data_dir)
    observed_rates = run_sql(
        small_data_dir, "SELECT id_municipio, ano, taxa FROM ${municipal_rates}"
    )
    assert_same_table(imputed_df.drop("estimada").dropna().toArrow(), observed_rates)

    panel = imputed_df.toArrow().to_pandas()
    assert (
        len(panel)
        == panel.id_municipio.nunique() * panel.ano.nunique()
        > len(observed_rates)
    )
    design_matrix = pd.get_dummies(panel[["id_municipio", "ano"]].astype(str)).to_numpy(
        float
    )
    effects = np.linalg.lstsq(
        design_matrix[panel.taxa.notna()], panel.taxa.dropna(), rcond=None
    )[0]
    assert panel.estimada.to_numpy() == pytest.approx(
        (design_matrix @ effects).clip(0, 100), abs=1e-8
    )


def test_estimates_are_clipped_and_handle_disconnected_years(spark):
    imputed_df = series.estimate_all_years(
        make_rates_df(
            spark, [(1, 2020, 10.0), (1, 2021, 60.0), (2, 2020, 90.0), (3, 2030, 5.0)]
        )
    )
    estimates = {
        (municipality, year): estimate
        for municipality, year, _, estimate in collect_rows(imputed_df)
    }
    assert len(estimates) == 9 and all(
        0 <= estimate <= 100 for estimate in estimates.values()
    )
    assert (estimates[2, 2021], estimates[3, 2030]) == (100, 5)


def test_two_way_fits_handle_high_cardinality_factors(spark):
    cells = [
        (1, unit, level, 1, (1 + unit % 3) * (1 + level % 2))
        for unit in range(150)
        for level in (unit, unit + 1, 200)
    ]
    df = create_local_dataframe(
        spark, cells, "problem long, unit long, level long, observed long, wanted long"
    )
    assert all(
        weight == pytest.approx(target)
        for target, weight in collect_rows(
            two_way.rake(df, *df.columns), "wanted", "weight"
        )
    )
    fitted_rows = collect_rows(
        two_way.fit_additive_effects(
            df.selectExpr("*", "2 * unit - level AS value"), "unit", "level", "value"
        )
    )
    assert len(fitted_rows) == 150 * 152 and all(
        abs(estimate - (2 * unit - level)) < 1e-6
        for unit, level, _, estimate in fitted_rows
    )


def test_shrunken_means_match_expectation_maximisation(spark, data_dir, scored):
    fitted = (
        schools.shrunken_school_means(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("id_escola")
    )
    for year, pupils in scored.groupby("ano"):
        scores = pupils.groupby("id_escola").proficiencia
        size, mean, variance = (
            stat.to_numpy()
            for stat in (scores.size(), scores.mean(), scores.var(ddof=0))
        )
        grand_mean = 750
        between_var = 100
        within_var = 100
        for _ in range(2000):
            reliability = between_var / (between_var + within_var / size)
            posterior_mean = grand_mean + reliability * (mean - grand_mean)
            posterior_var = between_var * (1 - reliability)
            grand_mean = posterior_mean.mean()
            between_var = posterior_mean.var() + posterior_var.mean()
            within_var = np.average(
                variance + (mean - posterior_mean) ** 2 + posterior_var, weights=size
            )
        year_estimates = fitted[fitted.ano == year]
        assert year_estimates.confiabilidade.to_numpy() == pytest.approx(
            reliability, rel=1e-7
        )
        assert year_estimates.media_ajustada.to_numpy() == pytest.approx(
            posterior_mean, rel=1e-7
        )


def test_shrinkage_handles_zero_variance_components(spark):
    scores_by_year = {
        1: [(1, 700), (1, 800), (2, 700), (2, 800)],
        2: [(1, 700), (1, 700), (2, 800), (2, 800)],
        3: [(1, 750), (1, 750), (2, 750)],
        4: [(1, 700), (2, 800)],
    }
    records = [
        (year, 11, school, 2, True, score)
        for year, scores in scores_by_year.items()
        for school, score in scores
    ]
    shrunken_df = schools.shrink_school_means(
        table(spark, "aluno", [(n, *row) for n, row in enumerate(records)])
    )
    assert_same_rows(
        collect_rows(
            shrunken_df.where("id_escola = 1"),
            "ano",
            "confiabilidade",
            "media_ajustada",
        ),
        [(1, 0, 750), (2, 1, 700), (3, 0, 750), (4, 0, 750)],
    )


def test_drops_are_not_flagged_when_median_absolute_deviation_is_zero(spark):
    changes = [("uf", str(n), 2023, change) for n, change in enumerate([1, 1, 1, -50])]
    changes += [
        ("uf", str(n), 2024, change) for n, change in enumerate([20, 21, 22, 23, 1, -1])
    ]
    df = create_local_dataframe(
        spark, changes, "nivel string, entidade string, ano long, variacao double"
    )
    assert collect_rows(
        series.detect_anomalous_drops(df), "ano", "variacao", "mediana", "desvio"
    ) == [(2024, -1, 20.5, 2)]
