"""Validate trained models against brute-force references, synthetic effects and held-out years."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, rand, when

from cartilha.analytics.rates import load_rates
from cartilha.models import factors, next_year, similarity
from cartilha.operators.neighbours import nearest_neighbours
from cartilha.runtime import create_local_dataframe
from cartilha.sources.tables import read_table
from cartilha.sources.versioned import VersionedTable
from tests.builders import make_rates_df, table
from tests.support import assert_same_rows, collect_rows, run_sql

FACTORS = list(factors.FACTORS)


@pytest.fixture(scope="module")
def profiled(data_dir) -> pd.DataFrame:
    query = "FROM ${municipal_rates} JOIN municipio_perfil USING (id_municipio) WHERE ano = 2024"
    return run_sql(data_dir, query).to_pandas().sort_values("id_municipio")


def standardise(values: pd.DataFrame) -> np.ndarray:
    return ((values - values.mean()) / values.std(ddof=0)).to_numpy()


def pairwise_distances(origins: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(origins[:, None] - points, axis=2)


def brute_force_neighbours(keys, points, k):
    for key, distances in zip(keys, pairwise_distances(points, points), strict=True):
        candidates = sorted(
            pair
            for pair in zip(distances.tolist(), keys, strict=True)
            if pair[1] != key
        )
        yield from (
            (key, rank, neighbour, distance)
            for rank, (distance, neighbour) in enumerate(candidates[:k], start=1)
        )


def test_factors_and_regional_gaps_match_numpy_least_squares(spark, data_dir, profiled):
    complete_pdf = profiled.dropna(subset=FACTORS)
    z_scores = standardise(complete_pdf[FACTORS])
    centred_rates = complete_pdf.taxa - complete_pdf.taxa.mean()
    coefficients = np.linalg.lstsq(z_scores, centred_rates, rcond=None)[0]
    complete_pdf = complete_pdf.assign(
        offset=centred_rates, fitted=z_scores @ coefficients
    )
    ranks = np.argsort(np.argsort(-abs(coefficients))) + 1
    effects = zip(
        FACTORS,
        coefficients,
        complete_pdf[FACTORS].corrwith(complete_pdf.taxa),
        ranks,
        strict=True,
    )
    assert_same_rows(
        collect_rows(factors.socioeconomic_drivers(spark, data_dir)),
        [
            (
                *effect,
                len(complete_pdf),
                complete_pdf.fitted.var() / complete_pdf.taxa.var(),
            )
            for effect in effects
        ],
    )
    assert_same_rows(
        collect_rows(factors.explain_regional_gap(spark, data_dir)),
        [
            (
                region,
                len(region_pdf),
                region_pdf.taxa.mean(),
                region_pdf.offset.mean(),
                region_pdf.fitted.mean(),
                (region_pdf.offset - region_pdf.fitted).mean(),
            )
            for region, region_pdf in complete_pdf.groupby("regiao")
        ],
    )


@pytest.mark.parametrize(
    "flaw",
    [
        {factors.SPENDING: "2 * renda_per_capita + 1"},
        {factors.SPENDING: "0.1D"},
        {"taxa": "57.3D"},
    ],
)
def test_degenerate_regression_returns_no_rows(spark, flaw):
    df = spark.range(50).withColumns(
        {name: rand(seed) for seed, name in enumerate([*FACTORS, "taxa"])}
    )
    assert factors.rank_factors(df).count() == 5
    assert (
        factors.rank_factors(
            df.withColumns(
                {name: expr(expression) for name, expression in flaw.items()}
            )
        ).count()
        == 0
    )


def test_peers_match_brute_force_neighbours(spark, data_dir):
    columns = list(similarity.PEER_FACTORS)
    complete_pdf = (
        run_sql(data_dir, "FROM municipio_perfil").to_pandas().dropna(subset=columns)
    )
    expected = brute_force_neighbours(
        complete_pdf.id_municipio.tolist(), standardise(complete_pdf[columns]), 5
    )
    assert_same_rows(
        collect_rows(similarity.peer_municipalities(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("size", "points_per_box"), [(900, 40), (60, 2), (3, 40), (1, 40)]
)
def test_neighbours_are_exact_across_boxes_with_duplicates_ties_and_outliers(
    spark, monkeypatch, size, points_per_box
):
    monkeypatch.setattr("cartilha.operators.neighbours._LEVELS_PER_PASS", 3)
    rng = np.random.default_rng(size)
    points = rng.normal(size=(size, 3))
    points[::3] = 0.5
    points[1::6] = rng.integers(-2, 3, size=points[1::6].shape)
    points[-1] = 1e6
    points_df = create_local_dataframe(
        spark, enumerate(points.tolist()), "id long, at array<double>"
    )
    neighbours_df = nearest_neighbours(points_df, "id", col("at"), 5, points_per_box)
    assert_same_rows(
        collect_rows(neighbours_df), brute_force_neighbours(range(size), points, 5)
    )


def test_vulnerability_cluster_inertia_is_close_to_converged_k_means(
    spark, data_dir, profiled
):
    columns = ["taxa", *similarity.VULNERABILITY_FACTORS]
    complete_pdf = profiled.dropna(subset=columns)
    points = standardise(complete_pdf[columns])
    clusters_pdf = (
        similarity.cluster_vulnerability(spark, data_dir)
        .orderBy("id_municipio")
        .toPandas()
    )
    assert clusters_pdf.id_municipio.tolist() == complete_pdf.id_municipio.tolist()
    assert clusters_pdf.groupby("grupo").taxa.mean().sort_values().index.tolist() == [
        1,
        2,
        3,
        4,
    ]

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        return pairwise_distances(
            points,
            np.array([points[labels == cluster].mean(axis=0) for cluster in range(4)]),
        )

    actual_labels = clusters_pdf.grupo.to_numpy() - 1
    assert clusters_pdf.distancia.to_numpy() == pytest.approx(
        compute_centroid_distances(actual_labels)[
            np.arange(len(actual_labels)), actual_labels
        ]
    )
    assert (
        compute_centroid_distances(actual_labels).argmin(axis=1) == actual_labels
    ).mean() >= 0.95
    for seed in range(10):
        reference_labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(200):
            reference_labels = compute_centroid_distances(reference_labels).argmin(
                axis=1
            )
        assert (clusters_pdf.distancia**2).sum() <= 1.15 * (
            compute_centroid_distances(reference_labels).min(axis=1) ** 2
        ).sum()


def test_clusters_are_independent_of_row_order(spark, data_dir, tmp_path):
    profiles_df = read_table(spark, data_dir, "municipio_perfil")
    features_df = factors.join_rates_with_profiles(
        load_rates(spark, data_dir), profiles_df, similarity.VULNERABILITY_FACTORS
    )
    runs = [
        dict(
            collect_rows(
                similarity.group_by_vulnerability(
                    df, VersionedTable(spark, str(tmp_path))
                ),
                "id_municipio",
                "grupo",
            )
        )
        for df in (features_df, features_df.repartition(7).sortWithinPartitions("taxa"))
    ]
    assert runs[0] == runs[1]


def test_two_distinct_points_form_two_clusters_with_persisted_centroids(
    spark, tmp_path
):
    columns = {"taxa": when(col("id") < 3, 80.0).otherwise(20.0)}
    columns |= dict.fromkeys(similarity.VULNERABILITY_FACTORS, lit(7.0))
    centroids_table = VersionedTable(spark, str(tmp_path))
    clusters_df = similarity.group_by_vulnerability(
        spark.range(10).withColumns(columns).toDF("id_municipio", *columns),
        centroids_table,
    )
    assert_same_rows(
        set(collect_rows(clusters_df, "grupo", "taxa", "distancia")),
        [(1, 20, 0), (2, 80, 0)],
    )
    assert collect_rows(
        centroids_table.read(), "grupo", "municipios", "taxa", factors.INCOME
    ) == [(1, 7, 20, 7), (2, 3, 80, 7)]


def test_rate_predictions_beat_previous_year_baseline(spark, data_dir):
    predictions_pdf = (
        next_year.predict_next_year_rate(spark, data_dir).toArrow().to_pandas()
    )
    assert len(predictions_pdf) == len(
        run_sql(data_dir, "FROM ${municipal_rates} WHERE ano = 2024")
    )
    assert predictions_pdf.prevista_2025.between(0, 100).all()
    model_rmse, baseline_rmse = (
        ((predictions_pdf[column] - predictions_pdf.taxa_2025) ** 2).mean() ** 0.5
        for column in ("prevista_2025", "taxa_2024")
    )
    assert model_rmse <= 0.95 * baseline_rmse


def test_risk_predictions_meet_auc_threshold_and_beat_baseline_brier_score(
    spark, data_dir
):
    risks_pdf = next_year.classify_at_risk(spark, data_dir).toArrow().to_pandas()
    assert risks_pdf.probabilidade.between(0, 1).all()
    labelled_pdf = risks_pdf.dropna()
    probabilities = labelled_pdf.probabilidade.to_numpy()
    is_critical = labelled_pdf.critico_2025.to_numpy(bool)
    assert (
        np.greater.outer(probabilities[is_critical], probabilities[~is_critical]).mean()
        >= 0.85
    )
    assert ((probabilities - is_critical) ** 2).mean() <= 0.85 * (
        (labelled_pdf.taxa_2024 < 40) != is_critical
    ).mean()


@pytest.mark.parametrize("predict", [next_year.predict_rates, next_year.predict_risks])
def test_predictions_are_independent_of_future_data_and_row_order(
    spark, small_data_dir, tmp_path, predict
):
    rates_df = load_rates(spark, small_data_dir)
    profiles_df = read_table(spark, small_data_dir, "municipio_perfil")
    runs = [
        {
            row[:3]
            for row in collect_rows(
                predict(
                    next_year.build_history_features(df, profiles_df),
                    str(tmp_path / name),
                )
            )
        }
        for name, df in (
            ("all", rates_df),
            ("past", rates_df.where("ano <= 2024").repartition(5)),
        )
    ]
    assert runs[0] == runs[1]


@pytest.mark.parametrize("years", [[2024], [2023, 2024]])
def test_models_handle_minimal_history(spark, tmp_path, years):
    rates_df = make_rates_df(
        spark,
        [
            (municipality_id, year, rate)
            for municipality_id, rate in ((1, 10.0), (2, 90.0))
            for year in years
        ],
    )
    features_df = next_year.build_history_features(
        rates_df, table(spark, "municipio_perfil", [])
    )
    assert_same_rows(
        collect_rows(
            next_year.predict_rates(features_df, str(tmp_path / "rate")), "prevista"
        ),
        [(10,), (90,)],
    )
    risks = dict(
        collect_rows(
            next_year.predict_risks(features_df, str(tmp_path / "risk")),
            "id_municipio",
            "probabilidade",
        )
    )
    assert risks[1] > 0.9 and risks[2] < 0.1


def test_risks_are_near_zero_without_positive_labels(spark, tmp_path):
    rates_df = make_rates_df(
        spark,
        [
            (municipality_id, year, 60.0 + municipality_id + year % 3)
            for municipality_id in range(9)
            for year in (2023, 2024)
        ],
    )
    features_df = next_year.build_history_features(
        rates_df, table(spark, "municipio_perfil", [])
    )
    risks_df = next_year.predict_risks(features_df, str(tmp_path / "risk"))
    assert [0 <= row.probabilidade < 0.01 for row in risks_df.collect()] == [True] * 9
