from cartilha.analytics import municipalities, pupils, regions
from cartilha.analytics.rates import get_yearly_rates
from cartilha.analytics.targets import project_to_final_year, compute_target_attainment
from tests.builders import make_rates_df, results, table, targets
from tests.support import assert_same_rows, collect_rows


def test_yearly_rate_is_max_valid_overall_rate(spark):
    raw_rows = [(2024, 1, 5, rate) for rate in ("40", " 1e2", "100.1", "99,9", None)]
    raw_rows += [
        (2024, 2, 5, "-1"),
        (2024, 2, 2, "50"),
        (2024, None, 5, "50"),
        (2024, 3, 5, "0"),
    ]
    assert_same_rows(
        collect_rows(get_yearly_rates(results(spark, raw_rows))),
        [(1, 2024, 100.0), (3, 2024, 0.0)],
    )


def test_yearly_changes_require_consecutive_years(spark):
    changes_df = municipalities.compute_yearly_changes(
        make_rates_df(spark, [(1, 2020, 0.0), (1, 2021, 50.0), (1, 2023, 60.0)])
    )
    assert collect_rows(changes_df) == [(1, 2021, 0, 50, 50, None, "Avançou")]


def test_decline_streak_ends_on_equal_rate_or_missing_year(spark):
    rates_by_year = {
        2010: 90,
        2011: 80,
        2012: 70,
        2013: 70,
        2014: 60,
        2016: 50,
        2017: 40,
        2018: 30,
        2019: 20,
    }
    streaks_df = municipalities.find_decline_streaks(
        make_rates_df(spark, [(1, *entry) for entry in rates_by_year.items()])
    )
    assert_same_rows(
        collect_rows(streaks_df),
        [(1, 2010, 2012, 2, 90, 70, False), (1, 2016, 2019, 3, 50, 20, True)],
    )


def test_priority_is_ordered_by_rate_then_population_with_nulls_last(spark):
    raw_rows = [
        (2024, municipality_id, 5, "30") for municipality_id in (1, 2, 3, 6)
    ] + [
        (2023, 4, 5, "10"),
        (2024, 4, 5, "-"),
        (2024, 5, 2, "1"),
    ]
    profiles_df = table(
        spark,
        "municipio_perfil",
        [
            (municipality_id, "x", population, *[None] * 5)
            for municipality_id, population in ((2, 10), (3, 20))
        ],
    )
    targets_df = targets(spark, [(2020, 6, "2", None), (2020, None, "5", "80")])
    prioritised_df = municipalities.prioritise_municipalities_without_targets(
        results(spark, raw_rows), targets_df, profiles_df
    ).orderBy("prioridade")
    assert collect_rows(prioritised_df, "id_municipio", "ano") == [
        (4, 2023),
        (3, 2024),
        (2, 2024),
        (1, 2024),
        (5, None),
    ]


def test_attainment_uses_latest_target_edition_as_of_each_year(spark):
    targets_df = targets(
        spark, [(2025, 1, "5", "80"), (2027, 1, "Total", "> 80"), (2029, 1, "5", "40")]
    )
    attainment_df = compute_target_attainment(
        make_rates_df(
            spark, [(1, year, 60.0) for year in (2023, 2024, 2026, 2027, 2029, 2030)]
        ),
        targets_df,
    )
    assert collect_rows(
        attainment_df.orderBy("ano"),
        "ano",
        "ano_edicao",
        "meta_2030",
        "atingiu",
        "ritmo_necessario",
    ) == [
        (2024, None, None, None, None),
        (2026, 2025, 80, None, 5),
        (2027, 2027, None, None, None),
        (2029, 2029, 40, None, 0),
        (2030, 2029, 40, True, None),
    ]


def test_projections_are_clamped_and_tolerate_rounding_error(spark):
    trends = {1: (50.1, 0.1), 2: (90, 5), 3: (50, -1)}
    rate_rows = [
        (municipality_id, 2020 + n, start + n * slope)
        for municipality_id, (start, slope) in trends.items()
        for n in range(3)
    ]
    targets_df = targets(
        spark, [(2024, 1, "5", "51.1"), (2023, 3, "5", "80"), (2024, 3, "5", "s/d")]
    )
    projected_df = project_to_final_year(
        make_rates_df(spark, [*rate_rows, (4, 2020, 1.0), (4, 2021, 1.0)]), targets_df
    )
    assert_same_rows(
        collect_rows(projected_df),
        [(1, 3, 51.1, 51.1, False), (2, 3, 100, None, None), (3, 3, 40, 80, True)],
    )


def test_unknown_state_gets_placeholder_region_and_zero_rates_have_null_gini(spark):
    states_df = table(spark, "estados", [("11", "AA", "A", "Norte")])
    rates_df = make_rates_df(
        spark, [(1101, 2024, 0.0), (1102, 2024, 0.0), (9901, 2024, 30.0)]
    )
    assert_same_rows(
        collect_rows(
            regions.compute_inequality_metrics(rates_df, states_df),
            "regiao",
            "gini",
            "p90",
            "amplitude_estadual",
        ),
        [("Norte", None, 0, 0), ("?", 0, 30, 0), ("*", 2 / 3, 24, 30)],
    )


def test_literacy_indicator_scores_only_present_pupils_with_in_range_scores(spark):
    records = [
        (1, 2, True, 743.0),
        (1, 2, True, 743.0),
        (2, 2, True, 500.0),
        (3, 2, False, 900.0),
    ]
    records += [
        (4, None, True, float("nan")),
        (5, None, None, 800.0),
        (6, None, True, 9999.0),
    ]
    pupils_df = table(
        spark, "aluno", [(pupil_id, 2024, 11, 1, *rest) for pupil_id, *rest in records]
    )
    assert_same_rows(
        collect_rows(
            pupils.compute_literacy_indicator(pupils_df).drop("ano", "id_municipio")
        ),
        [
            ("2", 3, 2, 1, 50, 621.5, 200 / 3),
            ("?", 3, 0, 0, None, None, 0),
            ("Total", 6, 2, 1, 50, 621.5, 100 / 3),
        ],
    )


def test_identical_scores_have_exactly_zero_variance(spark):
    pupils_df = table(
        spark,
        "aluno",
        [(n, 2024, 1100 + 50 * (n % 5), n % 7, 2, True, 743.1) for n in range(100)],
    )
    assert (
        collect_rows(pupils.decompose_variance(pupils_df), "variancia", "percentual")
        == [(0, None)] * 4
    )
