"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import timedelta

import pytest

from cartilha.analytics import municipalities, pupils, regions
from cartilha.analytics.targets import (
    count_band_transitions,
    find_target_revisions,
    compute_pupil_shortfall,
)
from cartilha.literacy import LEVEL_SHARES, MUNICIPALITIES
from cartilha.operators.checks import run_checks
from cartilha.plans import metrics
from cartilha.plans.audits import reconcile_row_counts
from cartilha.plans.history import quality_by_delivery
from cartilha.plans.quality import EXTENDED_CHECKS
from cartilha.runtime import create_local_dataframe
from cartilha.streaming import traffic
from cartilha.streaming.events import parse_valid_events
from tests.builders import (
    DAY,
    NOON,
    make_event_body,
    make_messages_df,
    make_rates_df,
    results,
    table,
    targets,
)
from tests.support import assert_same_rows, collect_rows

STATE_SCHEMA = "sigla_uf string"


@pytest.fixture(scope="module")
def states(spark):
    return table(
        spark, "estados", [("11", "AA", "A", "Norte"), ("12", "BB", "B", "Norte")]
    )


def make_pupils_df(spark, scores):
    """Build a DataFrame of pupils present in 2024 from (municipality, school, score) tuples."""
    return table(
        spark,
        "aluno",
        [
            (pupil_id, 2024, *row[:2], 2, True, row[2])
            for pupil_id, row in enumerate(scores)
        ],
    )


def make_profiles_df(spark, rows):
    """Build a profiles DataFrame from (municipality, name, population) tuples."""
    return table(spark, "municipio_perfil", [(*row, *[None] * 5) for row in rows])


def points(spark, rows):
    """Build a metrics DataFrame from (metric, value, hours after noon, table) tuples."""
    metric_rows = [
        (
            "n",
            metric,
            value,
            "Count",
            NOON + timedelta(hours=offset_hours),
            table_name and [{"nome": "Tabela", "valor": table_name}],
        )
        for metric, value, offset_hours, table_name in rows
    ]
    return table(spark, "metricas", metric_rows)


def check(result_df, *expected):
    assert_same_rows(collect_rows(result_df), expected)


def test_row_count_reconciliation(spark):
    results_df = results(
        spark,
        [
            (2024, 1, 5, "50"),
            (2024, 1, 5, "5e1"),
            (2024, 2, 5, "1"),
            (2024, None, 5, "2"),
        ],
    )
    target_rows = [
        (2024, 1, "5", "80"),
        (2024, 1, "Total", "80"),
        (2024, 1, "5", "90"),
        (2024, 3, "5", "80"),
    ]
    counts_df = reconcile_row_counts(
        results_df,
        targets(spark, [*target_rows, (2024, None, "5", "1")]),
        MUNICIPALITIES,
    )
    check(counts_df, ("municipio", 4, 1, 3, 2, 4), ("meta_municipio", 5, 1, 4, 3, None))


def test_extended_checks(spark):
    pupils_df = make_pupils_df(spark, [(1, None, 9999), (7, 1, 700)])
    tables = {
        "municipio": results(
            spark, [(2024, 1, 5, "1"), (2024, 2, 5, "1"), (2024, 3, 5, "1")]
        ),
        "meta_municipio": targets(spark, [(2024, 1, "5", None), (2024, 1, "5", "80")]),
        "meta_uf": targets(spark, [(2024, "AA", "5", "80")], STATE_SCHEMA),
        "aluno": pupils_df.union(pupils_df.filter("id_aluno = 1")),
        "municipio_perfil": make_profiles_df(spark, [(1, "Um", 10)]),
    }
    check(
        run_checks(tables, EXTENDED_CHECKS)
        .filter("NOT passou")
        .select("verificacao", "violacoes"),
        ("meta_municipio_completude", 1),
        ("meta_municipio_duplicidade", 1),
        ("aluno_completude", 1),
        ("aluno_duplicidade", 1),
        ("aluno_consistencia", 1),
        ("integridade_aluno_municipio", 1),
        ("integridade_perfil", 2),
    )


def test_counts_quality_violations_per_delivery(spark):
    rows = [
        (DAY, 2024, municipality_id, 5, rate)
        for municipality_id, rate in [(1, 100.0), (1, 100.5), (1, None), (None, 0.0)]
    ]
    schema = "data_entrega date, ano long, id_municipio long, rede long, taxa_alfabetizacao double"
    check(
        quality_by_delivery(create_local_dataframe(spark, rows, schema)),
        (DAY, 4, 1, 2, 1, 1),
    )


def test_daily_statistics_split_at_midnight_and_break_ties_by_highest_value(spark):
    daily_stats_df = metrics.compute_daily_statistics(
        points(
            spark,
            [
                ("m", 9, 0, "uf"),
                ("m", 1, 11, "uf"),
                ("m", 2, 11, "uf"),
                ("m", 5, 12, None),
            ],
        )
    )
    check(
        daily_stats_df.drop("ambiente", "nome", "unidade"),
        ("uf", DAY, 3, 12, 4, 1, 9, 2),
        ("*", DAY + timedelta(1), 1, 5, 5, 5, 5, 5),
    )


def test_table_is_stale_without_successful_ingestion_in_last_24_hours(spark):
    ingestions = [
        (1, 0, "old"),
        (0, 20, "old"),
        (1, 1, "fresh"),
        (0, 25, "never"),
        (0, 2, None),
    ]
    freshness_df = metrics.check_freshness(
        points(spark, [(metrics.INGESTION_SUCCEEDED, *row) for row in ingestions])
    )
    check(
        freshness_df.select("tabela", "horas_sem_sucesso", "atrasada"),
        ("old", 25, True),
        ("fresh", 24, False),
        ("never", None, True),
    )


def test_distinguishes_redeliveries_from_corrections(spark):
    bodies = [
        make_event_body("a"),
        make_event_body("b"),
        make_event_body("a"),
        make_event_body("b", taxa_alfabetizacao=70),
        make_event_body("c"),
        make_event_body("a"),
    ]
    redelivered_df = traffic.find_redelivered_events(
        parse_valid_events(make_messages_df(spark, dict(enumerate(bodies))))
    )
    check(
        redelivered_df.drop("ano", "uf", "data"),
        ("a", 3, 1, 0, 5, 50, 50),
        ("b", 2, 2, 1, 3, 50, 70),
    )


def test_detects_each_routing_error_type(spark, states):
    messages_df = make_messages_df(
        spark,
        {
            1: make_event_body(),
            2: make_event_body(sigla_uf="BB"),
            3: make_event_body(sigla_uf="BB"),
            4: make_event_body(sigla_uf="XX"),
        },
    )
    check(
        traffic.find_routing_errors(
            parse_valid_events(
                messages_df.union(make_messages_df(spark, {5: make_event_body()}, None))
            ),
            states,
        ),
        ("BB", "AA", "divergente", 2, 2),
        ("XX", "AA", "uf_desconhecida", 1, 4),
        ("AA", None, "sem_atributo", 1, 5),
    )


def test_streamed_rates_are_weighted_by_pupils_after_corrections(spark):
    bodies = [
        make_event_body("a"),
        make_event_body("a", taxa_alfabetizacao=20),
        make_event_body("b", taxa_alfabetizacao=60, total_alunos_avaliados=300),
    ]
    events_df = parse_valid_events(
        make_messages_df(
            spark, dict(enumerate([*bodies, make_event_body("c", rede="Estadual")]))
        )
    )
    comparison_df = traffic.compare_with_batch(
        events_df, results(spark, [(2024, "AA", 2, "45")], STATE_SCHEMA)
    )
    check(
        comparison_df.drop("ano", "sigla_uf"),
        ("Municipal", 2, 50, 45, 5),
        ("Estadual", 1, 50, None, None),
    )


def test_ties_share_ranks_but_not_positions(spark):
    rates_df = make_rates_df(
        spark,
        [
            (111, 2024, 70),
            (121, 2024, 70),
            (112, 2024, 70),
            (113, 2024, 10),
            (122, 2024, 90),
            (111, 2023, 1),
        ],
    )
    check(
        municipalities.rank_municipalities(rates_df).drop("cod_uf", "taxa"),
        (2024, 122, 1, 1, 1),
        (2024, 111, 2, 1, 2),
        (2024, 112, 2, 1, 3),
        (2024, 121, 2, 2, 4),
        (2024, 113, 5, 3, 5),
        (2023, 111, 1, 1, 1),
    )


def test_returns_lowest_rates_per_state(spark):
    rates_df = make_rates_df(
        spark, [(113, 2024, 40), (112, 2024, 40), (111, 2024, 39), (121, 2024, 90)]
    )
    lowest_rates_df = municipalities.get_lowest_rates_per_state(
        rates_df, make_profiles_df(spark, [(112, "Dois", 1)]), count=2
    )
    check(
        lowest_rates_df.drop("ano", "taxa"),
        ("11", 1, 111, None, True),
        ("11", 2, 112, "Dois", False),
        ("12", 1, 121, None, False),
    )


def test_counts_band_transitions(spark):
    rates_df = make_rates_df(
        spark,
        [
            (111, 2023, 30),
            (111, 2024, 80),
            (112, 2023, 35),
            (112, 2024, 50),
            (113, 2024, 5),
        ],
    )
    targets_df = targets(
        spark,
        [
            (year, municipality_id, "5", "80")
            for year in (2023, 2024)
            for municipality_id in (111, 112, 113)
        ],
    )
    transitions_df = count_band_transitions(rates_df, targets_df).drop("ano", "cod_uf")
    check(
        transitions_df,
        ("Crítico", "Meta atingida", 1, 50),
        ("Crítico", "Em risco", 1, 50),
    )


def test_target_revisions_skip_unparseable_values(spark):
    target_rows = [
        (2022, 1, "5", "80"),
        (2023, 1, "5", "s/d"),
        (2024, 1, "Total", "75"),
        (2025, 1, "5", "75.0"),
    ]
    check(
        find_target_revisions(targets(spark, [*target_rows, (2026, 1, "2", "1")])),
        (1, 2024, 75, 2022, 80, -5),
    )


def test_surplus_does_not_offset_shortfall_in_another_municipality(spark):
    pupils_df = make_pupils_df(
        spark,
        [
            (111, 1, 743),
            (111, 1, 742),
            (111, 1, 600),
            (112, 2, 800),
            (112, 2, 800),
            (113, 3, 600),
        ],
    )
    targets_df = targets(spark, [(2024, 111, "5", "70"), (2024, 112, "5", "50")])
    check(compute_pupil_shortfall(pupils_df, targets_df), (2024, "11", 2, 1, 5, 3, 2))


def test_rollup_computes_medians_over_municipalities(spark, states):
    rates_df = make_rates_df(
        spark, [(111, 2024, 10), (112, 2024, 40), (121, 2024, 100), (991, 2024, 50)]
    )
    check(
        regions.roll_up_rates(rates_df, states).drop("ano").filter("regiao != '?'"),
        ("Norte", "11", 2, 1, 25, 25, 10, 40),
        ("Norte", "12", 1, 0, 100, 100, 100, 100),
        ("Norte", "*", 3, 1, 50, 40, 10, 100),
        ("*", "*", 4, 1, 50, 45, 10, 100),
    )


def test_networks_are_compared_only_where_both_have_valid_rates(spark):
    network_rates = [
        (111, 2, "60"),
        (111, 3, "50"),
        (112, 2, "20"),
        (112, 3, "50"),
        (113, 2, "99"),
        (113, 3, "101"),
    ]
    check(
        regions.compare_networks(
            results(spark, [(2024, *row) for row in network_rates])
        ),
        (2024, "11", 2, 40, 50, 1, 1, 30),
    )


def test_proficiency_levels_exclude_duplicate_and_incomplete_distributions(spark):
    shares = [
        (111, 20.0, 80.0),
        (111, 20.0, 80.0),
        (112, None, 100.0),
        (113, 10.0, 10.0),
    ]
    schema = f"ano long, rede long, id_municipio long, {LEVEL_SHARES}_0 double, {LEVEL_SHARES}_1 double"
    levels_df = regions.compute_proficiency_distribution(
        create_local_dataframe(spark, [(2024, 5, *row) for row in shares], schema)
    )
    check(levels_df, (2024, "11", 0, 2, 10, 10), (2024, "11", 1, 2, 90, 100))


def test_state_reconciliation_weights_rates_by_population(spark, states):
    published_df = create_local_dataframe(
        spark,
        [("AA", 2024, 50.0), ("BB", 2024, 1.0)],
        f"{STATE_SCHEMA}, ano long, taxa double",
    )
    rates_df = make_rates_df(spark, [(111, 2024, 20), (112, 2024, 80), (113, 2024, 99)])
    profiles_df = make_profiles_df(
        spark, [(111, "a", 300), (112, "b", 100), (113, "c", 0)]
    )
    check(
        regions.reconcile_state_rates(published_df, rates_df, profiles_df, states),
        (2024, "AA", 50, 2, 35, 15),
        (2024, "BB", 1, 0, None, None),
    )


def test_compares_computed_and_published_rates(spark):
    pupils_df = make_pupils_df(spark, [(1, 1, 743), (1, 1, 700), (2, 2, 900)])
    comparison_df = pupils.compare_with_published(
        pupils_df, make_rates_df(spark, [(1, 2024, 60), (3, 2024, 70), (1, 2019, 5)])
    )
    check(
        comparison_df.drop("ano"),
        (1, 2, 50, 60, "ambas"),
        (2, 1, 100, None, "so_alunos"),
        (3, 0, None, 70, "so_publicada"),
    )


def test_small_schools_are_unranked_but_included_in_municipal_rate(spark):
    scores = [
        (1, 800),
        (1, 600),
        (2, 800),
        (2, 700),
        (3, 600),
        (3, 600),
        (4, 900),
        (5, 900),
    ]
    ranked_df = pupils.rank_schools(
        make_pupils_df(spark, [(1, *row) for row in scores]), min_pupils=2
    )
    check(
        ranked_df.select("id_escola", "taxa", "ranking", "taxa_municipio"),
        (1, 50, 1, 50),
        (2, 50, 1, 50),
        (3, 0, 3, 50),
    )


def test_percentile_ranks_include_tied_scores(spark):
    pupils_df = make_pupils_df(
        spark,
        [
            (1, 1, 600),
            (1, 1, 700),
            (1, 1, 700),
            (1, 1, 900),
            (None, 1, 650),
            (1, 1, -1),
        ],
    )
    percentiles_df = pupils.compute_score_percentile_ranks(pupils_df).select(
        "id_aluno", "percentil_nacional", "percentil_municipal"
    )
    check(
        percentiles_df,
        (0, 20, 25),
        (1, 80, 75),
        (2, 80, 75),
        (3, 100, 100),
        (4, 40, None),
    )


def test_uplift_applies_only_to_critical_municipalities(spark, states):
    pupils_df = make_pupils_df(
        spark, [(111, 1, 733), (111, 1, 732), (112, 2, 740), (112, 2, 800)]
    )
    scenarios_df = pupils.simulate_uplift_scenarios(
        pupils_df,
        make_rates_df(spark, [(111, 2024, 39), (112, 2024, 40)]),
        states,
        (0, 10),
    )
    check(scenarios_df.drop("ano", "regiao"), (0, 4, 2, 1, 25), (10, 4, 2, 2, 50))
