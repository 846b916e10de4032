import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql.functions import lit

from cartilha.literacy import MUNICIPALITIES, STATES
from cartilha.operators.cleaning import clean
from cartilha.plans import gold
from cartilha.plans.silver import (
    build_silver,
    result_rules,
    rules_by_table,
    target_rules,
)
from cartilha.runtime import create_local_dataframe
from cartilha.sources.tables import read_table
from cartilha.sql import get_definition
from tests.builders import results, targets
from tests.support import assert_same_rows, assert_same_table, collect_rows, run_sql

STATE_SCHEMA = "sigla_uf string"


@pytest.fixture(scope="module")
def states(spark):
    """Build the state-level silver table.

    Covers ties, status boundaries, a zero baseline, a missing year and a target for a different network.
    """
    rates_by_state = {
        "CE": ("80", "85", "80"),
        "GO": ("80", "80", "80"),
        "MG": ("0", "60", "80"),
        "SP": (None, "60", "80.5"),
        "RS": ("64", "45", "80"),
        "BA": ("32", "40", "80"),
        "SE": ("32", "33", "80"),
        "TO": ("50", "s/d", "80"),
    }
    result_rows = [
        (2023, state, 5, rate_2023)
        for state, (rate_2023, _, _) in rates_by_state.items()
        if rate_2023
    ]
    result_rows += [
        (2024, state, 5, rate_2024)
        for state, (_, rate_2024, _) in rates_by_state.items()
    ] + [(2024, "SE", 2, "99")]
    target_rows = [
        (2024, state, "Pública" if state == "RS" else "5", target)
        for state, (*_, target) in rates_by_state.items()
    ]
    return build_silver(
        results(spark, result_rows, STATE_SCHEMA),
        targets(spark, target_rows, STATE_SCHEMA),
        STATES,
    )


def test_clean_deduplicates_after_normalisation(spark):
    raw_df = create_local_dataframe(
        spark,
        [
            (2024, 11, 5, "57.3", None, "x"),
            (2024, 11, 5, " 5.73e1", math.nan, "x"),
            (2024, 11, 5, "+57.3", 0.0, "x"),
            (2024, 11, 5, "57.3", 0.0, "y"),
            (2024, None, None, "57,3", 1.0, None),
        ],
        "ano long, id_municipio long, rede long, taxa_alfabetizacao string, "
        "new_proporcao_aluno_nivel_9 double, `un.known` string",
    )
    assert_same_rows(
        collect_rows(clean(raw_df, result_rules(MUNICIPALITIES))),
        [
            (2024, "11", "Total", 57.3, 0.0, "x"),
            (2024, "11", "Total", 57.3, 0.0, "y"),
            (2024, None, None, None, 1.0, None),
        ],
    )


@pytest.mark.parametrize("year", [None, "next year"])
def test_clean_raises_on_invalid_year(spark, year):
    raw_df = create_local_dataframe(
        spark, [(year, "AA", 5)], "ano string, sigla_uf string, rede long"
    )
    with pytest.raises(PySparkException, match="ano is missing or not a number"):
        clean(raw_df, result_rules(STATES)).collect()


@pytest.mark.parametrize(
    ("table", "rules"), [("municipio", result_rules), ("meta_municipio", target_rules)]
)
def test_clean_is_idempotent(spark, small_data_dir, table, rules):
    cleaned_df = clean(read_table(spark, small_data_dir, table), rules(MUNICIPALITIES))
    assert_same_table(
        clean(cleaned_df, rules(MUNICIPALITIES)).toArrow(), cleaned_df.toArrow()
    )


@pytest.mark.parametrize(
    ("table", "name"),
    [("uf", "clean_state_results"), ("meta_uf", "clean_state_targets")],
)
def test_cleaned_state_tables_match_reference_sql(spark, small_data_dir, table, name):
    cleaned_df = clean(
        read_table(spark, small_data_dir, table), rules_by_table(STATES)[table]
    )
    assert_same_table(
        cleaned_df.toArrow(), run_sql(small_data_dir, get_definition(name))
    )


def test_silver_join_is_null_safe_and_fans_out_on_conflicting_targets(spark):
    results_df = results(
        spark, [(2024, None, 5, "10"), (2024, 1, 5, "20"), (2024, 2, 5, "30")]
    )
    targets_df = targets(
        spark,
        [
            (2024, None, "Total", "80"),
            (2024, 1, "5", "70"),
            (2024, 1, "5", "90"),
            (2024, 3, "5", "1"),
        ],
    )
    silver_df = build_silver(
        results_df.withColumn("percentual_participacao", lit("own")),
        targets_df,
        MUNICIPALITIES,
    )
    assert_same_rows(
        collect_rows(silver_df, "id_municipio", "distancia_meta_2030"),
        [
            (None, 70.0),
            ("1", 50.0),
            ("1", 70.0),
            ("2", None),
        ],
    )
    assert {"percentual_participacao", "percentual_participacao_resultado"} <= set(
        silver_df.columns
    )


@pytest.mark.parametrize("distinct_first", [False, True])
def test_silver_drops_and_counts_duplicates_in_both_inputs(spark, distinct_first):
    results_df = results(
        spark, [(2024, None, None, "10"), (2024, 1, 5, "20"), (2024, 1, 5, None)] * 2
    )
    targets_df = targets(
        spark, [(2024, None, None, "80"), (2024, 1, "5", "70"), (2030, 9, "5", "1")] * 3
    )
    observations = [Observation(), Observation()]
    silver_df = build_silver(
        results_df,
        targets_df,
        MUNICIPALITIES,
        counters=observations,
        distinct_first=distinct_first,
    )
    gaps = [(row.id_municipio, row.distancia_meta_2030) for row in silver_df.collect()]
    assert_same_rows(gaps, [(None, 70.0), ("1", 50.0), ("1", None)])
    assert [observation.get for observation in observations] == [
        {"rows": 3, "copies": 6},
        {"rows": 3, "copies": 9},
    ]
    assert build_silver(
        results(spark, []), targets_df, MUNICIPALITIES, distinct_first=distinct_first
    ).isEmpty()


def test_state_ranking(states):
    ranking = collect_rows(
        gold.rank_states(states),
        "ano",
        "sigla_uf",
        "ranking_nacional",
        "situacao_meta_2030",
    )
    assert [row[0] for row in ranking] == [2023] * 7 + [2024] * 8
    assert [row[1:] for row in ranking[7:]] == [
        ("CE", 1, "Meta atingida"),
        ("GO", 2, "Meta atingida"),
        ("MG", 3, "No caminho"),
        ("SP", 3, "Em risco"),
        ("RS", 5, "No caminho"),
        ("BA", 6, "Em risco"),
        ("SE", 7, "Crítico"),
        ("TO", None, "No caminho"),
    ]


def test_year_over_year_change(states):
    assert collect_rows(
        gold.compare_years(states),
        "sigla_uf",
        "variacao_pontos",
        "variacao_percentual",
        "tendencia",
    ) == [
        ("MG", 60, None, "Avançou"),
        ("BA", 8, 25, "Avançou"),
        ("CE", 5, 6.25, "Avançou"),
        ("SE", 1, 3.12, "Avançou"),
        ("GO", 0, 0, "Estável"),
        ("RS", -19, -29.69, "Regrediu"),
        ("TO", None, None, "Estável"),
    ]


def test_top_n_previews_limit_by_row_count(states):
    assert collect_rows(
        gold.best_states(gold.rank_states(states), count=3), "posicao", "sigla_uf"
    ) == [
        (1, "CE"),
        (2, "GO"),
        (3, "MG"),
    ]
    assert [
        row.sigla_uf for row in gold.largest_gains(gold.compare_years(states)).collect()
    ] == [
        "MG",
        "BA",
        "CE",
        "SE",
        "GO",
    ]


def test_municipal_summary(spark):
    rates_by_municipality = {
        2300101: "90",
        2300200: "80",
        2300309: "40",
        2900108: "39.5",
        2900207: None,
        2900306: "20.25",
    }
    result_rows = [
        (2024, municipality, 5, rate)
        for municipality, rate in rates_by_municipality.items()
    ]
    result_rows += [
        (2023, 2300101, 5, "1"),
        (2024, 2300101, 2, "1"),
        (2024, None, 5, None),
    ]
    target_rows = [
        (2024, municipality, "5", "80")
        for municipality in list(rates_by_municipality)[:-1]
    ]
    silver_df = build_silver(
        results(spark, result_rows), targets(spark, target_rows), MUNICIPALITIES
    )
    assert collect_rows(gold.summarise_municipalities(silver_df)) == [
        ("29", 3, 29.88, 20.25, 39.5, 2, 0, 66.67),
        ("23", 3, 70, 40, 90, 0, 2, 0),
        (None, 1, None, None, None, 0, 0, 0),
    ]
