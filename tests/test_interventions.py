"""Test recovery of simulated effects and compare allocations with an exact solution. All trials are synthetic."""

import math

import numpy as np
import pytest

from cartilha.models import interventions
from cartilha.operators.knapsack import choose_options
from cartilha.runtime import create_local_dataframe
from tests.builders import results, table
from tests.support import assert_same_rows, collect_rows, run_sql


def knapsack_optimal_gain(options, budget):
    """Return the optimal gain for (unit, integer cost, gain) options using dynamic programming over costs."""
    best_gains = np.zeros(budget + 1)
    for unit in {unit for unit, _, _ in options}:
        previous_gains = best_gains.copy()
        for _, cost, gain in (
            option for option in options if option[0] == unit and option[1] <= budget
        ):
            best_gains[cost:] = np.maximum(
                best_gains[cost:], previous_gains[: budget + 1 - cost] + gain
            )
    return best_gains[-1]


def test_recovers_simulated_regional_effects_under_selection_bias(spark):
    rng = np.random.default_rng(0)
    class_sizes = {
        state * 1000 + n: rng.uniform(15, 35) for state in (11, 12) for n in range(200)
    }

    def true_effect(municipality):
        return 0.4 * class_sizes[municipality] + (
            3 if municipality // 1000 == 11 else -2
        )

    treated_municipalities = [
        municipality for municipality in class_sizes if class_sizes[municipality] > 24
    ] * 3
    trials = [
        (
            n,
            2020 + n % 6,
            municipality,
            "turmas",
            50,
            1.0,
            50 + true_effect(municipality) + rng.normal(),
            50.0,
        )
        for n, municipality in enumerate(treated_municipalities)
    ]
    trials += [
        trials[0],
        (-1, 2024, 11000, "turmas", 50, 1.0, 999.0, 50.0),
        (-2, 2025, 11000, "nova", 50, 1.0, 54.0, 50.0),
    ]
    features_df = interventions.build_municipality_features(
        results(spark, []),
        table(
            spark,
            "municipio_perfil",
            [
                (municipality, "x", *[None] * 5, size)
                for municipality, size in class_sizes.items()
            ],
        ),
        table(spark, "aluno", []),
        table(spark, "estados", [("11", "AA", "A", "Norte"), ("12", "BB", "B", "Sul")]),
    )
    model = interventions.fit_effects(table(spark, "intervencoes", trials), features_df)
    predictions = interventions.predict_effects(model, features_df).collect()

    predictions_by_region = {
        row.regiao: row
        for row in predictions
        if row.nivel == "regiao" and row.tipo == "turmas"
    }
    for region, state, priority in (("Norte", 11, 1), ("Sul", 12, 2)):
        row, expected = predictions_by_region[region], np.mean(
            [
                true_effect(municipality)
                for municipality in class_sizes
                if municipality // 1000 == state
            ]
        )
        assert (
            abs(row.efeito - expected) < 3 * row.erro_padrao < 0.4
            and row.prioridade == priority
        )
        assert row.erro_validacao < 1.2 < 2 < row.erro_sem_modelo
    assert sum(row.ensaios for row in predictions_by_region.values()) == len(
        treated_municipalities
    )
    assert all(
        abs(row.efeito - true_effect(row.id_municipio)) < 0.6
        for row in predictions
        if row.id_municipio and row.tipo == "turmas"
    )
    assert {
        (row.efeito, row.erro_padrao) for row in predictions if row.tipo == "nova"
    } == {(4, None)}


@pytest.mark.parametrize(("budget", "large_units"), [(0, 5), (700, 300), (9000, 5)])
def test_knapsack_gain_is_within_two_percent_of_optimum(spark, budget, large_units):
    rng = np.random.default_rng(budget)
    options = [
        (unit, option_name, int(rng.integers(20, 90)), rng.uniform(-1, 9))
        for unit in range(1, 200)
        for option_name in "abc"
    ]
    # Add a high-cost option that is in the optimal solution but that greedy selection by gain/cost ratio skips.
    options += [(0, "a", 8000, 1100.0), (1, "same", *options[0][2:])]
    options_df = create_local_dataframe(
        spark, options, "unit long, option string, cost double, gain double"
    )
    selected = collect_rows(choose_options(options_df, budget, large_units))
    funded = [option for option in options if option[:2] in selected]
    assert (
        len({unit for unit, _ in selected}) == len(selected)
        and sum(option[2] for option in funded) <= budget
    )
    assert sum(option[3] for option in funded) >= 0.98 * knapsack_optimal_gain(
        [(unit, *rest) for unit, _, *rest in options], budget
    )


def test_allocation_has_expected_costs_and_stays_within_budget(spark, small_data_dir):
    rows = interventions.allocate_intervention_budget(spark, small_data_dir).collect()
    expected_costs = run_sql(small_data_dir, "FROM ${intervention_costs}").to_pylist()
    assert_same_rows(
        [(*row[:3], row.custo) for row in rows], map(dict.values, expected_costs)
    )

    budget = 100 * sum({row.id_municipio: row.matriculados for row in rows}.values())
    funded = [row for row in rows if row.escolhida]
    assert sum(row.custo for row in funded) <= budget
    assert len({row.id_municipio for row in funded}) == len(funded)
    gain_upper_bound = knapsack_optimal_gain(
        [(row.id_municipio, math.floor(row.custo), row.ganho) for row in rows], budget
    )
    assert sum(row.ganho for row in funded) >= 0.98 * gain_upper_bound > 0
