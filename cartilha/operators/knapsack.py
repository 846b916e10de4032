"""Multiple-choice knapsack at scale: select at most one option per unit to maximise gain within a budget.

Greedy selection by gain-to-cost ratio is near-optimal when each upgrade is small relative to the total.
That does not hold for the few units with the largest gains, so they are solved by dynamic programming for
every budget split between them and the rest. Only those units and a summary of the rest are collected.
"""

from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lag,
    lit,
    max_by,
    struct,
)

from cartilha.operators.ordering import with_running_total
from cartilha.runtime import materialize, create_local_dataframe

LARGE_UNITS = 300

# Discretisation loses at most one gain step per large unit, and one budget step for all other units.
_GAIN_STEPS = 60_000
_BUDGET_STEPS = 2000


class _ParetoFrontier(NamedTuple):
    """Minimum-cost solutions by increasing gain. `trail` holds each unit's options and backpointers."""

    costs: np.ndarray
    gains: np.ndarray
    trail: list[tuple[list[Row], np.ndarray, np.ndarray]]

    def options(self, solution_index: int) -> list[Row]:
        selected = []
        for unit_options, option_indices, predecessors in reversed(self.trail):
            selected += (
                [unit_options[option_indices[solution_index] - 1]]
                if option_indices[solution_index]
                else []
            )
            solution_index = predecessors[solution_index]
        return selected


def choose_options(
    options: DataFrame, budget: float, num_large_units: int = LARGE_UNITS
) -> DataFrame:
    """Return the `unit` and `option` pairs to fund. Input rows also need a positive `cost` and a `gain`.

    The optimality gap is less than 1% plus the gain of one unit outside the `num_large_units` largest.
    """
    eligible = materialize(options.filter((col("gain") > 0) & (col("cost") <= budget)))
    units_by_gain = (
        eligible.groupBy("unit")
        .agg(F.max("gain").alias("gain"))
        .orderBy(desc("gain"), "unit")
    )
    is_large = col("unit").isin(
        [row.unit for row in units_by_gain.take(num_large_units)]
    )
    frontier = _build_pareto_frontier(
        sorted(
            eligible.filter(is_large).select("unit", "option", "cost", "gain").collect()
        ),
        budget,
    )

    upgrades = with_running_total(
        _compute_hull_increments(eligible.filter(~is_large)),
        ["all"],
        "order",
        "extra_cost",
    )
    budget_step = ceil(col("running_total") / budget * _BUDGET_STEPS)
    gains = np.zeros(_BUDGET_STEPS + 1)
    for step, gain in (
        upgrades.filter(budget_step <= _BUDGET_STEPS)
        .groupBy(budget_step)
        .sum("extra_gain")
        .collect()
    ):
        gains[step] = gain

    remaining_steps = ((1 - frontier.costs / (budget or 1)) * _BUDGET_STEPS).astype(int)
    best_index = int((frontier.gains + gains.cumsum()[remaining_steps]).argmax())
    funded = (
        upgrades.filter(budget_step <= int(remaining_steps[best_index]))
        .groupBy("unit")
        .agg(max_by("option", "cost").alias("option"))
    )
    return funded.union(
        create_local_dataframe(
            options.sparkSession,
            [row[:2] for row in frontier.options(best_index)],
            funded.schema,
        )
    )


def _compute_hull_increments(options: DataFrame) -> DataFrame:
    """Return the options on each unit's upper convex hull, with their incremental cost and gain."""
    cost_window = Window.partitionBy("unit").orderBy("cost", desc("gain"), "option")
    max_previous_gain = F.max("gain").over(
        cost_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    non_dominated = options.withColumn(
        "beaten", col("gain") <= max_previous_gain
    ).filter("beaten IS NOT TRUE")

    origin = struct(lit(0.0).alias("cost"), lit(0.0).alias("gain"))
    unit_options = array_append(
        collect_list(struct("cost", "gain")).over(Window.partitionBy("unit")), origin
    )
    slopes_sql = "transform(filter(rivals, r -> r.cost {} cost), r -> (r.gain - gain) / (r.cost - cost))"
    left_slope = array_min(expr(slopes_sql.format("<")))
    right_slope = array_max(expr(slopes_sql.format(">")))
    hull = non_dominated.withColumn("rivals", unit_options).filter(
        left_slope > coalesce(right_slope, lit(0.0))
    )
    increments = [
        (col(name) - lag(name, 1, 0.0).over(cost_window)).alias(f"extra_{name}")
        for name in ("cost", "gain")
    ]
    sort_key = struct((-left_slope).alias("slope"), "unit").alias("order")
    return hull.select(
        "unit", "option", "cost", *increments, sort_key, lit(True).alias("all")
    )


def _build_pareto_frontier(options: list[Row], budget: float) -> _ParetoFrontier:
    units = [
        list(unit_options) for _, unit_options in groupby(options, lambda row: row.unit)
    ]
    best_ratio = max((row.gain / row.cost for row in options), default=0.0)
    gain_step = (
        min(
            sum(max(row.gain for row in unit_options) for unit_options in units),
            budget * best_ratio,
        )
        / _GAIN_STEPS
    )
    costs = np.zeros(1)
    gains = np.zeros(1)
    backpointers = []
    for unit_options in units:
        num_solutions = len(costs)
        costs = np.add.outer([0.0, *(row.cost for row in unit_options)], costs).ravel()
        gains = np.add.outer([0.0, *(row.gain for row in unit_options)], gains).ravel()
        cost_order = np.argsort(costs, kind="stable")[: (costs <= budget).sum()]
        running_max_gain = np.maximum.accumulate(gains[cost_order] // gain_step)
        frontier_indices = cost_order[np.diff(running_max_gain, prepend=-1) > 0].astype(
            np.int32
        )
        costs = costs[frontier_indices]
        gains = gains[frontier_indices]
        backpointers.append((unit_options, *np.divmod(frontier_indices, num_solutions)))
    return _ParetoFrontier(costs, gains, backpointers)
