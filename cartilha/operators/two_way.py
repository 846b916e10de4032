"""Two-way models with many units (municipalities) and far fewer levels (years, networks).

Given the level effects, each unit effect has a closed form. The unit effects are therefore
eliminated on the cluster, and only a levels-by-levels system is solved on the driver. That takes
one pass for an additive fit and a few for raking, whereas alternating updates take dozens.
"""

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    explode,
    from_json,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from cartilha.runtime import materialize, create_local_dataframe

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-9

# Builds a column expression from one element of a unit's `cells` array.
type OfCell = Callable[[Column], Column]


def fit_additive_effects(
    cells_df: DataFrame, unit_col: str, level_col: str, value_col: str
) -> DataFrame:
    """Fit `value_col` = unit effect + level effect by least squares, given one row per observed cell.

    Return the full unit-by-level grid, with `value_col` where observed and `fitted` in every row.
    """
    levels_df, num_levels, units_df = _group_cells_by_unit(
        cells_df, [unit_col], [level_col], [value_col]
    )
    unit_means_df = units_df.withColumn(
        "mean", _sum_over_cells(lambda cell: cell[value_col]) / size("cells")
    )
    system = _build_level_system(
        unit_means_df,
        num_levels,
        lambda _: lit(1.0),
        lambda cell: cell[value_col] - col("mean"),
    )
    level_effects = _array_literal(_solve_level_effects(*system))
    unit_effect = _sum_over_cells(
        lambda cell: cell[value_col] - level_effects[cell["index"]]
    ) / size("cells")
    values_by_level = map_from_arrays("cells.index", col("cells")[value_col])
    grid_df = units_df.select(
        unit_col, values_by_level.alias("known"), unit_effect.alias("own")
    ).select("*", posexplode(level_effects))
    return grid_df.join(broadcast(levels_df), col("pos") == col("index")).select(
        unit_col,
        level_col,
        try_element_at("known", "index").alias(value_col),
        (col("own") + col("col")).alias("fitted"),
    )


def rake(
    cells_df: DataFrame,
    group_col: str,
    unit_col: str,
    level_col: str,
    observed: str,
    wanted: str,
) -> DataFrame:
    """Compute each cell's raking `weight` as the product of its unit factor and level factor.

    Within each `group_col` group, the unit and level totals of `observed` * `weight` match those
    of `wanted` to a relative tolerance of 1e-9. Both count columns must be positive.
    """
    levels_df, num_levels, units_df = _group_cells_by_unit(
        cells_df, [group_col, unit_col], [group_col, level_col], [observed, wanted]
    )
    log_factors = np.zeros(num_levels)

    def get_level_factor(cell: Column) -> Column:
        return _array_literal(np.exp(log_factors))[cell["index"]]

    def get_weighted_count(cell: Column) -> Column:
        return cell[observed] * get_level_factor(cell) * col("own")

    for _ in range(_MAX_NEWTON_STEPS):
        unit_factor = _sum_over_cells(lambda cell: cell[wanted]) / _sum_over_cells(
            lambda cell: cell[observed] * get_level_factor(cell)
        )
        weighted_units_df = units_df.withColumn("own", unit_factor)
        adjacency, residuals = _build_level_system(
            weighted_units_df,
            num_levels,
            get_weighted_count,
            lambda cell: cell[wanted] - get_weighted_count(cell),
        )
        if np.all(abs(residuals) <= _TOLERANCE * adjacency.sum(axis=1)):
            exploded_df = weighted_units_df.select(
                unit_col, "own", explode("cells").alias("cell")
            )
            exploded_df = exploded_df.select(
                unit_col,
                "cell.*",
                (col("own") * get_level_factor(col("cell"))).alias("weight"),
            )
            return exploded_df.join(broadcast(levels_df), "index").select(
                group_col, unit_col, level_col, observed, wanted, "weight"
            )
        step = _solve_level_effects(adjacency, residuals)
        # This damping makes Newton's method converge from any start on a log-sum-exp objective
        # (Sun and Tran-Dinh, "Generalized self-concordant functions", 2019).
        step_range = np.ptp(step)
        log_factors += step * (np.log1p(step_range) / step_range if step_range else 1.0)
    raise ArithmeticError(f"Raking did not converge in {_MAX_NEWTON_STEPS} steps")


def _group_cells_by_unit(
    cells_df: DataFrame,
    unit_cols: Sequence[str],
    level_cols: Sequence[str],
    value_cols: Sequence[str],
) -> tuple[DataFrame, int, DataFrame]:
    """Return the indexed levels, the level count, and each unit's `cells` (at most one per level)."""
    cells_df = materialize(
        cells_df.select(*dict.fromkeys([*unit_cols, *level_cols, *value_cols]))
    )
    distinct_levels = sorted(cells_df.select(*level_cols).dropna().distinct().collect())
    schema = cells_df.select(*level_cols, lit(0).alias("index")).schema
    levels_df = create_local_dataframe(
        cells_df.sparkSession,
        [(*row, index) for index, row in enumerate(distinct_levels)],
        schema,
    )
    indexed_df = cells_df.join(broadcast(levels_df), list(level_cols))
    units_df = indexed_df.groupBy(*unit_cols).agg(
        sort_array(collect_list(struct("index", *value_cols))).alias("cells")
    )
    return levels_df, len(distinct_levels), materialize(units_df)


def _build_level_system(
    units_df: DataFrame, num_levels: int, weight_fn: OfCell, residual_fn: OfCell
) -> tuple[np.ndarray, np.ndarray]:
    """Return the level adjacency matrix, weighted by shared units, and each level's total residual."""

    def build_term(cell: Column) -> Column:
        return struct(
            cell["index"].alias("index"),
            weight_fn(cell).alias("weight"),
            residual_fn(cell).alias("residual"),
        )

    pair_sums_df = (
        units_df.select(
            transform("cells", build_term).alias("terms"),
            _sum_over_cells(weight_fn).alias("total"),
        )
        .select("*", inline("terms"))
        .select(
            "index",
            "residual",
            (col("weight") / col("total")).alias("share"),
            explode("terms"),
        )
        .groupBy("index", col("col.index").alias("other"))
        .agg(F.sum(col("share") * col("col.weight")), F.sum("residual"))
    )
    adjacency = np.zeros((num_levels, num_levels))
    residuals = np.zeros(num_levels)
    for index, other_index, edge_weight, total_residual in pair_sums_df.collect():
        adjacency[index, other_index] = edge_weight
        if index == other_index:
            residuals[index] = total_residual
    return adjacency, residuals


def _solve_level_effects(adjacency: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Solve the Laplacian system for the level effects, which are identified only up to a constant."""
    adjacency = adjacency - np.diag(adjacency.diagonal())
    degrees = adjacency.sum(axis=1)
    scale = 1 / np.sqrt(np.where(degrees > 0, degrees, 1.0))
    laplacian = (np.diag(degrees) - adjacency) * np.outer(scale, scale)
    return scale * np.linalg.lstsq(laplacian, residuals * scale, rcond=1e-12)[0]


def _sum_over_cells(term_fn: OfCell) -> Column:
    return aggregate("cells", lit(0.0), lambda acc, cell: acc + term_fn(cell))


def _array_literal(values: np.ndarray) -> Column:
    return from_json(lit(json.dumps(values.tolist())), "array<double>")
