"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

A k-d tree partitions the space into boxes with similar point counts. Each point uses its own box to
find a radius guaranteed to contain enough neighbours, then searches only the boxes within that radius.
"""

import math

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
)

from cartilha.operators import boxes
from cartilha.operators.ordering import top_n_per_group
from cartilha.operators.sampling import uniform
from cartilha.operators.skew import join_lookup
from cartilha.runtime import materialize, choose_num_partitions

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(boxes)

# In each pass, one task splits a box by this many tree levels, sampling 32 points per new box.
_LEVELS_PER_PASS = 10
_SAMPLE_PER_BOX = 32


def nearest_neighbours(
    df: DataFrame, key_col: str, point: Column, k: int, points_per_box: int = 2000
) -> DataFrame:
    """Return the `k` nearest other rows for each unique `key_col`, as `posicao`, `neighbour`, `distance`.

    `point` must be an array of finite doubles. Distance is Euclidean, and ties go to the lower key.
    """
    points = df.select(col(key_col).alias("key"), point.alias("point"))
    key_type = points.schema["key"].dataType.simpleString()
    k_with_self = k + 1

    # Among rows with identical coordinates, only the lowest keys can be neighbours, and one query covers all.
    candidates = top_n_per_group(points, ["point"], ["key"], k_with_self)
    candidates = materialize(
        candidates.select("key", "point", (col("posicao") == 1).alias("searches"))
    )
    axes, split_values = _build_kd_tree(candidates, points_per_box)
    num_partitions = min(len(axes), choose_num_partitions(df))

    def group_by_box(points_with_box: DataFrame) -> GroupedData:
        return points_with_box.repartition(num_partitions, "box").groupBy("box")

    indexed_points = candidates.withColumn("box", _assign_box_id(axes, split_values))
    query_points = group_by_box(indexed_points).applyInArrow(
        lambda box: boxes.find_candidate_boxes(box, k_with_self, axes, split_values),
        "box int, point array<double>, radius double",
    )
    matches = (
        group_by_box(query_points)
        .cogroup(group_by_box(indexed_points))
        .applyInArrow(
            lambda queries, box: boxes.nearest(queries, box, k_with_self),
            f"point array<double>, neighbour {key_type}, distance double",
        )
    )

    nearest = top_n_per_group(
        matches, ["point"], ["distance", "neighbour"], k_with_self
    )
    sorted_neighbours = sort_array(collect_list(struct("distance", "neighbour")))
    neighbour_lists = nearest.groupBy("point").agg(sorted_neighbours.alias("near"))
    neighbours_without_self = F.slice(
        F.filter("near", lambda x: x["neighbour"] != col("key")), 1, k
    )
    position = (col("pos") + 1).cast("long").alias("posicao")
    return (
        join_lookup(points, neighbour_lists, ["point"])
        .select("key", posexplode(neighbours_without_self))
        .select(col("key").alias(key_col), position, "col.neighbour", "col.distance")
    )


def _build_kd_tree(
    points: DataFrame, points_per_box: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split axis and value. Node 1 is the root, and node n has children 2n and 2n + 1."""
    num_points = points.count()
    max_depth = math.ceil(math.log2(max(1, num_points / points_per_box)))
    axes = np.zeros(2**max_depth, dtype=int)
    split_values = np.zeros(2**max_depth)
    for depth in range(0, max_depth, _LEVELS_PER_PASS):
        levels = min(_LEVELS_PER_PASS, max_depth - depth)
        sample = points.filter(
            uniform("key") < 2 ** (depth + levels) * _SAMPLE_PER_BOX / num_points
        )
        sample_with_box = sample.select(
            "point",
            _assign_box_id(axes[: 2**depth], split_values[: 2**depth]).alias("box"),
        )
        by_box = sample_with_box.withColumn("levels", lit(levels)).groupBy("box")
        splits = by_box.applyInArrow(
            boxes.subdivide, "node long, axis long, cut double"
        ).toArrow()
        nodes = splits["node"].to_numpy()
        axes[nodes], split_values[nodes] = (
            splits["axis"].to_numpy(),
            splits["cut"].to_numpy(),
        )
    return axes, split_values


def _assign_box_id(axes: np.ndarray, split_values: np.ndarray) -> Column:
    axis_by_node = from_json(lit(str(axes.tolist())), "array<int>")
    split_by_node = from_json(lit(str(split_values.tolist())), "array<double>")

    def descend(node: Column, _: Column) -> Column:
        return 2 * node + (col("point")[axis_by_node[node]] > split_by_node[node]).cast(
            "int"
        )

    return aggregate(array_repeat(lit(0), len(axes).bit_length() - 1), lit(1), descend)
