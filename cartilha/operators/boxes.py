"""Per-task NumPy routines for `neighbours`, operating on the points of one k-d tree box."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLOCK_SIZE = 128


def find_best_split(points: np.ndarray) -> tuple[int, float]:
    """Return a split axis and threshold, favouring a wide spread and balanced partitions."""
    if len(points) == 0:
        return 0, 0.0
    medians = np.median(points, axis=0)
    # If the median equals the maximum, split just below it.
    thresholds = np.where(
        medians < points.max(axis=0), medians, np.nextafter(medians, -np.inf)
    )
    fraction_above = (points > thresholds).mean(axis=0)
    axis = int(
        np.argmax(points.std(axis=0) * np.minimum(fraction_above, 1 - fraction_above))
    )
    return axis, float(thresholds[axis])


def subdivide(box: pa.Table) -> pa.Table:
    """Compute the splits of a box's subtree to a depth of `levels`, from a sample of its points."""
    queue = [(box["box"][0].as_py(), _extract_coordinates(box))]
    splits = []
    for _ in range(2 ** box["levels"][0].as_py() - 1):
        node, points = queue.pop(0)
        axis, threshold = find_best_split(points)
        is_above = points[:, axis] > threshold
        splits.append({"node": node, "axis": axis, "cut": threshold})
        queue += [(2 * node, points[~is_above]), (2 * node + 1, points[is_above])]
    return pa.Table.from_pylist(splits)


def find_candidate_boxes(
    box: pa.Table, count: int, axes: np.ndarray, thresholds: np.ndarray
) -> pa.Table:
    """Pair each query point with its candidate boxes, using a search `radius` that covers `count` points."""
    points = _extract_coordinates(box)
    radius = np.full(len(points), np.inf)
    for block in _blocks(points, np.arange(len(points)), max(_BLOCK_SIZE, 2 * count)):
        if len(block) >= count:
            radius[block] = _kth_smallest(
                _pairwise_distances(points[block], points[block]), count
            ) * (1 + 1e-9)
    rows = np.flatnonzero(box["searches"].to_numpy())
    nodes = np.ones(len(rows), dtype=np.int32)
    while len(nodes) and nodes[0] < len(axes):
        offset = points[rows, axes[nodes]] - thresholds[nodes]
        visit_left = offset <= radius[rows]
        visit_right = offset >= -radius[rows]
        rows = np.concatenate([rows[visit_left], rows[visit_right]])
        nodes = np.concatenate([2 * nodes[visit_left], 2 * nodes[visit_right] + 1])
    return pa.table(
        {"box": nodes, "point": box["point"].take(rows), "radius": radius[rows]}
    )


def nearest(queries: pa.Table, box: pa.Table, count: int) -> pa.Table:
    """Return the box's `count` nearest points within each query point's radius, including ties."""
    query_points = _extract_coordinates(queries)
    points = _extract_coordinates(box)
    radius = queries["radius"].to_numpy()
    matches = [(np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0))]
    if len(query_points) and len(points):
        blocks = list(_blocks(points, np.arange(len(points)), _BLOCK_SIZE // 4))
        block_mins = np.array([points[block].min(axis=0) for block in blocks])
        block_maxs = np.array([points[block].max(axis=0) for block in blocks])
        for rows in _blocks(
            query_points, np.arange(len(query_points)), _BLOCK_SIZE // 4
        ):
            gaps = np.maximum(
                block_mins - query_points[rows].max(axis=0),
                query_points[rows].min(axis=0) - block_maxs,
            )
            candidate_blocks = np.flatnonzero(
                np.linalg.norm(gaps.clip(min=0), axis=1) <= radius[rows].max()
            )
            if len(candidate_blocks):
                candidates = np.concatenate(
                    [blocks[index] for index in candidate_blocks]
                )
                distances = _pairwise_distances(query_points[rows], points[candidates])
                max_distance = np.minimum(
                    radius[rows], _kth_smallest(distances, min(count, len(candidates)))
                )
                row, column = np.nonzero(distances <= max_distance[:, None])
                matches.append((rows[row], candidates[column], distances[row, column]))
    rows, columns, distances = map(np.concatenate, zip(*matches, strict=True))
    return pa.table(
        {
            "point": queries["point"].take(rows),
            "neighbour": box["key"].take(columns),
            "distance": distances,
        }
    )


def _extract_coordinates(table: pa.Table) -> np.ndarray:
    values = table["point"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), -1) if len(table) else np.zeros((0, 0))


def _blocks(points: np.ndarray, rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield spatially compact blocks of at most `size` row indices by bisecting along the widest axis."""
    if len(rows) <= size:
        yield rows
    else:
        block_points = points[rows]
        middle = len(rows) // 2
        partitioned_rows = rows[
            np.argpartition(
                block_points[:, np.argmax(np.ptp(block_points, axis=0))], middle
            )
        ]
        yield from _blocks(points, partitioned_rows[:middle], size)
        yield from _blocks(points, partitioned_rows[middle:], size)


def _pairwise_distances(query_points: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            np.subtract.outer(a, b) ** 2
            for a, b in zip(query_points.T, points.T, strict=True)
        )
    )


def _kth_smallest(distances: np.ndarray, k: int) -> np.ndarray:
    return np.partition(distances, k - 1, axis=1)[:, k - 1]
