"""Iterative outlier removal (peeling), until every remaining point has enough remaining neighbors.

Removing a point can only affect points within ``distance`` of it in the next wave. A tile with a
halo of ``n * distance`` can therefore run ``n`` waves locally and still produce correct results for
its own points, so a long cascade costs one shuffle per ``n`` waves instead of one per wave.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, floor

from tallygrid.functions.arrays import (
    get_coordinates,
    range_join_indices,
    squared_norms,
    with_columns,
)
from tallygrid.functions.geometry import bin_key, pad_distance, explode_neighbor_bins
from tallygrid.operators.outliers import count_neighbors, find_outlier_candidates
from tallygrid.operators.proximity import select_valid_positions
from tallygrid.parameters import check_outlier_rule
from tallygrid.plans.grouping import group_into_buckets
from tallygrid.plans.scratch import materialize_with_metrics, self_contained
from tallygrid.settings import TASK_ROWS

_STATE_SCHEMA = "point_id long, x double, y double, n_neighbors long, wave int"

# Ratio of a tile's width to the width of its halo.
_MARGINS_PER_TILE = 6


def _build_neighbor_finder(
    tiles: pa.Table, distance: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping row indices to same-tile neighbor indices, duplicates included."""
    x, y = get_coordinates(tiles)
    tile_idx = np.unique(tiles["tile"].to_numpy(), return_inverse=True)[1]
    bin_col = tiles["column"].to_numpy()
    bin_row = tiles["row"].to_numpy()
    # Bin keys are column-major, so a point's 3x3 neighborhood is three contiguous key ranges.
    stride = max(np.ptp(bin_col), np.ptp(bin_row)) + 2
    keys = (tile_idx * stride + bin_col) * stride + bin_row
    order = np.argsort(keys)
    sorted_keys = keys[order]

    def find_neighbors(sources: np.ndarray) -> np.ndarray:
        center_keys = (keys[sources, None] + [-stride, 0, stride]).ravel()
        range_idx, sorted_idx = range_join_indices(
            sorted_keys, center_keys - 1, center_keys + 1
        )
        source_idx = sources[range_idx // 3]
        candidate_idx = order[sorted_idx]
        d2 = squared_norms(
            x[candidate_idx] - x[source_idx], y[candidate_idx] - y[source_idx]
        )
        return candidate_idx[d2 <= distance * distance]

    return find_neighbors


def _replicate_to_tiles(points: DataFrame, distance: float, n_waves: int) -> DataFrame:
    """Replicate points to their home ``tile`` and overlapping halos, adding tile-local bin indices."""
    bin_size = pad_distance(distance)
    tile_width = _MARGINS_PER_TILE * n_waves * bin_size
    scaled_x = col("x") / tile_width
    scaled_y = col("y") / tile_width
    return explode_neighbor_bins(points, tile_width, n_waves * bin_size).select(
        *points.columns,
        bin_key().alias("tile"),
        ((floor(scaled_x) == col("bin_i")) & (floor(scaled_y) == col("bin_j"))).alias(
            "is_home"
        ),
        floor((col("x") - col("bin_i") * tile_width) / bin_size).alias("column"),
        floor((col("y") - col("bin_j") * tile_width) / bin_size).alias("row"),
    )


def _run_peeling_waves(
    tiles: pa.Table, distance: float, max_neighbors: int, n_waves: int
) -> pa.Table:
    """Update ``n_neighbors`` and set ``wave`` to the wave that removes each point (0 if none does)."""
    neighbor_counts = tiles["n_neighbors"].to_numpy().copy()
    removal_waves = np.zeros(len(neighbor_counts), dtype=np.int32)
    find_neighbors = _build_neighbor_finder(tiles, distance)
    to_remove = np.flatnonzero(neighbor_counts <= max_neighbors)
    for wave in range(1, n_waves + 1):
        removal_waves[to_remove] = wave
        affected = find_neighbors(to_remove)
        affected = affected[removal_waves[affected] == 0]
        np.subtract.at(neighbor_counts, affected, 1)
        to_remove = np.unique(affected[neighbor_counts[affected] <= max_neighbors])
    state = with_columns(
        tiles.select(["point_id", "x", "y"]),
        n_neighbors=neighbor_counts,
        wave=removal_waves,
    )
    return state.filter(tiles["is_home"])


@self_contained
def peel_outliers(points: DataFrame, distance: float, max_neighbors: int) -> DataFrame:
    """Return removed points: ``point_id``, 1-based ``removal_round`` and ``n_neighbors`` at removal.

    Points in a full clique cell always keep enough neighbors, so only the remaining sparse points
    are processed. This also bounds the row count per tile, regardless of input density.
    """
    check_outlier_rule(distance, max_neighbors)
    points = select_valid_positions(points)
    candidates = find_outlier_candidates(points, distance, max_neighbors)
    remaining = count_neighbors(candidates, points, distance)

    # A full tile and its halo must fit in one task, at two clique cells per squared distance.
    max_cells_per_tile = TASK_ROWS.get(points.sparkSession) / max(max_neighbors, 1)
    n_waves = max(1, int(math.sqrt(max_cells_per_tile / 2) / (_MARGINS_PER_TILE + 2)))
    n_points = points.count()

    def peel_tiles(tiles: pa.Table) -> pa.Table:
        return _run_peeling_waves(tiles, distance, max_neighbors, n_waves)

    is_pending_removal = (col("wave") == 0) & (col("n_neighbors") <= max_neighbors)
    removed_dfs = []
    for completed_waves in count(0, n_waves):
        tiles = group_into_buckets(
            _replicate_to_tiles(remaining, distance, n_waves), "tile", n_points
        )
        state, metrics = materialize_with_metrics(
            tiles.applyInArrow(peel_tiles, _STATE_SCHEMA),
            count_if(is_pending_removal).alias("due"),
        )
        removal_round = (col("wave") + completed_waves).alias("removal_round")
        removed_dfs.append(
            state.filter("wave > 0").select("point_id", removal_round, "n_neighbors")
        )
        remaining = state.filter("wave = 0").drop("wave")
        if not metrics["due"]:
            return reduce(DataFrame.union, removed_dfs)
