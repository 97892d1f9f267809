"""Selection of well-separated centers that cover all points within a radius."""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct

from tallygrid.functions.arrays import get_coordinates, squared_norms
from tallygrid.functions.geometry import bin_key, pad_distance, with_clique_cells
from tallygrid.operators.grid import CELL_KEY
from tallygrid.operators.proximity import (
    BIN_COLUMNS,
    LOCATION_COLUMNS,
    aggregate_by_location,
    join_within_distance,
    select_valid_positions,
)
from tallygrid.parameters import check_distance
from tallygrid.plans.grouping import group_into_buckets
from tallygrid.plans.joins import salted_join
from tallygrid.plans.ordering import top_k_per_group
from tallygrid.plans.scratch import materialize, materialize_with_count, self_contained

# Together these keep a tile under a million rows. They are not configurable because they affect
# which centers are selected.
_TILE_RADII = 120
_CANDIDATES_PER_CELL = 32


def _select_candidates(uncovered: DataFrame, radius: float, shift: float) -> DataFrame:
    """Take each cell's lowest-id locations and keep those half a radius inside their ``tile``."""
    width = _TILE_RADII * radius
    margin = pad_distance(radius / 2)
    with_cells = with_clique_cells(uncovered, radius)
    candidates = top_k_per_group(
        with_cells, ["point_id"], _CANDIDATES_PER_CELL, CELL_KEY
    )
    for bin_column, axis in zip(BIN_COLUMNS, LOCATION_COLUMNS):
        low = floor((col(axis) - margin) / width + shift)
        high = floor((col(axis) + margin) / width + shift)
        candidates = candidates.withColumn(bin_column, low).filter(
            col(bin_column) == high
        )
    return candidates.select(bin_key().alias("tile"), "point_id", *LOCATION_COLUMNS)


def _select_centers_greedily(candidates: pa.Table, radius: float) -> pa.Table:
    """In each tile, repeatedly select the uncovered candidate with the smallest id."""
    candidates = candidates.sort_by([("tile", "ascending"), ("point_id", "ascending")])
    x, y = get_coordinates(candidates)
    tile_starts = np.unique(candidates["tile"].to_numpy(), return_index=True)[1]
    center_indices = []
    for remaining in np.split(np.arange(len(x)), tile_starts[1:]):
        while remaining.size:
            center = remaining[0]
            center_indices.append(center)
            d2 = squared_norms(x[remaining] - x[center], y[remaining] - y[center])
            remaining = remaining[d2 > radius * radius]
    return candidates.select(["point_id", "x", "y"]).take(center_indices)


@self_contained
def cover_centers(places: DataFrame, radius: float) -> DataFrame:
    """Select centers more than ``radius`` apart that cover the materialized, distinct ``places``.

    Centers in different tiles cannot conflict. Locations left uncovered near tile boundaries or
    in dense cells are handled in the next iteration, which shifts the tiles by a third.
    """

    def select_centers(candidates: pa.Table) -> pa.Table:
        return _select_centers_greedily(candidates, radius)

    uncovered = places
    n_uncovered = places.count()
    centers = []
    for iteration in count():
        tiles = group_into_buckets(
            _select_candidates(uncovered, radius, shift=(iteration + 0.5) / 3),
            "tile",
            n_uncovered,
        )
        centers.append(
            materialize(
                tiles.applyInArrow(select_centers, "point_id long, x double, y double")
            )
        )
        covered = join_within_distance(
            uncovered, centers[-1], radius, sparse="targets"
        ).select("point_id")
        uncovered, n_uncovered = materialize_with_count(
            uncovered.join(covered, "point_id", "anti")
        )
        if not n_uncovered:
            return reduce(DataFrame.union, centers)


def radius_cover(points: DataFrame, radius: float) -> DataFrame:
    """Return each ``point_id`` with its nearest ``center_point_id`` and the ``distance`` to it.

    The centers depend only on the ids and coordinates, not on input partitioning or row order.
    """
    check_distance(radius)
    points = select_valid_positions(points)
    locations = materialize(aggregate_by_location(points).drop("weight"))
    nearest = (
        join_within_distance(
            locations, cover_centers(locations, radius), radius, sparse="targets"
        )
        .groupBy("bin", *LOCATION_COLUMNS)
        .agg(F.min(struct("d2", "other_point_id")).alias("center"))
    )
    return salted_join(points, nearest.drop("bin"), LOCATION_COLUMNS).selectExpr(
        "point_id",
        "center.other_point_id AS center_point_id",
        "sqrt(center.d2) AS distance",
    )
