"""Exact distance-based outlier detection.

A point's neighbors are all points within ``distance`` of it, including itself and coincident
points. It is an outlier if it has at most ``max_neighbors`` neighbors. Input rows must have a
unique ``point_id``; rows without valid ``x`` and ``y`` are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, first, lit, struct, when

from tallygrid.functions.geometry import MIN_DISTANCE, Length, with_clique_cells
from tallygrid.operators.proximity import (
    LOCATION_COLUMNS,
    aggregate_by_location,
    join_within_distance,
    select_valid_positions,
)
from tallygrid.parameters import check_count, check_outlier_rule
from tallygrid.plans.joins import salted_join
from tallygrid.plans.ordering import top_k_per_group
from tallygrid.plans.scratch import materialize

# When max_neighbors exceeds this value, it is worth pre-aggregating coincident points.
_SMALL_DUPLICATE_COUNT = 64


def find_outlier_candidates(
    points: DataFrame, distance: float, max_neighbors: int, by: Sequence[str] = ()
) -> DataFrame:
    """Drop points whose clique cell alone contains more than ``max_neighbors`` points.

    The result has at most ``max_neighbors`` points per cell. One extra point is enough to exclude
    a cell, so each task shuffles at most ``max_neighbors + 1`` points per cell. At distances small
    enough for rounding errors to matter, only coincident points are guaranteed to form a clique.
    """
    if distance < MIN_DISTANCE:
        points_with_cells = points
        cell_keys = [*LOCATION_COLUMNS, *by]
    else:
        points_with_cells = with_clique_cells(points, distance)
        cell_keys = ["i", "j", *by]
    return (
        top_k_per_group(points_with_cells, ["point_id"], max_neighbors + 1, cell_keys)
        .withColumn("in_cell", count("*").over(Window.partitionBy(*cell_keys)))
        .filter(col("in_cell") <= max_neighbors)
        .select(*points.columns)
    )


def count_neighbors(
    probes: DataFrame,
    points: DataFrame,
    distance: Length,
    by: Sequence[str] = (),
    also_within: Sequence[float] = (),
) -> DataFrame:
    """Add ``n_neighbors`` to ``probes``, a sparse subset of ``points``, using ``weight`` if present.

    If ``also_within`` is given, the ``n_within`` array counts how many of those neighbors lie
    within each of its distances.
    """
    weight = col("other_weight") if "weight" in points.columns else lit(1)
    group_keys = [*by, "point_id"]
    passthrough_columns = (
        first(name).alias(name) for name in probes.columns if name not in group_keys
    )
    counts = [F.sum(weight).alias("n_neighbors")]
    if also_within:
        weights_by_radius = (
            when(col("d2") <= radius * radius, weight).otherwise(0)
            for radius in also_within
        )
        counts.append(array(*map(F.sum, weights_by_radius)).alias("n_within"))
    return (
        join_within_distance(probes, points, distance, by, sparse="probes")
        .groupBy(*group_keys)
        .agg(*passthrough_columns, *counts)
    )


def find_exact_outliers(
    points: DataFrame, distance: float, max_neighbors: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``*by, point_id, x, y, n_neighbors`` for the outliers within each ``by`` group.

    Each point is compared with O(``max_neighbors``) candidates, so the cost is linear in the input
    size regardless of density.
    """
    check_outlier_rule(distance, max_neighbors, smallest=0)
    points = select_valid_positions(points, by)
    if max_neighbors <= _SMALL_DUPLICATE_COUNT:
        return _find_outliers(points, distance, max_neighbors, by)
    outlier_locations = _find_outliers(
        materialize(aggregate_by_location(points, by)), distance, max_neighbors, by
    )
    # A struct key makes the join null-safe; plain join keys would drop null groups.
    join_key = struct(*by, *LOCATION_COLUMNS).alias("place")
    outliers = salted_join(
        points.select("*", join_key),
        outlier_locations.select(join_key, "n_neighbors"),
        ["place"],
    )
    return outliers.drop("place")


def find_outlier_locations(
    locations: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Filter a materialized table of weighted locations to outliers and add ``n_neighbors``."""
    check_outlier_rule(distance, max_neighbors)
    return _find_outliers(locations, distance, max_neighbors, by=())


def _find_outliers(
    points: DataFrame, distance: float, max_neighbors: int, by: Sequence[str]
) -> DataFrame:
    candidates = find_outlier_candidates(points, distance, max_neighbors, by)
    neighbor_counts = count_neighbors(candidates, points, distance, by)
    return neighbor_counts.filter(col("n_neighbors") <= max_neighbors)


def flag_outliers(points: DataFrame, distance: float, max_neighbors: int) -> DataFrame:
    """Add ``is_outlier`` to every point."""
    outliers = find_exact_outliers(points, distance, max_neighbors).select(
        "point_id", "n_neighbors"
    )
    return points.join(outliers, "point_id", "left").select(
        *points.columns, col("n_neighbors").isNotNull().alias("is_outlier")
    )


def find_top_outliers(
    points: DataFrame,
    distance: float,
    max_neighbors: int,
    k: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank each group's ``k`` outliers with the fewest neighbors, breaking ties by ``point_id``."""
    check_count("k", k, minimum=0)
    outliers = find_exact_outliers(points, distance, max_neighbors, by)
    return top_k_per_group(outliers, ["n_neighbors", "point_id"], k, by)
