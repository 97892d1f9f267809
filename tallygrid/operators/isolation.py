"""Nearest-neighbor distances and outlier ranking without a fixed distance threshold.

A point's k-distance (the ``reach`` column) is the distance to its ``max_neighbors``-th nearest
neighbor, excluding itself. The point is an outlier exactly when the threshold is below its
k-distance. A cheap outlier test at a lower bound can therefore prune the candidates for the
largest k-distances before any nearest-neighbor search runs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, posexplode, sqrt, when

from tallygrid.functions.geometry import MIN_DISTANCE
from tallygrid.operators.outliers import flag_outliers, find_outlier_candidates
from tallygrid.operators.point_tree import PointTree
from tallygrid.operators.proximity import (
    LOCATION_COLUMNS,
    aggregate_by_location,
    select_valid_positions,
)
from tallygrid.operators.tiles import Tiles
from tallygrid.parameters import ParameterError, check_count
from tallygrid.plans.joins import salted_join
from tallygrid.plans.ordering import find_threshold_keys, top_k_per_group
from tallygrid.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    self_contained,
)
from tallygrid.sources.tables import literal_table

# Approximate number of candidates per requested outlier in the first search pass.
_CANDIDATES_PER_RESULT = 16


def _with_squared_k_distance(
    probes: DataFrame, tree: PointTree, max_neighbors: int
) -> DataFrame:
    """Add the squared k-distance ``d2`` to probes, which must be among the tree's targets."""
    return tree.nearest(probes, max_neighbors + 1).filter(
        col("covered") > max_neighbors
    )


@self_contained
def knn_outliers(points: DataFrame, max_neighbors: int, k: int) -> DataFrame:
    """Rank the ``k`` points with the largest k-distance (``reach``), breaking ties by ``point_id``.

    If the initial lower bound is too high, the ``k``-th largest k-distance found is a safe bound,
    so at most one more search is needed.
    """
    check_count("max_neighbors", max_neighbors)
    check_count("k", k)
    points = select_valid_positions(points)
    tree = PointTree(aggregate_by_location(points))

    def find_most_isolated(lower_bound: float) -> DataFrame:
        if lower_bound >= MIN_DISTANCE:
            candidates = find_outlier_candidates(points, lower_bound, max_neighbors)
            scored = _with_squared_k_distance(candidates, tree, max_neighbors)
        else:
            scored_locations = _with_squared_k_distance(
                tree.targets.select(*LOCATION_COLUMNS), tree, max_neighbors
            )
            scored = salted_join(points, scored_locations, LOCATION_COLUMNS)
        ranked = top_k_per_group(scored, [desc("d2"), "point_id"], k)
        return ranked.select(
            "rank", "point_id", *LOCATION_COLUMNS, sqrt("d2").alias("reach")
        )

    sparse_weights = tree.lonely_weights(max_neighbors + 1)
    eligible_levels = [
        level
        for level, weight in enumerate(sparse_weights)
        if weight >= _CANDIDATES_PER_RESULT * k
    ]
    if not eligible_levels:
        return find_most_isolated(0.0)
    lower_bound = tree.side(eligible_levels[0]) * math.sqrt(2)
    first_pass, metrics = materialize_with_metrics(
        find_most_isolated(lower_bound),
        count("*").alias("rows"),
        F.min("reach").alias("least"),
    )
    safe_bound = metrics["least"] if metrics["rows"] == k else 0.0
    return first_pass if safe_bound >= lower_bound else find_most_isolated(safe_bound)


@self_contained
def distances_for_outlier_rates(
    points: DataFrame, max_neighbors: int, percents: Sequence[int]
) -> DataFrame:
    """Find the smallest distance ``param_d`` whose outlier rate is at most each ``target_percent``.

    The distances are exact k-distance quantiles. Returns no rows if there are ``max_neighbors``
    points or fewer.
    """
    check_count("max_neighbors", max_neighbors)
    if not percents or not all(0 <= percent < 100 for percent in percents):
        raise ParameterError(f"percents must lie in [0, 100), got {percents!r}")
    tree = PointTree(aggregate_by_location(points))
    ranks = [tree.total_weight * percent // 100 + 1 for percent in percents]
    probes = tree.targets.selectExpr(*LOCATION_COLUMNS, "weight AS n")
    histogram = materialize(
        _with_squared_k_distance(probes, tree, max_neighbors)
        .groupBy((-sqrt("d2")).alias("descending"))
        .agg(F.sum("n").alias("n"))
    )
    quantiles = zip(
        percents, find_threshold_keys(histogram, "descending", col("n"), ranks)
    )
    rows = [
        (percent, abs(neg_distance))
        for percent, neg_distance in quantiles
        if neg_distance is not None
    ]
    return literal_table(
        points.sparkSession, "target_percent int, param_d double", rows
    )


@self_contained
def nearest_inliers(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Find each outlier's nearest inlier, returning ``point_id, inlier_id, distance``.

    Ties are broken by smallest id. ``inlier_id`` and ``distance`` are null if there are no inliers.
    """
    flagged = materialize(
        flag_outliers(select_valid_positions(points), distance, max_neighbors)
    )
    outliers = select_valid_positions(flagged.filter("is_outlier"))
    inlier_tree = PointTree(aggregate_by_location(flagged.filter("NOT is_outlier")))
    if not inlier_tree.total_weight:
        return outliers.selectExpr(
            "point_id", "bigint(NULL) inlier_id", "double(NULL) distance"
        )
    return inlier_tree.nearest(outliers, 1).selectExpr(
        "point_id", "other_point_id AS inlier_id", "sqrt(d2) AS distance"
    )


@self_contained
def _neighbor_lists(points: DataFrame, k: int) -> DataFrame:
    """Return one row per ``point_id``, with its ``k`` nearest neighbors in the ``others`` array."""
    points = select_valid_positions(points)
    is_dense_location = count("*").over(Window.partitionBy(*LOCATION_COLUMNS)) > k
    candidates, n_candidates = materialize_with_count(
        top_k_per_group(points, ["point_id"], k + 1, LOCATION_COLUMNS).withColumn(
            "is_pile", is_dense_location
        )
    )
    tiles = Tiles(
        candidates.withColumn("weight", when(col("point_id").isNotNull(), 1)),
        n_candidates,
    )
    neighbors = tiles.nearest(expr("rank = 1 OR NOT is_pile"), k + 1)
    dense_locations = neighbors.filter("is_pile").select(*LOCATION_COLUMNS, "nearest")
    sparse_points = neighbors.filter("NOT is_pile").select("point_id", "nearest")
    dense_points = salted_join(points, dense_locations, LOCATION_COLUMNS).select(
        sparse_points.columns
    )
    others = F.filter(
        "nearest", lambda neighbor: neighbor["other_point_id"] != col("point_id")
    )
    return sparse_points.union(dense_points).select(
        "point_id", F.slice(others, 1, k).alias("others")
    )


def nearest_neighbors(points: DataFrame, k: int) -> DataFrame:
    """Return ``point_id, rank, neighbor_id, distance`` for each point's ``k`` nearest neighbors.

    The point itself is excluded, and ties are broken by smallest id. Coincident points are
    neighbors at distance 0. A location with more than ``k`` points is searched once and
    contributes only its ``k + 1`` smallest ids as candidates.
    """
    check_count("k", k)
    return (
        _neighbor_lists(points, k)
        .select("point_id", posexplode("others"))
        .selectExpr(
            "point_id",
            "pos + 1 AS rank",
            "col.other_point_id AS neighbor_id",
            "sqrt(col.d2) AS distance",
        )
    )
