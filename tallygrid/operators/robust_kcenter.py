"""k-center clustering with outliers: up to a given number of points may be left uncovered.

For a candidate radius, the greedy cover of Charikar et al. (2001) selects the disk with the most
uncovered weight ``k`` times. Here many radii are evaluated in parallel, each on a weighted coreset
with one point per grid cell, and all disk weights are computed with a binned join. Selecting a disk
only affects nearby disks, so all centers are among the top O(``k``) disks by weight, and only those
are gathered into one task. There is no limit on coreset size or on the number of outliers.

The radius is a constant-factor approximation of the optimum: a factor of three from the greedy
cover, times the error from the spacing of the candidate radii and the cell size.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    exp,
    explode,
    floor,
    hypot,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from tallygrid.functions.arrays import (
    get_coordinates,
    find_nearest_centers,
    squared_norms,
    with_columns,
)
from tallygrid.functions.geometry import (
    ROUNDING_TOLERANCE,
    Length,
    bounding_box_aggs,
    squared_distance,
)
from tallygrid.operators.centers import Centers
from tallygrid.operators.grid import CELL_KEY, join_neighbor_cells
from tallygrid.operators.proximity import LOCATION_COLUMNS, aggregate_by_location
from tallygrid.operators.traversal import POINT_COLUMNS
from tallygrid.parameters import check_count
from tallygrid.plans.grouping import repartition_and_group
from tallygrid.plans.ordering import (
    find_threshold_keys,
    top_k_per_group,
    cumulative_window,
)
from tallygrid.plans.scratch import (
    materialize,
    materialize_with_metrics,
    self_contained,
)
from tallygrid.sources.tables import literal_table

# Disk radius, measured in coreset cell widths.
_DISK_CELLS = 3

# Radius multiples that a selected disk marks as covered. 3 gives the guarantee; 1 often does better.
_CLEARANCES = (1, 3)
_MAX_DISKS_CHANGED_PER_CENTER = (2 * (max(_CLEARANCES) + 1) * _DISK_CELLS + 1) ** 2

# Each pass evaluates _N_RADII candidate radii, decreasing geometrically by _RADIUS_RATIO.
_N_RADII = 16
_RADIUS_RATIO = 2 ** (1 / 3)
_RADIUS_SPAN = _RADIUS_RATIO ** (_N_RADII - 1)

# Cover radii are compared in log-scale buckets about 1% wide.
_STEPS_PER_LOG = 50

_COVERS_SCHEMA = "point_id long, x double, y double, center_rank int, cover int"


def _build_grid_coreset(
    weighted: DataFrame, cell_size: Length, by: Sequence[str] = ()
) -> DataFrame:
    """Return the point nearest the center of each cell ``i, j``, with the cell's total ``weight``."""
    x, y = (col(axis) / cell_size for axis in LOCATION_COLUMNS)
    center_distance = hypot(x - floor(x) - 0.5, y - floor(y) - 0.5)
    return (
        weighted.groupBy(*by, floor(x).alias("i"), floor(y).alias("j"))
        .agg(
            F.sum("weight").alias("weight"),
            F.min(struct(center_distance, *POINT_COLUMNS)).alias("chosen"),
        )
        .select(*by, *CELL_KEY, "weight", *(f"chosen.{name}" for name in POINT_COLUMNS))
    )


def _build_greedy_covers(disks: pa.Table, k: int) -> pa.Table:
    """Build one greedy cover per clearance from one radius's top disks and the cells they contain."""
    disks = disks.sort_by("point_id")
    x, y = get_coordinates(disks)
    radius_sq = disks["radius"][0].as_py() ** 2
    covers = []
    for clearance_idx, clearance in enumerate(_CLEARANCES):
        uncovered_weights = disks["weight"].to_numpy().copy()
        gains = np.where(
            disks["is_heavy"].to_numpy(), disks["disk_weight"].to_numpy(), 0
        )
        center_indices = []
        while len(center_indices) < k and gains[best_idx := gains.argmax()] > 0:
            center_indices.append(best_idx)
            d2 = squared_norms(x - x[best_idx], y - y[best_idx])
            covered = np.flatnonzero(d2 <= clearance**2 * radius_sq)
            affected = np.flatnonzero(d2 <= (clearance + 1) ** 2 * radius_sq)
            pairwise_d2 = squared_norms(
                x[affected, None] - x[covered], y[affected, None] - y[covered]
            )
            gains[affected] -= (pairwise_d2 <= radius_sq) @ uncovered_weights[covered]
            uncovered_weights[covered] = gains[best_idx] = 0
        cover_id = disks["guess"][0].as_py() * len(_CLEARANCES) + clearance_idx
        ranks = np.arange(1, len(center_indices) + 1, dtype=np.int32)
        centers = disks.select(POINT_COLUMNS).take(center_indices)
        covers.append(
            with_columns(
                centers, center_rank=ranks, cover=np.full_like(ranks, cover_id)
            )
        )
    return pa.concat_tables(covers)


def _build_candidate_covers(coreset: DataFrame, k: int, max_radius: float) -> pa.Table:
    """Build a ``cover`` of at most ``k`` centers for each combination of radius and clearance."""
    by = ["guess"]
    radius = max_radius / F.pow(_RADIUS_RATIO, "guess")
    replicated = coreset.withColumn("guess", explode(lit(list(range(_N_RADII)))))
    cells = _build_grid_coreset(replicated, radius / _DISK_CELLS, by).withColumn(
        "radius", radius
    )
    disks = materialize(
        join_neighbor_cells(cells, cells, _DISK_CELLS, by)
        .filter(squared_distance() <= col("radius") * col("radius"))
        .groupBy("tile", *cells.columns)
        .agg(F.sum("other_weight").alias("disk_weight"))
        .drop("tile")
    )
    order = [desc("disk_weight"), "point_id"]
    top_disks = top_k_per_group(
        disks, order, k * _MAX_DISKS_CHANGED_PER_CENTER, by
    ).select(*by, *CELL_KEY)
    nearby_disks = (
        join_neighbor_cells(disks, top_disks, _DISK_CELLS, by)
        .groupBy("tile", *disks.columns)
        .agg((F.min("steps") == 0).alias("is_heavy"))
    )
    return (
        repartition_and_group(nearby_disks, by)
        .applyInArrow(lambda group: _build_greedy_covers(group, k), _COVERS_SCHEMA)
        .toArrow()
    )


def _select_best_cover(
    coreset: DataFrame, covers: pa.Table, n_outliers: int
) -> tuple[float, pa.Table]:
    """Return the smallest coreset radius and its cover, ignoring the farthest ``n_outliers`` weight."""
    cover_ids = covers["cover"].to_numpy()
    covers_by_id = {
        cover_id: covers.take(np.flatnonzero(cover_ids == cover_id))
        for cover_id in np.unique(cover_ids)
    }

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cover_id, centers in covers_by_id.items():
                _, d2 = find_nearest_centers(*get_coordinates(batch), centers)
                columns = [np.full(len(batch), cover_id), d2, batch["weight"]]
                yield pa.record_batch(columns, ["cover", "d2", "weight"])

    rounded_radius = exp(ceil(log("d2") * _STEPS_PER_LOG) / (2 * _STEPS_PER_LOG))
    cumulative_weight = F.sum("weight").over(
        cumulative_window([desc("radius")], ["cover"])
    )
    cover_id, radius = (
        coreset.mapInArrow(compute_distances, "cover int, d2 double, weight long")
        .groupBy("cover", coalesce(rounded_radius, lit(0.0)).alias("radius"))
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "radius", when(cumulative_weight > n_outliers, col("radius")).otherwise(0.0)
        )
        .groupBy("cover")
        .agg(F.max("radius").alias("radius"))
        .orderBy("radius", "cover")
        .first()
    )
    return radius, covers_by_id[cover_id]


def _choose_centers(
    weighted: DataFrame, diameter: float, k: int, n_outliers: int
) -> pa.Table:
    """Refine the best cover until its radius is well above the pass's smallest candidate radius."""
    upper_bound = max(diameter, ROUNDING_TOLERANCE)
    best_cover = None
    while True:
        cell_size = upper_bound / (_RADIUS_SPAN * 2 * _DISK_CELLS)
        coreset = materialize(_build_grid_coreset(weighted, cell_size).drop(*CELL_KEY))
        radius, cover = _select_best_cover(
            coreset, _build_candidate_covers(coreset, k, upper_bound), n_outliers
        )
        radius += cell_size * math.sqrt(2)
        if best_cover is None or radius < upper_bound:
            best_cover = cover
        if not ROUNDING_TOLERANCE < radius < upper_bound / 4:
            return best_cover
        upper_bound = radius


@self_contained
def kcenter_with_outliers(points: DataFrame, k: int, n_outliers: int) -> DataFrame:
    """Return up to ``k`` centers ``center_rank, point_id, x, y``, with statistics over all points.

    ``n_points`` and ``radius`` describe a center's covered points. ``n_uncovered`` counts the
    outliers assigned to it, where the outliers are the at most ``n_outliers`` farthest points overall.
    """
    check_count("k", k)
    check_count("n_outliers", n_outliers, minimum=0)
    weighted, (min_x, max_x, min_y, max_y) = materialize_with_metrics(
        aggregate_by_location(points), *bounding_box_aggs()
    )
    if min_x is None:
        centers_df = literal_table(points.sparkSession, _COVERS_SCHEMA, [])
    else:
        best_cover = _choose_centers(
            weighted, math.hypot(max_x - min_x, max_y - min_y), k, n_outliers
        )
        centers_df = points.sparkSession.createDataFrame(best_cover)

    centers = Centers(centers_df.select("center_rank", *POINT_COLUMNS), "center_rank")
    assignments = materialize(
        centers.assign(weighted).withColumn("nearness", -col("d2"))
    )
    (nearness_threshold,) = find_threshold_keys(
        assignments, "nearness", col("weight"), [n_outliers + 1]
    )
    is_covered = col("nearness") >= (nearness_threshold or 0.0)
    cluster_stats = assignments.groupBy("center_rank").agg(
        F.sum(when(is_covered, col("weight"))).alias("n_points"),
        sqrt(F.max(when(is_covered, col("d2")))).alias("radius"),
        F.sum(when(is_covered, 0).otherwise(col("weight"))).alias("n_uncovered"),
    )
    return centers.frame.join(cluster_stats, "center_rank")
