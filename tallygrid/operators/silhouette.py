"""Approximate silhouette scores without an all-pairs comparison.

Each cluster is aggregated on a log-polar grid around its centroid. A grid cell (patch) is small
relative to its distance from the centroid, and so to any mean distance it contributes to. This
keeps the relative error low even when a few distant points dominate a mean. The number of patches
grows only logarithmically with cluster size. Scores are then computed between patches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallygrid.functions.geometry import MIN_DISTANCE, squared_distance
from tallygrid.operators.centers import Centers
from tallygrid.operators.point_tree import PointTree
from tallygrid.operators.proximity import LOCATION_COLUMNS, select_valid_positions
from tallygrid.plans.joins import Lookup, SmallLookup, prefix_columns
from tallygrid.plans.scratch import materialize, self_contained
from tallygrid.settings import shuffle_partitions

# Patch width in radians, and its radial depth as a fraction of its distance from the centroid.
_PATCH_SIZE = 0.25


def _compute_moments(assigned: DataFrame, *keys: Column) -> DataFrame:
    """Compute each group's count ``n``, centroid, and mean squared distance to it (``spread``)."""
    return assigned.groupBy("center_id", *keys).agg(
        count("*").alias("n"),
        *(avg(axis).alias(axis) for axis in LOCATION_COLUMNS),
        (var_pop("x") + var_pop("y")).alias("spread"),
    )


def _aggregate_patches(assigned: DataFrame, clusters: DataFrame) -> DataFrame:
    # The innermost ring is no wider than a lower bound on the mean distance to the centroid.
    inner_radius = sqrt(col("other_spread") / col("other_n")) + MIN_DISTANCE
    ring = log1p(sqrt(squared_distance()) / inner_radius)
    sector = atan2(col("y") - col("other_y"), col("x") - col("other_x"))
    return _compute_moments(
        SmallLookup(prefix_columns(clusters, ["center_id"]), ["center_id"]).join(
            assigned
        ),
        floor(ring / _PATCH_SIZE).alias("ring"),
        floor(sector / _PATCH_SIZE).alias("sector"),
    )


def _find_candidate_clusters(patches: DataFrame, clusters: DataFrame) -> DataFrame:
    """Pair each patch with every ``other_center_id`` that may be its nearest neighboring cluster.

    The mean distance to a cluster is at least the distance to its centroid, and at most the root
    mean square distance.
    """
    tree = PointTree(
        clusters.selectExpr("center_id AS point_id", *LOCATION_COLUMNS, "1L AS weight")
    )
    is_other_cluster = col("other_point_id") != col("center_id")
    spreads = clusters.selectExpr(
        "center_id AS other_point_id", "spread AS other_spread"
    )
    bounded_patches = (
        tree.nearest(patches, 2)
        .filter(is_other_cluster)
        .join(spreads, "other_point_id")
        .groupBy(*patches.columns)
        .agg(F.min(col("d2") + col("other_spread")).alias("bound"))
    )
    candidates = tree.within(bounded_patches).filter(is_other_cluster)
    return candidates.select(
        *patches.columns, col("other_point_id").alias("other_center_id")
    )


@self_contained
def cluster_silhouette(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return ``center_id``, ``n_points`` and estimated mean ``silhouette`` per non-empty cluster.

    A point's score is ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the rest of its
    cluster and ``b`` the smallest mean distance to another cluster, or 0 if either is undefined.
    """
    assigned = materialize(
        Centers(centers).assign(select_valid_positions(points)).drop("d2")
    )
    clusters = materialize(_compute_moments(assigned))
    patches = materialize(_aggregate_patches(assigned, clusters))
    pairs = _find_candidate_clusters(patches, clusters).union(
        patches.withColumn("own", col("center_id"))
    )

    # Half of the spread is perpendicular to the line between two patches and adds to the distance.
    distance = sqrt(squared_distance() + (col("spread") + col("other_spread")) / 2)
    is_same_cluster = col("other_center_id") == col("center_id")
    mean_distances = (
        Lookup(prefix_columns(patches), ["other_center_id"])
        .join(
            pairs.repartition(
                shuffle_partitions(points.sparkSession), *LOCATION_COLUMNS
            )
        )
        .groupBy(*patches.columns, "other_center_id")
        .agg(
            try_divide(
                F.sum(distance * col("other_n")),
                F.sum("other_n") - is_same_cluster.cast("int"),
            ).alias("mean")
        )
    )
    a, b = (
        F.min(when(condition, col("mean")))
        for condition in (is_same_cluster, ~is_same_cluster)
    )
    return (
        mean_distances.groupBy(*patches.columns)
        .agg(coalesce(try_divide(b - a, greatest(a, b)), lit(0.0)).alias("score"))
        .groupBy("center_id")
        .agg(
            F.sum("n").alias("n_points"),
            (F.sum(col("score") * col("n")) / F.sum("n")).alias("silhouette"),
        )
    )
