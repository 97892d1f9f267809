"""Coreset-based k-center clustering (Malkomes et al. 2015).

Points are bucketed by id, farthest-first traversal reduces each bucket to ``k`` centers, and a
second traversal over their union selects the final ``k``. The radius is at most four times the
optimum. Buckets are a logical column, so the result does not depend on the file layout.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
)

from tallygrid.operators.centers import Centers
from tallygrid.operators.outliers import flag_outliers
from tallygrid.operators.proximity import select_valid_positions
from tallygrid.operators.traversal import (
    POINT_COLUMNS,
    ShardedGroups,
    farthest_first,
    farthest_first_per_group,
)
from tallygrid.parameters import check_count
from tallygrid.plans.joins import SmallLookup
from tallygrid.plans.scratch import materialize, materialize_with_count


def balanced_bucket_count(n_points: int, k: int) -> int:
    """Return the bucket count that makes each bucket about the same size as the coreset."""
    return max(1, math.ceil(math.sqrt(n_points / k)))


def with_buckets(points: DataFrame, n_buckets: int | Column) -> DataFrame:
    """Add ``bucket``, computed as ``pmod(point_id, n_buckets)``."""
    check_count("n_buckets", n_buckets)
    return points.withColumn("bucket", pmod("point_id", lit(n_buckets)).cast("int"))


def _build_coreset(
    points: DataFrame, k: int, n_buckets: int | None, weighted: bool
) -> tuple[DataFrame, int]:
    """Return the coreset, including ``param_k``, and an upper bound on its row count."""
    check_count("k", k)
    n_points = None
    if n_buckets is None:
        n_points = select_valid_positions(points).count()
        n_buckets = balanced_bucket_count(n_points, k)
    bucketed = with_buckets(points, n_buckets).withColumn("param_k", lit(k))
    coreset = farthest_first_per_group(
        bucketed, ["bucket", "param_k"], n_points, weighted
    )
    return coreset, k * n_buckets


def build_coreset(points: DataFrame, k: int, n_buckets: int | None = None) -> DataFrame:
    """Return each bucket's centers as ``bucket, center_rank, point_id, x, y, weight``.

    ``n_buckets`` defaults to :func:`balanced_bucket_count`. The weights sum to the point count.
    """
    coreset, _ = _build_coreset(points, k, n_buckets, weighted=True)
    return coreset.select("bucket", "center_rank", *POINT_COLUMNS, "weight")


def compute_coreset_centers(
    points: DataFrame, k: int, n_buckets: int | None = None
) -> Centers:
    """Select the final centers ``center_rank, point_id, x, y`` for point assignment."""
    coreset, max_rows = _build_coreset(points, k, n_buckets, weighted=False)
    centers = farthest_first_per_group(coreset, ["param_k"], max_rows)
    return Centers(centers.select("center_rank", *POINT_COLUMNS), "center_rank")


def cluster_without_outliers(
    points: DataFrame, distance: float, max_neighbors: int, k: int
) -> DataFrame:
    """Remove exact outliers once, then return the inliers' centers with size and ``radius``."""
    flagged = flag_outliers(select_valid_positions(points), distance, max_neighbors)
    inliers = materialize(flagged.filter("NOT is_outlier").select(*POINT_COLUMNS))
    centers = compute_coreset_centers(inliers, k)
    return centers.describe(centers.assign(inliers), sqrt(F.max("d2")).alias("radius"))


def compute_covering_radius(points: DataFrame, centers: Centers) -> DataFrame:
    """Return one row with ``n_points`` and ``radius``, the maximum nearest-center distance."""
    assigned = centers.assign(points.select("x", "y"))
    return assigned.agg(count("*").alias("n_points"), sqrt(F.max("d2")).alias("radius"))


def extend_centers(points: DataFrame, centers: DataFrame, k: int) -> DataFrame:
    """Resume :func:`farthest_first` from existing centers and return only the new centers."""
    assigned = Centers(centers).assign(select_valid_positions(points))
    return farthest_first(assigned.fillna(math.inf, "d2"), k)


def _select_final_centers(
    coresets: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each group's final centers and a summary with ``coreset_size`` and ``n_centers``."""
    coresets, n_rows = materialize_with_count(coresets.select(*by, *POINT_COLUMNS))
    centers = materialize(farthest_first_per_group(coresets, by, n_rows, weighted=True))
    sizes = centers.groupBy(*by).agg(
        F.sum("weight").alias("coreset_size"), count("*").cast("int").alias("n_centers")
    )
    return centers, sizes


def run_radius_sweep(
    points: DataFrame, ks: Sequence[int], bucket_counts: Sequence[int]
) -> DataFrame:
    """Compute ``coreset_size``, ``n_centers`` and ``radius`` for each ``(param_k, param_l)``.

    A shorter traversal is a prefix of a longer one, so each bucket count needs only one traversal,
    using the largest ``k``. All radii are then computed in a single scan.
    """
    ks = sorted(set(ks))
    bucket_counts = sorted(set(bucket_counts))
    settings = list(product(ks, bucket_counts))
    for k, n_buckets in settings:
        check_count("k", k)
        check_count("n_buckets", n_buckets)
    by = ["param_k", "param_l"]
    replicated = points.select(
        *POINT_COLUMNS,
        lit(ks[-1]).alias("param_k"),
        explode(lit(bucket_counts)).alias("param_l"),
    )
    max_k_coresets = farthest_first_per_group(
        with_buckets(replicated, col("param_l")), [*by, "bucket"]
    )
    coresets = max_k_coresets.withColumn("param_k", explode(lit(ks))).filter(
        "center_rank <= param_k"
    )
    centers, sizes = _select_final_centers(coresets, by)

    distances = select_valid_positions(points)
    radius_exprs = []
    for k, n_buckets in settings:
        setting_centers = Centers(
            centers.filter(f"param_k = {k} AND param_l = {n_buckets}"), "center_rank"
        )
        d2_column = f"d2_{k}_{n_buckets}"
        distances = (
            setting_centers.assign(distances)
            .drop("center_rank")
            .withColumnRenamed("d2", d2_column)
        )
        radius_exprs.append(struct(lit(k), lit(n_buckets), sqrt(F.max(d2_column))))
    return (
        distances.select(inline(array(*radius_exprs)).alias(*by, "radius"))
        .join(sizes, by, "left")
        .select(*by, "coreset_size", "n_centers", "radius")
        .fillna(0, ["coreset_size", "n_centers"])
    )


def compute_radii_per_setting(
    points: DataFrame, settings: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``n_points, coreset_size, n_centers, radius`` for each ``(*by, param_k, param_l)``.

    Settings are joined to points on ``by``. Settings with no matching points are omitted.
    """
    group_keys = [*by, "param_k", "param_l"]
    replicated = SmallLookup(settings.select(*group_keys).distinct(), by).join(
        select_valid_positions(points, by)
    )
    coresets = farthest_first_per_group(
        with_buckets(replicated, col("param_l")), [*group_keys, "bucket"]
    )
    centers, sizes = _select_final_centers(coresets, group_keys)
    return (
        ShardedGroups(replicated, group_keys, replicated.groupBy(*group_keys).count())
        .coverage(centers)
        .groupBy(*group_keys)
        .agg(F.sum("weight").alias("n_points"), sqrt(F.max("max_d2")).alias("radius"))
        .join(sizes, group_keys)
        .select(*group_keys, "n_points", "coreset_size", "n_centers", "radius")
    )
