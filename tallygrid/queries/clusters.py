"""Queries that select cluster centers, assign points to them and evaluate the clusters."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.jobs.models import run_kcenter, run_kmeans
from tallygrid.jobs.point_reports import run_kcenter_outliers
from tallygrid.jobs.runs import run_kcenter_requests
from tallygrid.operators import (
    centers,
    cover,
    kcenter,
    kmeans,
    robust_kcenter,
    silhouette,
)
from tallygrid.operators.traversal import farthest_first
from tallygrid.plans.scratch import scratch_folder
from tallygrid.queries.outliers import DISTANCE, MAX_NEIGHBORS
from tallygrid.sources.tables import read_centers, read_points, read_table

# Default number of k-center clusters.
N_CENTERS = 50


def kcenter_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the raw point lines and report the radius and the grid outliers at that radius."""
    lines = read_table(spark, sf_dir, "point_lines")
    return run_kcenter_outliers(
        spark, lines, scratch_folder(spark), max_neighbors=10, k=N_CENTERS
    )


def kcenter_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the coreset size and radius for each requested dataset, ``k`` and bucket count."""
    runs = read_table(spark, sf_dir, "point_runs")
    return run_kcenter_requests(read_points(spark, sf_dir), runs, scratch_folder(spark))


def farthest_first_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 20 centers by exact farthest-first traversal, with the radius after each step."""
    return farthest_first(read_points(spark, sf_dir), k=20)


def point_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bucket each point is assigned to when building the coreset."""
    points = read_points(spark, sf_dir).select("point_id")
    return kcenter.with_buckets(
        points, kcenter.balanced_bucket_count(points.count(), N_CENTERS)
    )


def kcenter_coreset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each bucket's farthest-first centers, weighted by the number of assigned points."""
    return kcenter.build_coreset(read_points(spark, sf_dir), N_CENTERS)


def kcenter_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the centers selected from the coreset, with each cluster's size and radius."""
    return run_kcenter(read_points(spark, sf_dir), scratch_folder(spark), N_CENTERS)


def kcenter_radius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the maximum distance from any point to its nearest coreset-based center."""
    points = read_points(spark, sf_dir)
    return kcenter.compute_covering_radius(
        points, kcenter.compute_coreset_centers(points, N_CENTERS)
    )


def kcenter_radius_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clustering radius over a grid of three center counts and two bucket counts."""
    return kcenter.run_radius_sweep(
        read_points(spark, sf_dir), (10, 30, 100), (64, 256)
    )


def kcenter_extend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 15 more centers by farthest-first traversal, starting from the existing centers."""
    return kcenter.extend_centers(
        read_points(spark, sf_dir), read_centers(spark, sf_dir), k=15
    )


def kcenter_after_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove the exact outliers and cluster the remaining points."""
    points = read_points(spark, sf_dir)
    return kcenter.cluster_without_outliers(points, DISTANCE, MAX_NEIGHBORS, N_CENTERS)


def kcenter_with_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 20 centers with robust k-center, allowing up to 200 uncovered outliers."""
    return robust_kcenter.kcenter_with_outliers(
        read_points(spark, sf_dir), k=20, n_outliers=200
    )


def radius_cover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each point a representative within distance 2. Representatives are over 2 apart."""
    return cover.radius_cover(read_points(spark, sf_dir), radius=2.0)


def nearest_center(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point's nearest existing center and the distance to it."""
    assignments = centers.nearest_center(
        read_points(spark, sf_dir), read_centers(spark, sf_dir)
    )
    return assignments.select("point_id", "center_id", "distance")


def center_outlier_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each existing center's outlier count and its radius with and without outliers."""
    points = read_points(spark, sf_dir)
    existing_centers = read_centers(spark, sf_dir)
    return centers.center_outlier_profile(
        points, existing_centers, DISTANCE, MAX_NEIGHBORS
    ).drop("x", "y")


def cluster_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the silhouette score of each existing center's cluster."""
    return silhouette.cluster_silhouette(
        read_points(spark, sf_dir), read_centers(spark, sf_dir)
    )


def kmeans_refine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine the existing centers with 10 iterations of Lloyd's algorithm."""
    points = read_points(spark, sf_dir).drop("set_id")
    initial_centers = centers.Centers(read_centers(spark, sf_dir))
    return kmeans.compute_cluster_sse(
        points, kmeans.refine_centers(points, initial_centers, iterations=10)
    )


def kmeans_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit 20 k-means centers and return them with each cluster's size and sum of squared errors."""
    return run_kmeans(read_points(spark, sf_dir), scratch_folder(spark), k=20)
