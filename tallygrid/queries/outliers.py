"""Density and outlier detection queries over stored points."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.geometry import is_valid_point
from tallygrid.jobs.models import run_anomaly_classifier
from tallygrid.jobs.point_reports import run_outlier_report
from tallygrid.jobs.runs import run_outlier_requests
from tallygrid.operators import (
    calibration,
    density,
    grid,
    isolation,
    learning,
    linkage,
    outliers,
    regions,
)
from tallygrid.operators.peeling import peel_outliers
from tallygrid.plans.scratch import scratch_folder
from tallygrid.sources.tables import read_points, read_table

# Default thresholds: an outlier has at most five points, including itself, within distance 1.
DISTANCE = 1.0
MAX_NEIGHBORS = 5

CANDIDATE_DISTANCES = (0.5, 1.0, 2.0, 4.0)


def outlier_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the outlier report from raw point lines: counts, top outliers and smallest cells."""
    lines = read_table(spark, sf_dir, "point_lines")
    return run_outlier_report(
        spark, lines, scratch_folder(spark), DISTANCE, MAX_NEIGHBORS, k=10
    )


def outlier_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact and grid outlier counts for each requested dataset, distance and threshold."""
    run_requests = read_table(spark, sf_dir, "point_runs")
    return run_outlier_requests(
        read_points(spark, sf_dir), run_requests, scratch_folder(spark)
    )


def cell_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the points in each non-empty grid cell."""
    return grid.cell_counts(read_points(spark, sf_dir), DISTANCE)


def cell_n3(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the points in each cell's 3x3 block, a lower bound on its points' neighbor counts."""
    return grid.block_counts(cell_counts(spark, sf_dir)).select(*grid.CELL_KEY, "n3")


def cell_n7(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the points in each cell's 7x7 block, an upper bound on its points' neighbor counts."""
    return grid.block_counts(cell_counts(spark, sf_dir)).select(*grid.CELL_KEY, "n7")


def cell_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each non-empty cell with its size, 3x3 and 7x7 block counts, and class."""
    return grid.classify_cells(cell_counts(spark, sf_dir), MAX_NEIGHBORS)


def cell_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point's cell and grid class: sure outlier, uncertain or inlier."""
    points = read_points(spark, sf_dir).drop("set_id")
    classified_points = grid.classify_points(points, DISTANCE, MAX_NEIGHBORS)
    return classified_points.select("point_id", *grid.CELL_KEY, "cell_class")


def smallest_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 non-empty cells with the fewest points."""
    return grid.smallest_cells(cell_counts(spark, sf_dir), k=10)


def approx_outlier_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sure outliers and uncertain points using the first two embedding dimensions."""
    points = read_table(spark, sf_dir, "embeddings").selectExpr(
        "double(get(embedding, 0)) AS x", "double(get(embedding, 1)) AS y"
    )
    return grid.grid_summary(
        points.filter(is_valid_point()), distance=0.04, max_neighbors=MAX_NEIGHBORS
    )


def exact_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every outlier with its exact neighbor count."""
    return outliers.find_exact_outliers(
        read_points(spark, sf_dir), DISTANCE, MAX_NEIGHBORS
    )


def exact_outlier_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact number of outliers."""
    return exact_outliers(spark, sf_dir).selectExpr("count(*) AS n_outliers")


def top_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each dataset's 100 outliers with the fewest neighbors within that dataset."""
    points = read_points(spark, sf_dir)
    ranked = outliers.find_top_outliers(
        points, distance=2.0, max_neighbors=10, k=100, by=["set_id"]
    )
    return ranked.select("set_id", "rank", "point_id", "x", "y", "n_neighbors")


def outlier_peeling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove outliers iteratively and return each removed point with its removal round."""
    return peel_outliers(read_points(spark, sf_dir), DISTANCE, MAX_NEIGHBORS)


def neighbor_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact neighbor count for each point."""
    points = read_points(spark, sf_dir).drop("set_id")
    return density.neighbor_counts(points, DISTANCE).select("point_id", "n_neighbors")


def neighbor_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of distinct locations close enough to be possible duplicate measurements."""
    return density.neighbor_pairs(read_points(spark, sf_dir), distance=0.25)


def local_density_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return points whose neighbor count is less than half the average among their neighbors."""
    return density.local_density_outliers(read_points(spark, sf_dir), DISTANCE)


def nearest_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point's five nearest neighbors, excluding itself, with no distance limit."""
    return isolation.nearest_neighbors(read_points(spark, sf_dir), k=5)


def knn_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 points farthest from their fifth nearest neighbor."""
    return isolation.knn_outliers(read_points(spark, sf_dir), MAX_NEIGHBORS, k=100)


def outlier_nearest_inlier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nearest inlier for each outlier."""
    return isolation.nearest_inliers(
        read_points(spark, sf_dir), DISTANCE, MAX_NEIGHBORS
    )


def distance_for_outlier_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distance thresholds for target outlier rates of 2%, 5%, 10% and 20%."""
    points = read_points(spark, sf_dir)
    return isolation.distances_for_outlier_rates(
        points, MAX_NEIGHBORS, percents=(2, 5, 10, 20)
    )


def dense_cell_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return connected components of adjacent dense cells, with their size and bounding box."""
    return regions.dense_cell_regions(
        read_points(spark, sf_dir), DISTANCE, MAX_NEIGHBORS
    )


def density_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster points with DBSCAN, labeling each as core, border or noise."""
    return regions.density_clusters(read_points(spark, sf_dir), DISTANCE, MAX_NEIGHBORS)


def single_linkage_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the locations' minimum spanning tree, which encodes the single-linkage hierarchy."""
    return linkage.single_linkage_tree(read_points(spark, sf_dir))


def grid_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the exact outliers in each grid class."""
    return calibration.grid_accuracy(
        read_points(spark, sf_dir), DISTANCE, MAX_NEIGHBORS
    )


def outlier_count_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the outlier count from the grid and a sample of its uncertain points."""
    return calibration.estimate_outlier_count(
        read_points(spark, sf_dir), DISTANCE, MAX_NEIGHBORS
    )


def outlier_parameter_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact and grid outlier counts for four distances and four neighbor thresholds."""
    points = read_points(spark, sf_dir)
    return calibration.sweep_outlier_parameters(
        points, CANDIDATE_DISTANCES, (3, 5, 10, 20)
    )


def outlier_parameter_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return train and test F1 scores on the labeled points for each distance and threshold."""
    points = read_points(spark, sf_dir)
    labels = read_table(spark, sf_dir, "point_reviews")
    return learning.fit_outlier_parameters(
        points, labels, CANDIDATE_DISTANCES, range(1, 16)
    )


def anomaly_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on the labeled points and predict each point's anomaly probability."""
    points = read_points(spark, sf_dir)
    labels = read_table(spark, sf_dir, "point_reviews")
    return run_anomaly_classifier(points, labels, scratch_folder(spark), DISTANCE)
