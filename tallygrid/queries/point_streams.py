"""Queries that replay ``point_arrivals`` through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.plans.scratch import scratch_folder
from tallygrid.queries.clusters import N_CENTERS
from tallygrid.queries.outliers import DISTANCE, MAX_NEIGHBORS
from tallygrid.sources.feeds import stream_table
from tallygrid.sources.tables import read_points
from tallygrid.streaming import cells, centers, outliers


def _read_point_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_table(spark, sf_dir, "point_arrivals")


def stream_cell_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the combined count of stored and streamed points in each cell."""
    job = cells.CellCounts(
        spark, scratch_folder(spark), read_points(spark, sf_dir), DISTANCE
    )
    return job.run(_read_point_stream(spark, sf_dir))


def stream_hot_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find coarse cells with at least 0.4% of the streamed points, using a 500-counter sketch."""
    job = cells.HotCells(
        spark, scratch_folder(spark), distance=10.0, phi=0.004, epsilon=0.002
    )
    return job.run(_read_point_stream(spark, sf_dir))


def stream_grid_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sure outliers and uncertain points among all points streamed as of each hour."""
    job = cells.HourlyGridOutliers(
        spark, scratch_folder(spark), DISTANCE, MAX_NEIGHBORS
    )
    return job.run(_read_point_stream(spark, sf_dir))


def stream_point_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each streamed point as an outlier or inlier relative to the stored points."""
    points = read_points(spark, sf_dir)
    job = outliers.PointScoring(
        spark, scratch_folder(spark), points, DISTANCE, MAX_NEIGHBORS
    )
    return job.run(_read_point_stream(spark, sf_dir))


def stream_window_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect outliers, counting only neighbors within one hour of each point's event time."""
    job = outliers.WindowOutliers(
        spark, scratch_folder(spark), DISTANCE, MAX_NEIGHBORS, window_minutes=60
    )
    return job.run(_read_point_stream(spark, sf_dir))


def stream_outlier_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for points that were outliers on arrival, with raised and cleared times."""
    job = outliers.OutlierAlerts(spark, scratch_folder(spark), DISTANCE, MAX_NEIGHBORS)
    return job.run(_read_point_stream(spark, sf_dir))


def stream_kcenter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run streaming k-center clustering with 20 centers, using a fixed-size summary."""
    return centers.StreamingKCenter(spark, scratch_folder(spark), k=20).run(
        _read_point_stream(spark, sf_dir)
    )


def stream_center_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the streamed points assigned to each baseline cluster and those outside its radius."""
    job = centers.CenterDrift(
        spark, scratch_folder(spark), read_points(spark, sf_dir), N_CENTERS
    )
    return job.run(_read_point_stream(spark, sf_dir))
