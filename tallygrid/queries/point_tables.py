"""Queries that load, profile, update and export point tables."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.jobs.point_editing import GridStore, PointStore
from tallygrid.jobs.point_loading import PointLoader, export_clean_points
from tallygrid.operators.calibration import profile_point_sets
from tallygrid.operators.edits import outlier_changes
from tallygrid.plans.scratch import scratch_folder
from tallygrid.queries.outliers import DISTANCE, MAX_NEIGHBORS
from tallygrid.sources.tables import read_points, read_table


def _build_edited_store(spark: SparkSession, sf_dir: str) -> PointStore:
    store = PointStore(spark, scratch_folder(spark))
    store.initialize(read_table(spark, sf_dir, "points"))
    store.merge(read_table(spark, sf_dir, "point_edits"))
    return store


def point_text_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load or quarantine each raw point line and return its parse status."""
    loader = PointLoader(spark, scratch_folder(spark))
    loader.load_lines(read_table(spark, sf_dir, "point_lines"))
    return loader.verdicts()


def point_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of usable points, coincident ones included."""
    return read_points(spark, sf_dir).selectExpr("count(*) AS n_points")


def point_set_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each dataset: valid points, distinct locations, max points per location and bounds."""
    return profile_point_sets(read_table(spark, sf_dir, "points"), by=["set_id"])


def clean_points_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each dataset to point files without outliers and return reconciliation counts."""
    raw_points = read_table(spark, sf_dir, "points")
    return export_clean_points(
        raw_points, scratch_folder(spark), DISTANCE, MAX_NEIGHBORS
    )


def point_edits_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored points after merging the change log of inserts, updates and deletes."""
    return _build_edited_store(spark, sf_dir).read()


def cell_changes_after_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored grid summary and return the cells whose size or class changed."""
    return GridStore(
        _build_edited_store(spark, sf_dir), DISTANCE, MAX_NEIGHBORS
    ).refresh()


def outlier_changes_after_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return points whose outlier status changes after the edits, including unedited points."""
    edits = read_table(spark, sf_dir, "point_edits")
    return outlier_changes(read_points(spark, sf_dir), edits, DISTANCE, MAX_NEIGHBORS)
