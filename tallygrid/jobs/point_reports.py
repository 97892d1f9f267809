"""Outlier report jobs for point files, using either a given distance or the clustering radius."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallygrid.operators import grid
from tallygrid.operators.centers import Centers
from tallygrid.operators.kcenter import compute_coreset_centers, compute_covering_radius
from tallygrid.operators.outliers import find_exact_outliers
from tallygrid.parameters import check_count, check_outlier_rule
from tallygrid.plans.ordering import top_k_per_group
from tallygrid.plans.scratch import materialize, scratch_scope
from tallygrid.sources.point_files import (
    select_valid_points,
    load_point_lines,
    select_rejected_lines,
)
from tallygrid.sources.stores import VersionedOutput

_REPORT_SCHEMA = "section string, rank int, x double, y double, i long, j long, n long"


class ZeroRadiusError(ValueError):
    """Raised when every point coincides with a center, so the radius cannot size a grid."""


def build_outlier_report(
    points: DataFrame, distance: float, max_neighbors: int, k: int, exact: bool = True
) -> DataFrame:
    """Build the outlier report as ``section, rank, x, y, i, j, n`` rows; unused columns are null.

    The ``points``, ``sure``, ``uncertain`` and ``outliers`` sections each have one row with a count.
    ``small_cell`` lists the ``k`` smallest cells, and ``top_outlier`` lists the ``k`` outliers with
    the fewest neighbors. If ``exact`` is false, ``outliers`` and ``top_outlier`` are omitted.
    """
    cells = grid.cell_counts(points, distance)
    summary = grid.summarize_classes(grid.classify_cells(cells, max_neighbors))
    stack_args = "'points', n_points, 'sure', n_sure, 'uncertain', n_uncertain"
    sections = [
        summary.selectExpr(f"stack(3, {stack_args}) AS (section, n)", "1 AS rank"),
        grid.smallest_cells(cells, k).selectExpr(
            "'small_cell' AS section", "*", "size AS n"
        ),
    ]
    if exact:
        outliers = materialize(find_exact_outliers(points, distance, max_neighbors))
        top_outliers = top_k_per_group(outliers, ["n_neighbors", "x", "y"], k)
        sections += [
            outliers.selectExpr("'outliers' AS section", "1 AS rank", "count(*) AS n"),
            top_outliers.selectExpr(
                "'top_outlier' AS section", "*", "n_neighbors AS n"
            ),
        ]
    schema = StructType.fromDDL(_REPORT_SCHEMA)
    return reduce(DataFrame.union, (section.to(schema) for section in sections))


def run_outlier_report(
    spark: SparkSession,
    source: str | DataFrame,
    output_path: str,
    distance: float,
    max_neighbors: int,
    k: int,
    partitions: int | None = None,
    exact: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Report exact and grid-based outliers for point files or a DataFrame of their lines.

    Publishes ``report`` and ``rejected`` under ``output_path`` and returns the report.
    ``partitions`` sets the partition count for the points and does not affect the result.
    """
    check_outlier_rule(distance, max_neighbors, smallest=0)
    check_count("k", k, minimum=0)
    if partitions is not None:
        check_count("partitions", partitions)
    output = VersionedOutput(spark, output_path)
    with scratch_scope(spark):
        lines = load_point_lines(spark, source, strict)
        points = select_valid_points(lines)
        if partitions is not None:
            points = points.repartition(partitions, "point_id")
        report = build_outlier_report(points, distance, max_neighbors, k, exact)
        output.write(report=report, rejected=select_rejected_lines(lines))
    return output.read("report")


def count_outliers_at_radius(
    points: DataFrame, centers: Centers, max_neighbors: int
) -> DataFrame:
    """Return one ``n_points, radius, n_sure, n_uncertain`` row; radius is null for empty input."""
    radius = compute_covering_radius(points, centers).first().radius
    if radius == 0:
        raise ZeroRadiusError("the clustering radius is zero; choose fewer centers")
    return grid.grid_summary(points, radius or 1.0, max_neighbors).select(
        "n_points", lit(radius).cast("double").alias("radius"), "n_sure", "n_uncertain"
    )


def run_kcenter_outliers(
    spark: SparkSession,
    source: str | DataFrame,
    output_path: str,
    max_neighbors: int,
    k: int,
    buckets: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cluster point files around ``k`` centers, then count grid outliers at the clustering radius.

    Publishes ``centers``, ``report`` and ``rejected`` under ``output_path`` and returns the report.
    """
    check_count("max_neighbors", max_neighbors, minimum=0)
    check_count("k", k)
    if buckets is not None:
        check_count("buckets", buckets)
    output = VersionedOutput(spark, output_path)
    with scratch_scope(spark):
        lines = load_point_lines(spark, source, strict)
        points = select_valid_points(lines)
        centers = compute_coreset_centers(points, k, buckets)
        report = count_outliers_at_radius(points, centers, max_neighbors)
        output.write(
            centers=centers.frame, report=report, rejected=select_rejected_lines(lines)
        )
    return output.read("report")
