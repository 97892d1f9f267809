"""k-means clustering, which minimizes the sum of squared errors (SSE)."""

from operator import itemgetter

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, row_number

from tallygrid.operators.centers import Centers
from tallygrid.operators.proximity import LOCATION_COLUMNS, select_valid_positions
from tallygrid.operators.traversal import farthest_first
from tallygrid.parameters import check_count
from tallygrid.plans.concurrency import run_concurrently
from tallygrid.plans.scratch import cached
from tallygrid.sources.tables import literal_table


def refine_centers(points: DataFrame, centers: Centers, iterations: int) -> Centers:
    """Refine centers with Lloyd's algorithm. Centers of empty clusters are left unchanged."""
    check_count("iterations", iterations, minimum=0)
    id_column = centers.id_column
    centroid_exprs = [
        coalesce(avg(axis), F.max(f"old_{axis}")).alias(axis)
        for axis in LOCATION_COLUMNS
    ]
    with cached(points):
        for _ in range(iterations):
            old_centers = centers.frame.selectExpr(
                id_column, "x AS old_x", "y AS old_y"
            )
            members = centers.assign(points).unionByName(
                old_centers, allowMissingColumns=True
            )
            centroids = members.groupBy(id_column).agg(
                *centroid_exprs, count("old_x").alias("is_center")
            )
            centers = Centers(
                centroids.filter("is_center = 1").drop("is_center"), id_column
            )
    return centers


def compute_cluster_sse(points: DataFrame, centers: Centers) -> DataFrame:
    """Return each center with its cluster's ``n_points`` and ``sse`` (sum of squared distances)."""
    return centers.describe(centers.assign(points), F.sum("d2").alias("sse")).fillna(
        0.0, "sse"
    )


def _init_centers_with_mllib(
    points: DataFrame, k: int, iterations: int, seed: int
) -> Centers:
    """Fit centers with MLlib, using k-means|| initialization followed by Lloyd's algorithm."""
    vectors = points.select(array_to_vector(array(*LOCATION_COLUMNS)).alias("features"))
    model = KMeans(k=k, maxIter=iterations, seed=seed).fit(vectors)
    distinct_centers = sorted({tuple(center) for center in model.clusterCenters()})
    rows = ((center_id, *center) for center_id, center in enumerate(distinct_centers))
    return Centers(
        literal_table(points.sparkSession, "center_id int, x double, y double", rows)
    )


def fit_kmeans(
    points: DataFrame, k: int, iterations: int = 10, seed: int = 0
) -> DataFrame:
    """Fit up to ``k`` centers ``cluster_no, x, y``, numbered from 1 by ascending ``x``, then ``y``.

    Tries two initializations and keeps the fit with the lower SSE. Farthest-first finds small,
    distant clusters; sampling works better when outliers would otherwise be chosen as centers.
    """
    points = select_valid_positions(points)

    def score_centers(centers: Centers) -> tuple[float, Centers]:
        return centers.assign(points).agg(F.sum("d2")).first()[0], centers

    with cached(points):
        initial_centers = Centers(farthest_first(points, k), "center_rank")
        n_centers, radius = initial_centers.frame.agg(
            count("*"), F.min("radius")
        ).first()
        fit_tasks = [
            lambda: score_centers(refine_centers(points, initial_centers, iterations))
        ]
        if k > 1 and radius:
            fit_tasks.append(
                lambda: score_centers(
                    _init_centers_with_mllib(points, k, iterations, seed)
                )
            )
        fits = run_concurrently(points.sparkSession, *fit_tasks)
    complete_fits = (fit for fit in fits if fit[1].frame.count() == n_centers)
    _, best_centers = min(complete_fits, key=itemgetter(0))
    cluster_number = row_number().over(Window.orderBy(*LOCATION_COLUMNS))
    return best_centers.frame.select(
        cluster_number.alias("cluster_no"), *LOCATION_COLUMNS
    )
