"""Test center selection: hand-checked cases, approximation bounds and partitioning independence."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallygrid.operators import kcenter
from tallygrid.operators.centers import Centers
from tallygrid.operators.cover import radius_cover
from tallygrid.operators.kmeans import fit_kmeans, refine_centers
from tallygrid.operators.robust_kcenter import kcenter_with_outliers
from tallygrid.operators.silhouette import cluster_silhouette
from tallygrid.operators.traversal import farthest_first
from tallygrid.parameters import ParameterError
from tallygrid.settings import LISTED_CENTERS
from tests import guarantees
from tests.comparison import assert_same_table, points, rows
from tests.examples import TINY_POINTS
from tests.guarantees import squared_distances


def collect_center_ids(centers_df):
    return [row.point_id for row in centers_df.orderBy("center_rank").collect()]


def make_centers(spark, positions):
    return points(spark, positions).withColumnRenamed("point_id", "center_id")


@pytest.mark.parametrize(
    ("k", "n_buckets", "ids", "radius"),
    [
        (3, 1, [0, 10, 9], 7.66941980),
        (3, 2, [0, 10, 9], 7.66941980),
        (4, 2, [0, 10, 9, 8], 1.41421356),
        (4, 100, [0, 10, 9, 8], 1.41421356),
        (20, 1, [0, 10, 9, 8, 6, 7, 5, 3, 1, 2], 0),
    ],
)
def test_coreset_centers_match_expected_ids_and_radius(
    spark, k, n_buckets, ids, radius
):
    points_df = points(spark, TINY_POINTS)
    centers = kcenter.compute_coreset_centers(points_df, k, n_buckets)
    assert collect_center_ids(centers.frame) == ids
    assert kcenter.compute_covering_radius(
        points_df, centers
    ).first().radius == pytest.approx(radius)


@pytest.mark.parametrize(("k", "n_buckets"), [(0, 1), (3, 0), (2.0, 1)])
def test_coreset_rejects_invalid_sizes(spark, k, n_buckets):
    with pytest.raises(ParameterError):
        kcenter.build_coreset(points(spark, TINY_POINTS), k, n_buckets)


def test_radii_are_within_approximation_bounds(spark):
    positions = np.random.default_rng(0).normal(0, 1, (24, 2))
    d2 = squared_distances(positions, positions)
    optimal_radius = (
        min(d2[:, center_ids].min(1).max() for center_ids in combinations(range(24), 3))
        ** 0.5
    )
    points_df = points(spark, positions)
    assert (
        farthest_first(points_df, 3).agg(F.min("radius")).first()[0]
        <= 2 * optimal_radius
    )
    coreset_radius_df = kcenter.compute_covering_radius(
        points_df, kcenter.compute_coreset_centers(points_df, 3, 4)
    )
    assert coreset_radius_df.first().radius <= 4 * optimal_radius


@pytest.mark.parametrize("layout", ["uniform", "lattice"])
def test_distributed_traversal_matches_sequential(cramped, layout):
    rng = np.random.default_rng(1)
    positions = (
        rng.random((3000, 2)) if layout == "uniform" else rng.integers(0, 9, (3000, 2))
    )
    centers_df = farthest_first(points(cramped, positions).repartition(3), 12)
    assert collect_center_ids(centers_df) == guarantees.farthest_first(positions, 12)


def test_coreset_is_unchanged_when_bucket_exceeds_task_limit(spark, cramped):
    def build_skewed_coreset(session):
        points_df = points(session, np.random.default_rng(2).random((900, 2)))
        skewed_id = expr("if(point_id < 300, point_id, point_id * 5)")
        return kcenter.build_coreset(points_df.withColumn("point_id", skewed_id), 6, 5)

    assert_same_table(build_skewed_coreset(cramped), build_skewed_coreset(spark))


def test_assignments_are_unchanged_when_centers_exceed_broadcast_limit(spark):
    constrained_session = spark.newSession()
    constrained_session.conf.set(LISTED_CENTERS.key, 100)
    rng = np.random.default_rng(3)
    positions = rng.integers(-99, 99, (500, 2))
    centers = rng.integers(-40, 40, (900, 2))

    def assign_points(session):
        return Centers(make_centers(session, centers)).assign(
            points(session, positions)
        )

    nearest_ids = squared_distances(positions, centers).argmin(1)
    assert rows(assign_points(spark).select("point_id", "center_id")) == list(
        enumerate(nearest_ids)
    )
    assert_same_table(assign_points(constrained_session), assign_points(spark))


def test_operators_handle_empty_centers(spark):
    points_df = points(spark, TINY_POINTS)
    empty_centers_df = make_centers(spark, [])
    assert rows(
        Centers(empty_centers_df).assign(points_df).select("center_id", "d2").distinct()
    ) == [(None, None)]
    assert collect_center_ids(
        kcenter.extend_centers(points_df, empty_centers_df, 3)
    ) == [0, 10, 9]
    assert refine_centers(points_df, Centers(empty_centers_df), 1).frame.isEmpty()
    assert cluster_silhouette(points_df, empty_centers_df).isEmpty()


def test_single_cluster_has_zero_silhouette(spark):
    scores_df = cluster_silhouette(
        points(spark, TINY_POINTS), make_centers(spark, [(0, 0)])
    )
    assert rows(scores_df) == [(0, 13, 0)]


def test_kmeans_uses_no_more_centers_than_locations(spark):
    points_df = points(spark, [(5, 1), (5, 1), (-2, 3)])
    assert rows(fit_kmeans(points_df, 4)) == [(1, -2, 3), (2, 5, 1)]


def test_robust_kcenter_does_not_select_outliers_as_centers(spark):
    rng = np.random.default_rng(4)
    blobs = [rng.uniform(-1, 1, (200, 2)) + 100 * n for n in range(3)]
    points_df = points(spark, np.vstack([*blobs, rng.uniform(1e4, 1e5, (10, 2))]))
    clusters = kcenter_with_outliers(points_df, k=3, n_outliers=10).collect()
    assert [cluster.n_points for cluster in clusters] == [200] * 3
    assert max(cluster.radius for cluster in clusters) < 3


def test_radius_cover_is_independent_of_partitioning_and_limits(spark, cramped):
    positions = np.random.default_rng(5).uniform(-12, 12, (3000, 2))
    assert_same_table(
        radius_cover(points(spark, positions), 0.3),
        radius_cover(points(cramped, positions).repartition(5, "x"), 0.3),
    )


def test_robust_kcenter_recovers_tight_clusters_with_many_outliers(spark):
    rng = np.random.default_rng(6)
    blobs = [rng.uniform(-0.7, 0.7, (2000, 2)) + 300 * n for n in range(4)]
    points_df = points(spark, np.vstack([*blobs, rng.uniform(-1e5, 1e5, (3000, 2))]))
    clusters = kcenter_with_outliers(points_df, k=4, n_outliers=3000).collect()
    assert [cluster.n_points for cluster in clusters] == [2000] * 4
    assert max(cluster.radius for cluster in clusters) < 2
