"""Tests for outlier operators on hand-verified points and on inputs that force their slow paths."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tallygrid.operators import calibration, density, grid, isolation, outliers, regions
from tallygrid.operators.components import connected_components
from tallygrid.operators.peeling import peel_outliers
from tallygrid.operators.point_tree import PointTree
from tallygrid.operators.proximity import AffectedRegion, aggregate_by_location
from tallygrid.parameters import ParameterError
from tallygrid.settings import BROADCAST_BYTES
from tests.comparison import frame, points, rows
from tests.examples import TINY_POINTS
from tests.guarantees import squared_distances


@pytest.fixture(scope="module")
def nested_clouds():
    """Nested clusters, each 100x tighter than the last, plus duplicates and distant outliers."""
    rng = np.random.default_rng(0)
    clusters = [rng.normal(7, scale, (700, 2)) for scale in (1, 0.01, 0.0001)]
    return np.vstack(
        [*clusters, np.full((300, 2), 8.0), rng.uniform(-1e5, 1e5, (40, 2))]
    )


def test_neighbor_counts_include_self_duplicates_and_boundary_points(spark):
    counts = (
        density.neighbor_counts(points(spark, TINY_POINTS), 1.0)
        .orderBy("point_id")
        .collect()
    )
    assert [row.n_neighbors for row in counts] == [
        6,
        6,
        6,
        6,
        6,
        6,
        1,
        2,
        2,
        1,
        3,
        3,
        3,
    ]


def test_counts_and_classifies_grid_cells(spark):
    assert rows(
        grid.classify_cells(grid.cell_counts(points(spark, TINY_POINTS), 1.0), 3)
    ) == [
        (-12, 19, 1, 1, 1, "sure"),
        (-3, -3, 1, 1, 6, "uncertain"),
        (0, 0, 5, 5, 7, "inlier"),
        (2, 0, 1, 1, 6, "uncertain"),
        (14, 14, 1, 1, 2, "sure"),
        (16, 14, 1, 1, 2, "sure"),
        (28, -9, 3, 3, 3, "sure"),
    ]
    assert rows(grid.grid_summary(points(spark, TINY_POINTS), 1.0, 3)) == [
        (13, 7, 6, 2)
    ]


def test_top_k_breaks_ties_by_id_and_by_cell(spark):
    top_df = outliers.find_top_outliers(points(spark, TINY_POINTS), 1.0, 3, k=3)
    assert rows(top_df.select("rank", "point_id")) == [(1, 6), (2, 9), (3, 7)]
    smallest_df = grid.smallest_cells(
        grid.cell_counts(points(spark, TINY_POINTS), 1.0), 3
    )
    assert rows(smallest_df.select("rank", "i", "j")) == [
        (1, -12, 19),
        (2, -3, -3),
        (3, 2, 0),
    ]


@pytest.mark.parametrize(("max_neighbors", "expected"), [(0, 0), (3, 7), (2000, 13)])
def test_outlier_threshold_is_inclusive(spark, max_neighbors, expected):
    assert (
        outliers.find_exact_outliers(
            points(spark, TINY_POINTS), 1.0, max_neighbors
        ).count()
        == expected
    )


@pytest.mark.parametrize(
    "rule",
    [(0.0, 3), (-1.0, 3), (float("nan"), 3), (float("inf"), 3), (1.0, -1), (1.0, 2.5)],
)
def test_rejects_invalid_outlier_parameters(spark, rule):
    with pytest.raises(ParameterError):
        outliers.find_exact_outliers(points(spark, TINY_POINTS), *rule)


def test_neighbor_counts_are_exact_in_dense_bins(cramped, nested_clouds):
    counts_df = density.neighbor_counts(points(cramped, nested_clouds), 1.0).orderBy(
        "point_id"
    )
    expected = (squared_distances(nested_clouds, nested_clouds) <= 1).sum(1)
    assert [row.n_neighbors for row in counts_df.collect()] == list(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000, 10_000_000])
def test_point_tree_finds_kth_neighbor_at_every_scale(
    spark, nested_clouds, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, broadcast_bytes)
    points_df = points(session, nested_clouds)
    nearest_df = (
        PointTree(aggregate_by_location(points_df))
        .nearest(points_df, 4)
        .filter("covered >= 4")
    )
    expected = np.sort(squared_distances(nested_clouds, nested_clouds))[:, 3]
    assert [row.d2 for row in nearest_df.orderBy("point_id").collect()] == list(
        expected
    )


@pytest.mark.parametrize("layout", ["scattered", "lattice"])
def test_knn_outliers_match_brute_force(spark, layout):
    positions = np.random.default_rng(1).standard_cauchy((1600, 2))
    if layout == "lattice":
        positions = np.indices((40, 40)).reshape(2, -1).T
    knn_distances = np.sqrt(np.sort(squared_distances(positions, positions))[:, 2])
    expected = np.argsort(-knn_distances, kind="stable")[:3]
    top_df = isolation.knn_outliers(points(spark, positions), max_neighbors=2, k=3)
    assert rows(top_df.select("rank", "point_id", "reach")) == [
        (rank, point_id, knn_distances[point_id])
        for rank, point_id in enumerate(expected, start=1)
    ]


def test_too_few_points_yield_no_knn_outliers_or_nearest_inliers(spark):
    points_df = points(spark, [(0, 0), (0, 0), (9, 9)])
    assert isolation.knn_outliers(points_df, max_neighbors=3, k=5).isEmpty()
    assert rows(isolation.nearest_inliers(points_df, 1.0, 3)) == [
        (n, None, None) for n in range(3)
    ]


def test_long_chain_is_peeled_from_both_ends_across_many_tiles(spark):
    n = 501
    chain_df = points(spark, [(0.7 * step - 100, 0.7 * step) for step in range(n)])
    expected = [
        (step, min(step + 1, n - step), 1 if step == n // 2 else 2) for step in range(n)
    ]
    assert rows(peel_outliers(chain_df, 1.0, 2)) == expected


def test_connected_components_handle_long_paths_with_permuted_ids(cramped):
    ids = np.random.default_rng(2).permutation(2000).tolist()
    edges = [
        (ids[n], ids[n + 1], 100 * n - 99_999, 0) for n in range(1999) if n != 1200
    ]
    edges_df = frame(cramped, "node long, other_node long, i long, j long", edges)
    expected = [
        (node, min(component))
        for component in (ids[:1201], ids[1201:])
        for node in component
    ]
    assert rows(connected_components(edges_df)) == sorted(expected)


def test_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    right_cluster = [(1.0, 0), *[(1.5, 0)] * 3]
    positions = [(0, 0), *right_cluster, *((-x, y) for x, y in right_cluster), (50, 50)]
    assert rows(regions.density_clusters(points(spark, positions), 1.0, 3)) == [
        (0, "border", 1),
        *((point_id, "core", 1) for point_id in range(1, 5)),
        *((point_id, "core", 5) for point_id in range(5, 9)),
        (9, "noise", None),
    ]


def test_affected_region_includes_nearby_points_and_excludes_distant_ones(spark):
    rng = np.random.default_rng(3)
    positions = rng.uniform(-30, 30, (3000, 2))
    changes = rng.uniform(-30, 30, (10, 2))
    affected_df = AffectedRegion(points(spark, changes), 1.5).filter(
        points(spark, positions)
    )
    distances = np.abs(positions[:, None] - changes).max(2).min(1)
    ids = {row.point_id for row in affected_df.collect()}
    assert (
        set(np.flatnonzero(distances <= 1.5))
        <= ids
        <= set(np.flatnonzero(distances <= 4.5))
    )


def test_estimates_outlier_count_by_sampling_uncertain_points(spark):
    positions = np.random.default_rng(4).uniform(0, 40, (3000, 2))
    n_outliers = ((squared_distances(positions, positions) <= 1).sum(1) <= 5).sum()
    points_df = points(spark, positions)
    row = calibration.estimate_outlier_count(points_df, 1.0, 5, sample_size=400).first()
    assert row.n_uncertain > 2000
    assert abs(row.est_outliers - n_outliers) <= 3 * row.n_uncertain / (2 * 400**0.5)


def test_duplicate_points_avoid_self_join_with_large_threshold(spark):
    n = 300_000
    duplicates_df = spark.range(n).selectExpr(
        "id AS point_id", "1L AS set_id", "0D AS x", "0D AS y"
    )
    runs_df = frame(
        spark,
        "set_id long, param_d double, param_m int",
        [(1, 1.0, n), (1, 2.0, n - 1)],
    )
    assert rows(
        calibration.outlier_counts(duplicates_df, runs_df, ["set_id"]).drop(
            *runs_df.columns
        )
    ) == [
        (n, 0, 0, 0),
        (n, n, n, 0),
    ]
    assert rows(
        outliers.find_exact_outliers(duplicates_df, 1.0, n)
        .groupBy("n_neighbors")
        .count()
    ) == [(n, n)]


def test_exact_outliers_at_distance_far_below_rounding_tolerance(spark):
    scale = 2.0**-40
    scaled_df = points(spark, np.array(TINY_POINTS) * scale)
    outliers_df = outliers.find_exact_outliers(scaled_df, scale, 3).select(
        "point_id", "n_neighbors"
    )
    assert rows(outliers_df) == [
        (6, 1),
        (7, 2),
        (8, 2),
        (9, 1),
        (10, 3),
        (11, 3),
        (12, 3),
    ]
    assert rows(grid.grid_summary(scaled_df, scale, 3)) == [(13, 7, 6, 2)]
    with pytest.raises(PySparkException, match="too small for x"):
        grid.grid_summary(points(spark, [(1e6, 0)]), scale, 3).collect()


def test_dense_cells_connect_through_non_extreme_points(cramped):
    cluster = np.random.default_rng(5).uniform(0.05, 0.2, (60, 2))
    corner = np.vstack([cluster, [(0.6, 0.05), (0.05, 0.6), (0.5, 0.5)]])
    for offset, n_clusters in [(1.7, 1), (1.72, 2)]:
        positions = np.vstack(
            [corner, offset + 0.4 - corner[:-1], [offset - corner[-1]]]
        )
        clusters_df = regions.density_clusters(points(cramped, positions), 1.0, 3)
        assert clusters_df.select("cluster_id").distinct().count() == n_clusters
