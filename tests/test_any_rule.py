"""Compare outlier operators with brute force at extreme distances and thresholds.

The lattice spacing divides the distance, so many pairs lie exactly on the boundary or miss it by
a rounding error. The points are offset far from the origin, where those errors are largest.
"""

import numpy as np
import pytest

from tallygrid.operators import density, grid, outliers
from tallygrid.operators.peeling import peel_outliers
from tallygrid.operators.regions import density_clusters
from tests.comparison import points, rows
from tests.guarantees import squared_distances


def expected_peeled_ids(is_neighbor, max_neighbors):
    remaining = np.ones(len(is_neighbor), dtype=bool)
    removed = []
    for iteration in range(1, len(is_neighbor) + 1):
        counts = is_neighbor[:, remaining].sum(1)
        outlier_ids = np.flatnonzero(remaining & (counts <= max_neighbors))
        removed += [(point_id, iteration, counts[point_id]) for point_id in outlier_ids]
        remaining[outlier_ids] = False
    return sorted(removed)


def expected_cluster_ids(is_neighbor, max_neighbors):
    n = len(is_neighbor)
    is_core_neighbor = is_neighbor & (is_neighbor.sum(1) > max_neighbors)
    labels = np.arange(n)
    while not np.array_equal(
        new_labels := np.where(is_core_neighbor, labels, n).min(1), labels
    ):
        labels = new_labels
    return [
        (point_id, None if label == n else label)
        for point_id, label in enumerate(labels)
    ]


def check_rule(spark, distance, max_neighbors, offset):
    steps = np.rint(np.random.default_rng(max_neighbors).normal(0, 14, (500, 2)))
    positions = offset + steps * (distance / 5)
    is_neighbor = squared_distances(positions, positions) <= distance * distance
    counts = is_neighbor.sum(1)
    points_df = points(spark, positions)
    rule = (distance, max_neighbors)

    counts_df = density.neighbor_counts(points_df, distance).select(
        "point_id", "n_neighbors"
    )
    assert rows(counts_df) == list(enumerate(counts))
    outliers_df = outliers.find_exact_outliers(points_df, *rule).select(
        "point_id", "n_neighbors"
    )
    assert rows(outliers_df) == [
        (point_id, n) for point_id, n in enumerate(counts) if n <= max_neighbors
    ]
    summary = grid.grid_summary(points_df, *rule).first()
    assert 0 <= (counts <= max_neighbors).sum() - summary.n_sure <= summary.n_uncertain
    assert rows(peel_outliers(points_df, *rule)) == expected_peeled_ids(
        is_neighbor, max_neighbors
    )
    clusters_df = density_clusters(points_df, *rule).drop("point_role")
    assert rows(clusters_df) == expected_cluster_ids(is_neighbor, max_neighbors)


@pytest.mark.parametrize(
    ("distance", "max_neighbors", "offset"),
    [(1e-7, 4, 9e6), (0.001, 1, -9e6), (0.3, 12, 0.0), (7, 0, 0.5), (123456.7, 9, 1e6)],
)
def test_operators_match_brute_force(
    spark, side_by_side, distance, max_neighbors, offset
):
    side_by_side(lambda **params: check_rule(spark, **params))
