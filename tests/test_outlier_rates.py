"""Distances for outlier rates are exact quantiles and shuffle only a few rows per point."""

import numpy as np

from tallygrid.operators.isolation import distances_for_outlier_rates
from tests.comparison import points, rows
from tests.guarantees import squared_distances
from tests.loads import measured, make_constrained_session


def test_all_rates_share_one_neighbor_search(spark):
    session = make_constrained_session(spark, task_rows=1_000)
    percents = (2, 5, 10, 20)
    positions = np.random.default_rng(0).standard_cauchy((1500, 2))
    with measured(session) as metrics:
        actual = rows(
            distances_for_outlier_rates(points(session, positions), 5, percents)
        )
    knn_distances = np.sqrt(np.sort(squared_distances(positions, positions))[:, 5])
    assert actual == [
        (percent, np.sort(knn_distances)[::-1][15 * percent]) for percent in percents
    ]
    assert metrics.rows_moved < 15 * len(positions)
