"""A parameter sweep is exact for any list of distances and searches each location only once."""

import numpy as np
import pytest

from tallygrid.operators.calibration import sweep_outlier_parameters
from tests.comparison import frame, points, rows
from tests.guarantees import squared_distances
from tests.loads import measured, make_constrained_session

THRESHOLDS = (0, 3, 20)


def expected_outlier_counts(positions, distances):
    d2 = squared_distances(positions, positions)
    return [
        (d, m, ((d2 <= d * d).sum(1) <= m).sum()) for d in distances for m in THRESHOLDS
    ]


def run_sweep(points_df, distances):
    result_df = sweep_outlier_parameters(points_df, distances, THRESHOLDS)
    return rows(result_df.select("param_d", "param_m", "n_outliers"))


def test_all_distances_share_one_neighbor_search(spark):
    positions = np.random.default_rng(0).uniform(0, 80, (2000, 2))
    session = make_constrained_session(spark, 500)
    distances = (0.5, 1.0, 2.0, 4.0)
    with measured(session) as metrics:
        actual = run_sweep(points(session, positions), distances)
    assert actual == expected_outlier_counts(positions, distances)
    assert metrics.rows_moved < 32 * len(positions)


@pytest.mark.parametrize(
    "distances", [(1.0,), (0.1, 0.3, 0.7, 1.0, 5.0), (1e-4, 1.0, 3.0, 2e4)]
)
def test_sweep_is_exact_for_narrow_and_wide_distance_ranges(cramped, distances):
    rng = np.random.default_rng(1)
    clusters = [rng.normal(0, scale, (200, 2)) for scale in (1e-3, 0.5, 4, 1e4)]
    lattice = np.indices((12, 12)).reshape(2, -1).T - 30
    duplicates = np.full((25, 2), 3.0)
    positions = np.vstack([*clusters, lattice, duplicates, clusters[2][:40]])
    assert run_sweep(points(cramped, positions), distances) == expected_outlier_counts(
        positions, distances
    )


def test_counts_duplicate_rows_and_ignores_invalid_rows(spark):
    valid_rows = [*[(1, 0.0, 0.0)] * 2, (2, -0.0, 0.5), *[(3, 4.0, 0.0)] * 2]
    invalid_rows = [(4, None, 0.0), (5, 0.0, float("nan")), (6, 2e7, 0.0)]
    distances = (0.5, 1.0, 4.0)
    schema = "point_id long, x double, y double"
    expected = expected_outlier_counts(np.array(valid_rows)[:, 1:], distances)
    assert (
        run_sweep(frame(spark, schema, valid_rows + invalid_rows), distances)
        == expected
    )
    assert run_sweep(frame(spark, schema, invalid_rows), distances) == [
        (d, m, 0) for d, m, _ in expected
    ]
