"""Test that nearest-neighbor search is exact across tiles and shuffles few rows per point."""

import numpy as np

from tallygrid.operators.isolation import nearest_neighbors
from tallygrid.operators.point_tree import PointTree
from tallygrid.operators.proximity import aggregate_by_location
from tests.comparison import frame, points, rows
from tests.guarantees import squared_distances
from tests.loads import measured, make_constrained_session


def test_matches_brute_force_with_bounded_shuffle(spark):
    rng = np.random.default_rng(0)
    session = make_constrained_session(spark, task_rows=500)
    blobs = [rng.normal(7, scale, (400, 2)) for scale in (1e4, 1, 1e-4)]
    lattice = np.indices((20, 20)).reshape(2, -1).T
    duplicates = np.full((50, 2), 8.0)
    underflow_points = rng.normal(0, 1e-200, (20, 2))
    positions = rng.permutation(
        np.vstack([*blobs, lattice, lattice[:30], duplicates, underflow_points])
    )
    with measured(session) as metrics:
        neighbors = rows(nearest_neighbors(points(session, positions), k=5))

    d2 = squared_distances(positions, positions)
    np.fill_diagonal(d2, np.inf)
    assert neighbors == [
        (point_id, rank, neighbor_id, np.sqrt(d2[point_id, neighbor_id]))
        for point_id, neighbor_ids in enumerate(np.argsort(d2, kind="stable")[:, :5])
        for rank, neighbor_id in enumerate(neighbor_ids, start=1)
    ]
    assert metrics.rows_moved < 25 * len(positions)


def test_reads_per_point_are_bounded(spark):
    positions = np.random.default_rng(2).uniform(0, 1, (20_000, 2))
    session = make_constrained_session(spark, 6000)
    points_df = points(session, positions)
    with measured(session) as metrics:
        assert nearest_neighbors(points_df, k=5).toArrow().num_rows == 5 * len(
            positions
        )
    assert metrics.rows_read < 13 * len(positions)


def test_handles_duplicate_rows_null_ids_and_invalid_coordinates(cramped):
    duplicate_rows = [(1, 0.0, 0.0)] * 2
    unique_rows = [(2, 3.0, 0.0), (3, 7.0, 0.0)]
    null_id_rows = [(None, 3.0, 1.0), *[(None, 7.0, 9.0)] * 3]
    edge_case_rows = [(4, 7.0, 9.0), (5, None, 0.0), (6, float("nan"), 0.0)]
    schema = "point_id long, x double, y double"
    neighbors_df = nearest_neighbors(
        frame(
            cramped,
            schema,
            duplicate_rows + unique_rows + null_id_rows + edge_case_rows,
        ),
        k=2,
    )
    assert rows(neighbors_df.drop("distance")) == [
        *[(1, 1, 2)] * 2,
        *[(2, 1, 1), (2, 2, 1)],
        *[(3, 1, 2), (3, 2, 1)],
        *[(4, 1, 3), (4, 2, 2)],
    ]
    assert (
        rows(nearest_neighbors(frame(cramped, schema, edge_case_rows[1:]), k=2)) == []
    )


def test_matches_brute_force_when_probes_are_skewed_to_one_tile(spark):
    rng = np.random.default_rng(1)
    session = make_constrained_session(spark, task_rows=500)
    targets = rng.normal(0, 1, (600, 2))
    probes = rng.normal(50, 1, (2500, 2))
    neighbors_df = PointTree(aggregate_by_location(points(session, targets))).nearest(
        points(session, probes), 1
    )
    expected = squared_distances(probes, targets).argmin(1)
    assert rows(neighbors_df.select("point_id", "other_point_id")) == list(
        enumerate(expected)
    )
