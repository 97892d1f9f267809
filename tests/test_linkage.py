"""Compare the single-linkage tree with Kruskal's algorithm over all point pairs."""

import math
import random

import pytest

from tallygrid.operators.linkage import single_linkage_tree
from tests.comparison import frame, rows
from tests.guarantees import minimum_spanning_edges
from tests.loads import measured, make_constrained_session

POINTS_SCHEMA = "point_id long, x double, y double"

draw = random.Random(0)
SHAPES = {
    "tied lattice": [(float(n // 25), float(n % 25)) for n in range(625)],
    "diagonal and a stray": [(n / 7, n / 7) for n in range(600)] + [(-1e7, 1e7)],
    "circle and its center": [(math.cos(n), math.sin(n)) for n in range(200)]
    + [(0.0, 0.0)],
    "gaps below rounding": [
        (draw.randint(-2, 2) * scale, draw.randint(-2, 2) * scale)
        for scale in (1e-200, 1e-17, 1e-9, 1e-6, 1.0, 5e6)
        for _ in range(20)
    ],
}


def test_small_tree_matches_expected_edges(spark):
    points = [
        (7, 0.0, 0.0),
        (3, -0.0, 0.0),
        (5, 1.0, 0.0),
        (4, 0.0, 1.0),
        (6, 1.0, 1.0),
    ]
    points += [(1, 4.0, 5.0), (2, None, 0.0), (8, math.nan, 0.0)]
    assert rows(single_linkage_tree(frame(spark, POINTS_SCHEMA, points))) == [
        (1, 6, 5.0),
        (3, 4, 1.0),
        (3, 5, 1.0),
        (4, 6, 1.0),
    ]


def test_single_location_has_no_edges(spark):
    assert (
        rows(
            single_linkage_tree(
                frame(spark, POINTS_SCHEMA, [(1, 2.0, 2.0), (2, 2.0, 2.0)])
            )
        )
        == []
    )


@pytest.mark.parametrize("shape", SHAPES)
def test_large_table_plans_match_kruskal_on_edge_case_shapes(
    cramped, side_by_side, shape
):
    def check_shape(shape):
        ids = random.Random(1).sample(range(-500, 500), len(SHAPES[shape]))
        points = [
            (point_id, *position) for point_id, position in zip(ids, SHAPES[shape])
        ]
        tree_df = single_linkage_tree(frame(cramped, POINTS_SCHEMA, points))
        assert sorted(map(tuple, tree_df.collect())) == minimum_spanning_edges(points)

    side_by_side(check_shape)


def test_tile_local_edges_limit_shuffled_rows(spark):
    session = make_constrained_session(spark, task_rows=1_000)
    rng = random.Random(2)
    points = [(n, rng.gauss(0, 1), rng.gauss(0, 1)) for n in range(1_200)]
    with measured(session) as metrics:
        edges = rows(single_linkage_tree(frame(session, POINTS_SCHEMA, points)))
    assert edges == minimum_spanning_edges(points)
    assert metrics.rows_moved < 25 * len(points)
