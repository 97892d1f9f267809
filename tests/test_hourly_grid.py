"""Test that the hourly grid summary sizes its tasks by the number of cell pairs they process."""

from tallygrid.operators.temporal import compute_hourly_grid_deltas
from tests.comparison import rows
from tests.loads import measured, make_constrained_session


def test_task_size_is_bounded_when_cells_grow_every_hour(spark):
    session = make_constrained_session(spark, task_rows=100_000)
    hourly_cells_df = session.range(40 * 40 * 10).selectExpr(
        "id div 1600 AS hour", "id % 40 AS i", "id div 40 % 40 AS j", "1L AS size"
    )
    with measured(session) as metrics:
        deltas = rows(compute_hourly_grid_deltas(hourly_cells_df, max_neighbors=5))
    # Only the four corners start with too few points in their 3x3 block.
    assert deltas[:2] == [(0, 1600, 1600, 0, 4), (1, 1600, 0, 0, -4)]
    assert deltas[2:] == [(hour, 1600, 0, 0, 0) for hour in range(2, 10)]
    assert metrics.rows_per_task <= 6_000
