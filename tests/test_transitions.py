"""Sorting a longer feed uses more tasks rather than more rows per task."""

from tallygrid.operators.frequent import frequent_transitions
from tests.comparison import rows
from tests.loads import measured, make_constrained_session


def test_sorts_long_feed_with_duplicates_within_task_row_limit(spark):
    session = make_constrained_session(spark, task_rows=5_000)
    feed_df = session.range(30_001).selectExpr(
        "id AS seq", "1L AS port", "string(id % 3) AS item"
    )
    with measured(session) as metrics:
        actual = rows(
            frequent_transitions(
                feed_df.union(feed_df.filter("seq % 4 = 0")), ["port"], 0.1
            )
        )
    assert actual == [(*pair, 10_000, 1.0, 3.0) for pair in ("01", "12", "20")]
    assert metrics.rows_per_task <= 5_000
