"""Outlier status changes are exact and require only a few scans of the points."""

from datetime import datetime

import numpy as np
import pytest

from tallygrid.operators.edits import outlier_changes
from tallygrid.sources.tables import SCHEMAS
from tests.comparison import frame, rows
from tests.guarantees import squared_distances
from tests.loads import measured

POINTS_SCHEMA = "point_id long, x double, y double"


def make_edit_log(spark, edits):
    """Build an edit log from ``(point_id, edit_kind, x, y)`` tuples; later edits take precedence."""
    log_rows = [
        (edit_id, point_id, kind, 1, x, y, datetime(2025, 1, 1))
        for edit_id, (point_id, kind, x, y) in enumerate(edits)
    ]
    return frame(spark, SCHEMAS["point_edits"], log_rows)


def test_each_point_is_read_only_a_few_times(spark, folder):
    before = np.random.default_rng(0).uniform(0, 30, (2000, 2))
    after = np.vstack([before[:100] + 0.5, before[100:]])
    frame(
        spark, POINTS_SCHEMA, [(n, *coords) for n, coords in enumerate(before)]
    ).write.parquet(folder)
    edits_df = make_edit_log(spark, [(n, "put", *after[n]) for n in range(100)])
    with measured(spark) as metrics:
        actual = rows(outlier_changes(spark.read.parquet(folder), edits_df, 1.0, 5))

    old_status, new_status = (
        np.where(
            (squared_distances(positions, positions) <= 1).sum(1) <= 5,
            "outlier",
            "inlier",
        )
        for positions in (before, after)
    )
    assert actual == [
        (n, old_status[n], new_status[n], n < 100)
        for n in np.flatnonzero(old_status != new_status)
    ]
    assert metrics.rows_read < 6 * len(before)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_handles_duplicates_and_missing_ids_or_coordinates(request, session):
    spark = request.getfixturevalue(session)
    base_rows = [
        (1, 0.0, 0.0),
        (2, 0.5, 0.0),
        (3, 10.0, 0.0),
        (4, 20.0, 0.0),
        (5, 20.0, 0.5),
    ]
    edge_case_rows = [
        *[(6, 30.0, 0.0)] * 2,
        (7, None, 0.0),
        (8, 50.0, 0.0),
        (9, 60.0, 0.0),
    ]
    edits = [
        *[(1, "put", 0.0, 0.1), (1, "delete", None, None), (10, "put", 10.0, 1.0)],
        *[(4, "put", float("nan"), 0.0), (6, "put", 35.0, 0.0), (7, "put", 40.0, 0.0)],
        *[(8, "delete", None, None)] * 2,
        *[(9, None, 0.0, 0.0), (11, "delete", None, None), (None, "put", 70.0, 0.0)],
    ]
    points_df = frame(spark, POINTS_SCHEMA, base_rows + edge_case_rows)
    assert rows(outlier_changes(points_df, make_edit_log(spark, edits), 1.0, 1)) == [
        (None, "absent", "outlier", False),
        (2, "inlier", "outlier", False),
        (3, "outlier", "inlier", False),
        (5, "inlier", "outlier", False),
        (6, "inlier", "outlier", True),
        (7, "absent", "outlier", True),
        (8, "outlier", "absent", True),
    ]
    assert rows(outlier_changes(points_df, make_edit_log(spark, []), 1.0, 1)) == []
