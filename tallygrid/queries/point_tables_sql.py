"""DuckDB reference SQL for the queries in :mod:`tallygrid.queries.point_tables`."""

from tallygrid.queries.shared_sql import (
    EDITED_POINTS,
    LATEST_EDITS,
    PARSED_LINES,
    POINTS,
    classify_cells,
    with_neighbor_counts,
)

POINT_TEXT_SCAN = f"SELECT * FROM {PARSED_LINES}"
POINT_COUNT = f"SELECT count(*) AS n_points FROM {POINTS}"

POINT_SET_PROFILE = f"""
SELECT a.set_id, n_rows, coalesce(sum(pile), 0)::BIGINT AS n_points, count(pile) AS n_locations,
       coalesce(max(pile), 0) AS largest_pile,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM (SELECT set_id, count(*) AS n_rows FROM points GROUP BY ALL) a
LEFT JOIN (SELECT set_id, x, y, count(*) AS pile FROM {POINTS} GROUP BY ALL) b
    ON a.set_id IS NOT DISTINCT FROM b.set_id
GROUP BY ALL
"""

CLEAN_POINTS_EXPORT = f"""
WITH counted AS {with_neighbor_counts(POINTS, 1)}
SELECT points.set_id, count(*) AS n_rows, count(*) - count(counted.point_id) AS n_unusable,
       count(*) FILTER (counted.n_neighbors <= 5) AS n_outliers, count(kept.point_id) AS n_written,
       min(kept.x) AS min_x, max(kept.x) AS max_x, min(kept.y) AS min_y, max(kept.y) AS max_y
FROM points LEFT JOIN counted USING (point_id)
LEFT JOIN (SELECT * FROM counted WHERE n_neighbors > 5) kept USING (point_id)
GROUP BY ALL
"""

POINT_EDITS_MERGE = f"SELECT * FROM {EDITED_POINTS}"

CELL_CHANGES_AFTER_EDITS = f"""
SELECT i, j, coalesce(a.size, 0) AS size_before, coalesce(b.size, 0) AS size_after,
       coalesce(a.cell_class, 'empty') AS class_before,
       coalesce(b.cell_class, 'empty') AS class_after
FROM {classify_cells(POINTS, 1, 5)} a FULL JOIN {classify_cells(EDITED_POINTS, 1, 5)} b
USING (i, j) WHERE size_before != size_after OR class_before != class_after
"""


def _outlier_statuses(points: str) -> str:
    return f"""(
        SELECT point_id, if(n_neighbors <= 5, 'outlier', 'inlier') AS status
        FROM {with_neighbor_counts(points, 1)}
    )"""


OUTLIER_CHANGES_AFTER_EDITS = f"""
WITH edited AS MATERIALIZED {EDITED_POINTS}
SELECT point_id, coalesce(a.status, 'absent') AS status_before,
       coalesce(b.status, 'absent') AS status_after,
       point_id IN (SELECT point_id FROM {LATEST_EDITS}) AS was_edited
FROM {_outlier_statuses(POINTS)} a FULL JOIN {_outlier_statuses("edited")} b USING (point_id)
WHERE (status_before = 'outlier') != (status_after = 'outlier')
"""
