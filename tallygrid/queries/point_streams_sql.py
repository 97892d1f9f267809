"""DuckDB reference SQL for the queries in :mod:`tallygrid.queries.point_streams`."""

from tallygrid.queries.shared_sql import (
    ARRIVALS,
    POINTS,
    assign_nearest_center,
    classify_cells,
    coreset_centers,
    hour,
    is_on_time,
    with_cells,
    with_neighbor_counts,
    within,
)

STREAM_CELL_COUNTS = f"""
SELECT i, j, count(*) AS size, count(arrival_id) AS n_arrivals, max(batch_time) AS last_batch_time
FROM {with_cells(f"({POINTS} UNION ALL BY NAME {ARRIVALS})", 1)} GROUP BY ALL
"""

STREAM_GRID_OUTLIERS = f"""
WITH p AS (SELECT x, y, {hour("batch_time")} AS h FROM {ARRIVALS}),
so_far AS (SELECT * FROM (SELECT DISTINCT h AS hour_start FROM p) JOIN p ON h <= hour_start)
SELECT run AS hour_start, sum(size)::BIGINT AS n_points, count(*) AS n_cells,
       coalesce(sum(size) FILTER (cell_class = 'sure'), 0)::BIGINT AS n_sure,
       coalesce(sum(size) FILTER (cell_class = 'uncertain'), 0)::BIGINT AS n_uncertain
FROM {classify_cells("so_far", 1, 5, "hour_start")} GROUP BY run
"""

STREAM_POINT_SCORING = f"""
SELECT arrival_id, coalesce(n, 1) <= 5 AS is_outlier,
       if(is_outlier, coalesce(n, 1), NULL) AS n_neighbors
FROM {ARRIVALS} LEFT JOIN (
    SELECT arrival_id, 1 + count(*) AS n FROM {ARRIVALS} a JOIN {POINTS} b ON {within(1)}
    GROUP BY ALL
) USING (arrival_id)
"""

_WITHIN_AN_HOUR = "abs(epoch_us(a.seen_at) - epoch_us(b.seen_at)) <= 3600000000"

STREAM_WINDOW_OUTLIERS = f"""
WITH p AS (SELECT * FROM {ARRIVALS} WHERE {is_on_time("seen_at")})
SELECT arrival_id, seen_at, n_neighbors FROM {with_neighbor_counts("p", 1, _WITHIN_AN_HOUR)}
WHERE n_neighbors <= 5
"""

STREAM_OUTLIER_ALERTS = f"""
WITH p AS {ARRIVALS}
SELECT a.arrival_id, a.batch_time AS raised_at,
       count(*) FILTER (b.batch_time <= a.batch_time) AS n_at_raise,
       min(b.batch_time, 6)[6] AS cleared_at
FROM p a JOIN p b ON {within(1)} GROUP BY ALL HAVING n_at_raise <= 5
"""

STREAM_CENTER_DRIFT = f"""
WITH centers AS {coreset_centers(POINTS, 50)},
clusters AS (
    SELECT center_rank, count(*) AS n_points, max(d2) AS max_d2
    FROM {assign_nearest_center(POINTS, "centers", "center_rank")} GROUP BY ALL
)
SELECT center_rank, centers.point_id, n_points, count(arrival_id) AS n_arrivals,
       count(*) FILTER (d2 > max_d2) AS n_beyond
FROM centers JOIN clusters USING (center_rank)
LEFT JOIN {assign_nearest_center(ARRIVALS, "centers", "center_rank")} USING (center_rank) GROUP BY ALL
"""
