"""DuckDB reference SQL for the queries in :mod:`tallygrid.queries.outliers`."""

from tallygrid.queries.shared_sql import (
    SQUARED_DISTANCE,
    LINE_POINTS,
    POINTS,
    HAS_VALID_COORDINATES,
    classify_cells,
    with_cells,
    with_neighbor_counts,
    within,
)

_CLASSIFIED_CELLS = classify_cells(POINTS, 1, 5)
_POINTS_WITH_NEIGHBOR_COUNTS = with_neighbor_counts(POINTS, 1)

OUTLIER_REPORT = f"""
WITH p AS {LINE_POINTS},
cells AS {classify_cells("p", 1, 5)},
outliers AS (SELECT * FROM {with_neighbor_counts("p", 1)} WHERE n_neighbors <= 5)
SELECT section, rank::INT AS rank, x, y, i, j, n::BIGINT AS n FROM (
    SELECT 'points' AS section, 1 AS rank, count(*) AS n FROM p
    UNION ALL SELECT 'outliers', 1, count(*) FROM outliers
    UNION ALL SELECT 'sure', 1, coalesce(sum(size), 0) FROM cells WHERE cell_class = 'sure'
    UNION ALL
    SELECT 'uncertain', 1, coalesce(sum(size), 0) FROM cells WHERE cell_class = 'uncertain'
    UNION ALL BY NAME
    SELECT 'top_outlier' AS section, row_number() OVER (ORDER BY n_neighbors, x, y) AS rank,
           x, y, n_neighbors AS n FROM outliers
    UNION ALL BY NAME
    SELECT 'small_cell' AS section, row_number() OVER (ORDER BY size, i, j) AS rank,
           i, j, size AS n FROM cells
) WHERE rank <= 10
"""


def _outlier_counts(runs: str, join_condition: str) -> str:
    """Build SQL for per-run counts of total, exact outlier, sure outlier and uncertain points.

    ``join_condition`` matches each run ``r`` to its input points ``q``.
    """
    return f"""(
        WITH r AS {runs},
        p AS (SELECT run_id, param_d, param_m, point_id, x, y FROM r JOIN {POINTS} q ON {join_condition}),
        cells AS {classify_cells("p", "param_d", "param_m", "run_id")},
        outliers AS (
            SELECT a.run_id FROM p a JOIN {POINTS} b ON {within("a.param_d")}
            SEMI JOIN p own ON own.run_id = a.run_id AND own.point_id = b.point_id
            GROUP BY a.run_id, a.point_id, a.param_m HAVING count(*) <= a.param_m
        )
        SELECT r.*,
            (SELECT count(*) FROM p WHERE p.run_id = r.run_id) AS n_points,
            (SELECT count(*) FROM outliers o WHERE o.run_id = r.run_id) AS n_outliers,
            (SELECT coalesce(sum(size), 0)::BIGINT FROM cells
             WHERE run = r.run_id AND cell_class = 'sure') AS n_sure,
            (SELECT coalesce(sum(size), 0)::BIGINT FROM cells
             WHERE run = r.run_id AND cell_class = 'uncertain') AS n_uncertain
        FROM r
    )"""


_VALID_RUNS = """(
    SELECT * FROM point_runs
    WHERE NOT isnan(param_d) AND param_d BETWEEN 1e-2 AND 1e7 AND param_m >= 0
)"""

OUTLIER_RUNS = f"""
SELECT run_id, n_points IS NOT NULL AS is_valid, n_points, n_outliers, n_sure, n_uncertain
FROM point_runs LEFT JOIN {_outlier_counts(_VALID_RUNS, "r.set_id = q.set_id")} USING (run_id)
"""

_DISTANCES = "(SELECT unnest([0.5, 1, 2, 4])::DOUBLE AS param_d)"
_SWEEP_RUNS = f"""(
    SELECT row_number() OVER (ORDER BY param_d, param_m) AS run_id, *
    FROM (SELECT *, unnest([3, 5, 10, 20]) AS param_m FROM {_DISTANCES})
)"""

OUTLIER_PARAMETER_SWEEP = f"""
SELECT param_d, param_m, n_outliers, n_sure, n_uncertain FROM {_outlier_counts(_SWEEP_RUNS, "true")}
"""

CELL_COUNTS = f"SELECT i, j, count(*) AS size FROM {with_cells(POINTS, 1)} GROUP BY ALL"
CELL_N3 = f"SELECT i, j, n3 FROM {_CLASSIFIED_CELLS}"
CELL_N7 = f"SELECT i, j, n7 FROM {_CLASSIFIED_CELLS}"
CELL_CLASSIFY = f"SELECT i, j, size, n3, n7, cell_class FROM {_CLASSIFIED_CELLS}"

CELL_ASSIGN = f"""
SELECT point_id, i, j, cell_class FROM {with_cells(POINTS, 1)} JOIN {_CLASSIFIED_CELLS} USING (i, j)
"""

SMALLEST_CELLS = f"""
SELECT *, row_number() OVER (ORDER BY size, i, j)::INT AS rank FROM ({CELL_COUNTS})
QUALIFY rank <= 10
"""

_EMBEDDING_POINTS = f"""(
    SELECT embedding[1]::DOUBLE AS x, embedding[2]::DOUBLE AS y FROM embeddings WHERE {HAS_VALID_COORDINATES}
)"""

APPROX_OUTLIER_SUMMARY = f"""
SELECT coalesce(sum(size), 0)::BIGINT AS n_points, count(*) AS n_cells,
       coalesce(sum(size) FILTER (cell_class = 'sure'), 0)::BIGINT AS n_sure,
       coalesce(sum(size) FILTER (cell_class = 'uncertain'), 0)::BIGINT AS n_uncertain
FROM {classify_cells(_EMBEDDING_POINTS, "4e-2", 5)}
"""

EXACT_OUTLIERS = f"SELECT point_id, x, y, n_neighbors FROM {_POINTS_WITH_NEIGHBOR_COUNTS} WHERE n_neighbors <= 5"
EXACT_OUTLIER_COUNT = f"SELECT count(*) AS n_outliers FROM ({EXACT_OUTLIERS})"

TOP_OUTLIERS = f"""
SELECT set_id, row_number() OVER (PARTITION BY set_id ORDER BY n_neighbors, point_id)::INT AS rank,
       point_id, x, y, n_neighbors
FROM {with_neighbor_counts(POINTS, 2, "if(a.set_id IS NOT DISTINCT FROM b.set_id, true, false)")}
WHERE n_neighbors <= 10 QUALIFY rank <= 100
"""

OUTLIER_PEELING = f"""
WITH RECURSIVE
places AS (SELECT x, y, count(*) AS n, min(point_id) AS id FROM {POINTS} GROUP BY ALL),
links AS MATERIALIZED (SELECT a.id, b.id AS other, b.n FROM places a JOIN places b ON {within(1)}),
waves AS (
    SELECT id, 1 AS wave, sum(n) AS n_neighbors FROM links GROUP BY id
    UNION ALL
    SELECT a.id, a.wave + 1, sum(links.n)
    FROM waves a JOIN links USING (id) JOIN waves b ON b.id = links.other
    WHERE a.n_neighbors > 5 AND b.n_neighbors > 5 AND (SELECT min(n_neighbors) FROM waves) <= 5
    GROUP BY a.id, a.wave
)
SELECT point_id, wave AS removal_round, n_neighbors::BIGINT AS n_neighbors
FROM waves JOIN places USING (id) JOIN {POINTS} USING (x, y) WHERE n_neighbors <= 5
"""

NEIGHBOR_COUNTS = f"SELECT point_id, n_neighbors FROM {_POINTS_WITH_NEIGHBOR_COUNTS}"

NEIGHBOR_PAIRS = f"""
WITH places AS (SELECT x, y, count(*) AS n, min(point_id) AS id FROM {POINTS} GROUP BY ALL)
SELECT a.id AS id_a, b.id AS id_b, a.n AS n_a, b.n AS n_b, sqrt({SQUARED_DISTANCE}) AS distance
FROM places a JOIN places b ON {within(0.25)} WHERE least(a.id, b.id) != b.id
"""

LOCAL_DENSITY_OUTLIERS = f"""
WITH p AS {_POINTS_WITH_NEIGHBOR_COUNTS}
SELECT a.point_id, a.n_neighbors, sum(b.n_neighbors)::BIGINT AS neighbor_total,
       a.n_neighbors * a.n_neighbors / neighbor_total AS density_ratio
FROM p a JOIN p b ON {within(1)} GROUP BY a.point_id, a.n_neighbors
HAVING 2 * a.n_neighbors * a.n_neighbors < neighbor_total
"""

_KNN_DISTANCES = f"""(
    SELECT a.point_id, a.x, a.y, min({SQUARED_DISTANCE}, 6)[6] AS d2 FROM {POINTS} a JOIN {POINTS} b ON true
    GROUP BY ALL HAVING d2 IS NOT NULL
)"""

NEAREST_NEIGHBORS = f"""
SELECT point_id, generate_subscripts(nearest, 1)::INT AS rank,
       unnest(nearest).id AS neighbor_id, sqrt(unnest(nearest).d2) AS distance
FROM (
    SELECT a.point_id, min({{'d2': {SQUARED_DISTANCE}, 'id': b.point_id}}, 5) AS nearest
    FROM (FROM {POINTS} LEFT JOIN {_KNN_DISTANCES} USING (point_id, x, y)) a
    JOIN {POINTS} b ON a.point_id != b.point_id AND coalesce({SQUARED_DISTANCE} <= a.d2, true)
    GROUP BY ALL
)
"""

KNN_OUTLIERS = f"""
SELECT row_number() OVER (ORDER BY d2 DESC, point_id)::INT AS rank,
       point_id, x, y, sqrt(d2) AS reach
FROM {_KNN_DISTANCES} QUALIFY rank <= 100
"""

DISTANCE_FOR_OUTLIER_RATE = f"""
SELECT target_percent, sqrt(reaches[len(reaches) * target_percent // 100 + 1]) AS param_d
FROM (
    SELECT unnest([2, 5, 10, 20]) AS target_percent, reaches
    FROM (SELECT list(d2 ORDER BY d2 DESC) AS reaches FROM {_KNN_DISTANCES})
) WHERE reaches IS NOT NULL
"""

OUTLIER_NEAREST_INLIER = f"""
WITH p AS {_POINTS_WITH_NEIGHBOR_COUNTS},
outliers AS (SELECT * FROM p WHERE n_neighbors <= 5),
inliers AS (SELECT * FROM p WHERE n_neighbors > 5),
nearest AS (SELECT a.*, min({SQUARED_DISTANCE}) AS d2 FROM outliers a JOIN inliers b ON true GROUP BY ALL)
SELECT point_id, inlier_id, distance FROM outliers LEFT JOIN (
    SELECT a.point_id, min(b.point_id) AS inlier_id, sqrt(a.d2) AS distance
    FROM nearest a JOIN inliers b ON {SQUARED_DISTANCE} = a.d2 GROUP BY ALL
) USING (point_id)
"""

# Label each id with the minimum id in its connected component.
# Requires a symmetric edge table links(id, other).
_COMPONENTS = """components(id, component) USING KEY (id) AS (
    SELECT id, min(other) FROM links GROUP BY id
    UNION ALL
    SELECT links.other, min(changed.component)
    FROM components changed JOIN links USING (id)
    JOIN recurring.components known ON known.id = links.other
    WHERE changed.component < known.component GROUP BY links.other
)"""

DENSE_CELL_REGIONS = f"""
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY i, j) AS id FROM {_CLASSIFIED_CELLS} WHERE n3 > 5
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM dense a JOIN dense b
    ON b.i BETWEEN a.i - 1 AND a.i + 1 AND abs(a.j - b.j) <= 1
),
{_COMPONENTS}
SELECT arg_min(i, id) AS anchor_i, arg_min(j, id) AS anchor_j, count(*) AS n_cells,
       sum(size)::BIGINT AS n_points, max(i) AS max_i, min(j) AS min_j, max(j) AS max_j
FROM dense JOIN components USING (id) GROUP BY component
"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE p AS MATERIALIZED {_POINTS_WITH_NEIGHBOR_COUNTS},
cores AS MATERIALIZED (SELECT x, y, min(point_id) AS id FROM p WHERE n_neighbors > 5 GROUP BY ALL),
links AS MATERIALIZED (SELECT a.id, b.id AS other FROM cores a JOIN cores b ON {within(1)}),
{_COMPONENTS}
SELECT point_id,
       CASE WHEN n_neighbors > 5 THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END
           AS point_role,
       cluster_id
FROM p LEFT JOIN (
    SELECT a.point_id, min(component) AS cluster_id
    FROM p a JOIN (SELECT * FROM cores JOIN components USING (id)) b ON {within(1)} GROUP BY ALL
) USING (point_id)
"""

GRID_ACCURACY = f"""
SELECT cell_class, count(DISTINCT (i, j)) FILTER (point_id IS NOT NULL) AS n_cells,
       count(point_id) AS n_points, count(*) FILTER (n_neighbors <= 5) AS n_outliers
FROM (SELECT unnest(['sure', 'uncertain', 'inlier']) AS cell_class)
LEFT JOIN (SELECT * FROM ({CELL_ASSIGN}) JOIN {_POINTS_WITH_NEIGHBOR_COUNTS} USING (point_id)) USING (cell_class)
GROUP BY cell_class
"""

OUTLIER_PARAMETER_FIT = f"""
WITH examples AS (
    SELECT review_id, is_anomaly, point_id % 5 = 0 AS held_out, x, y,
           unnest([0.5, 1, 2, 4])::DOUBLE AS param_d
    FROM point_reviews JOIN {POINTS} USING (point_id) WHERE is_anomaly IS NOT NULL
),
counted AS (
    SELECT a.*, count(*) AS n FROM examples a JOIN {POINTS} b ON {within("a.param_d")} GROUP BY ALL
),
judged AS (
    SELECT param_d, param_m, held_out, 2 * (n <= param_m AND is_anomaly)::INT AS hits,
           (n <= param_m)::INT + is_anomaly::INT AS claims
    FROM (SELECT *, unnest(range(1, 16))::INT AS param_m FROM {_DISTANCES})
    LEFT JOIN counted USING (param_d)
)
SELECT *, row_number() OVER (ORDER BY train_f1 DESC, param_d, param_m) = 1 AS is_best FROM (
    SELECT param_d, param_m,
        coalesce(sum(hits) FILTER (NOT held_out) / nullif(sum(claims) FILTER (NOT held_out), 0), 0)
            AS train_f1,
        coalesce(sum(hits) FILTER (held_out) / nullif(sum(claims) FILTER (held_out), 0), 0)
            AS test_f1
    FROM judged GROUP BY ALL
)
"""
