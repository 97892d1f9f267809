"""DuckDB SQL reference implementations of the queries in :mod:`tallygrid.queries.clusters`."""

from tallygrid.queries.shared_sql import (
    CENTERS,
    SQUARED_DISTANCE,
    LINE_POINTS,
    POINTS,
    as_single_run,
    assign_nearest_center,
    classify_cells,
    coreset,
    coreset_centers,
    farthest_first,
    with_buckets,
    with_neighbor_counts,
)

KCENTER_OUTLIERS = f"""
WITH p AS {LINE_POINTS},
measured AS (
    SELECT *, sqrt(max(d2) OVER ()) AS radius
    FROM {assign_nearest_center("p", coreset_centers("p", 50), "center_rank")}
)
SELECT coalesce(sum(size), 0)::BIGINT AS n_points, (SELECT max(radius) FROM measured) AS radius,
       coalesce(sum(size) FILTER (cell_class = 'sure'), 0)::BIGINT AS n_sure,
       coalesce(sum(size) FILTER (cell_class = 'uncertain'), 0)::BIGINT AS n_uncertain
FROM {classify_cells("measured", "radius", 10)}
"""


def _run_results(runs: str, join_condition: str) -> str:
    """Build SQL for the sizes and radius per ``run, k, l``, over points matching ``join_condition``."""
    return f"""(
        WITH r AS {runs},
        p AS (SELECT run, k, l, point_id, x, y FROM r JOIN {POINTS} q ON {join_condition}),
        condensed AS {coreset("p")},
        centers AS {farthest_first("condensed", "run")},
        gaps AS (SELECT run, min({SQUARED_DISTANCE}) AS d2 FROM p a JOIN centers b USING (run)
                 GROUP BY run, a.point_id)
        SELECT r.*,
            (SELECT count(*) FROM p WHERE p.run = r.run) AS n_points,
            (SELECT count(*) FROM condensed WHERE condensed.run = r.run) AS coreset_size,
            (SELECT count(*)::INT FROM centers WHERE centers.run = r.run) AS n_centers,
            (SELECT sqrt(max(d2)) FROM gaps WHERE gaps.run = r.run) AS radius
        FROM r
    )"""


_VALID_RUNS = """(
    SELECT run_id AS run, set_id, param_k AS k, param_l AS l FROM point_runs WHERE k >= 1 AND l >= 1
)"""

KCENTER_RUNS = f"""
SELECT run_id, run IS NOT NULL AS is_valid, n_points, coreset_size, n_centers, radius
FROM point_runs LEFT JOIN {_run_results(_VALID_RUNS, "r.set_id = q.set_id")} ON run = run_id
"""

_SWEEP_RUNS = """(
    SELECT row_number() OVER (ORDER BY k, l) AS run, *
    FROM (SELECT *, unnest([64, 256]) AS l FROM (SELECT unnest([10, 30, 100]) AS k))
)"""

KCENTER_RADIUS_SWEEP = f"""
SELECT k AS param_k, l AS param_l, coreset_size, n_centers, radius
FROM {_run_results(_SWEEP_RUNS, "true")}
"""


def _with_radii(traversal: str, k: int) -> str:
    return f"""
        SELECT center_rank, point_id, x, y,
               sqrt(lead(gap, 1, 0) OVER (ORDER BY center_rank)) AS radius
        FROM {traversal} QUALIFY center_rank <= {k}
    """


FARTHEST_FIRST_CENTERS = _with_radii(
    farthest_first(as_single_run(POINTS, 21), "run"), 20
)

_NEAREST_KNOWN_CENTER = assign_nearest_center(POINTS, CENTERS, "center_id")

KCENTER_EXTEND = _with_radii(
    farthest_first(
        f"(SELECT *, 0 AS run, 16 AS k FROM {_NEAREST_KNOWN_CENTER})",
        "run",
        "coalesce(d2, 'infinity')",
    ),
    15,
)

POINT_BUCKETS = (
    f"SELECT point_id, bucket FROM {with_buckets(as_single_run(POINTS, 50))}"
)

KCENTER_CORESET = f"""
WITH p AS {as_single_run(POINTS, 50)}, centers AS {coreset("p")}
SELECT bucket, center_rank, c.point_id, c.x, c.y, count(*) AS weight
FROM {assign_nearest_center(with_buckets("p"), "centers", "center_rank", "a.bucket = b.bucket")}
JOIN centers c USING (bucket, center_rank) GROUP BY ALL
"""


def _cluster_stats(points: str) -> str:
    return f"""
        WITH p AS {points}, centers AS {coreset_centers("p", 50)}
        SELECT center_rank, c.point_id, c.x, c.y, count(*) AS n_points, sqrt(max(d2)) AS radius
        FROM {assign_nearest_center("p", "centers", "center_rank")} JOIN centers c USING (center_rank)
        GROUP BY ALL
    """


KCENTER_CENTERS = _cluster_stats(POINTS)

KCENTER_RADIUS = f"""
SELECT coalesce(sum(n_points), 0)::BIGINT AS n_points, max(radius) AS radius
FROM ({KCENTER_CENTERS})
"""

KCENTER_AFTER_CLEANING = _cluster_stats(
    f"(SELECT * FROM {with_neighbor_counts(POINTS, 1)} WHERE n_neighbors > 5)"
)

NEAREST_CENTER = (
    f"SELECT point_id, center_id, sqrt(d2) AS distance FROM {_NEAREST_KNOWN_CENTER}"
)

CENTER_OUTLIER_PROFILE = f"""
SELECT center_id, count(point_id) AS n_points, count(*) FILTER (n_neighbors <= 5) AS n_outliers,
       sqrt(max(d2)) AS radius, sqrt(max(d2) FILTER (n_neighbors > 5)) AS inlier_radius
FROM {CENTERS} LEFT JOIN {assign_nearest_center(with_neighbor_counts(POINTS, 1), CENTERS, "center_id")}
USING (center_id) GROUP BY center_id
"""

_LLOYD_STEPS = ", ".join(f"""centers_{step + 1} AS MATERIALIZED (
        SELECT center_id, coalesce(avg(m.x), c.x) AS x, coalesce(avg(m.y), c.y) AS y
        FROM centers_{step} c LEFT JOIN {assign_nearest_center(POINTS, f"centers_{step}", "center_id")} m
        USING (center_id) GROUP BY center_id, c.x, c.y
    )""" for step in range(10))

KMEANS_REFINE = f"""
WITH centers_0 AS {CENTERS}, {_LLOYD_STEPS}
SELECT center_id, c.x, c.y, count(point_id) AS n_points, coalesce(sum(d2), 0) AS sse
FROM centers_10 c LEFT JOIN {assign_nearest_center(POINTS, "centers_10", "center_id")} USING (center_id)
GROUP BY ALL
"""
