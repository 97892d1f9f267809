"""DuckDB SQL fragments shared by the reference queries. All subqueries are parenthesized."""

# Check for NaN explicitly: Parquet statistics omit it, and DuckDB relies on them for range filters.
HAS_VALID_COORDINATES = (
    "coalesce(NOT isnan(x) AND NOT isnan(y) AND abs(x) <= 1e7 AND abs(y) <= 1e7, false)"
)
SQUARED_DISTANCE = "((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"

_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

POINTS = f"(SELECT * FROM points WHERE {HAS_VALID_COORDINATES})"
CENTERS = f"(SELECT * FROM known_centers WHERE {HAS_VALID_COORDINATES})"
ARRIVALS = f"(SELECT DISTINCT *, arrival_id AS point_id FROM point_arrivals WHERE {HAS_VALID_COORDINATES})"

LATEST_EDITS = """(
    SELECT * FROM point_edits WHERE edit_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY edited_at DESC, edit_id DESC) = 1
)"""

EDITED_POINTS = f"""(
    SELECT * FROM (
        SELECT *, 'kept' AS origin FROM points ANTI JOIN {LATEST_EDITS} USING (point_id)
        UNION ALL
        SELECT point_id, set_id, x, y,
               if(point_id IN (SELECT point_id FROM points), 'updated', 'inserted')
        FROM {LATEST_EDITS} WHERE edit_kind = 'put'
    ) WHERE {HAS_VALID_COORDINATES}
)"""

PARSED_LINES = f"""(
    SELECT line_id, file_name, status,
           if(status = 'ok', x, NULL) AS x, if(status = 'ok', y, NULL) AS y
    FROM (
        SELECT *,
            '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' AS shape,
            trim(split_part(line_text, ',', 1), {_WHITE_SPACE}) AS x_text,
            trim(split_part(line_text, ',', 2), {_WHITE_SPACE}) AS y_text,
            try_cast(x_text AS DOUBLE) AS x,
            try_cast(y_text AS DOUBLE) AS y,
            CASE WHEN coalesce(trim(line_text, {_WHITE_SPACE}), '') = '' THEN 'blank'
                 WHEN NOT contains(line_text, ',') THEN 'one_field'
                 WHEN NOT regexp_full_match(x_text, shape) THEN 'not_number'
                 WHEN NOT regexp_full_match(y_text, shape) THEN 'not_number'
                 WHEN NOT {HAS_VALID_COORDINATES} THEN 'out_of_range'
                 ELSE 'ok' END AS status
        FROM point_lines
    )
)"""

LINE_POINTS = (
    f"(SELECT line_id AS point_id, x, y FROM {PARSED_LINES} WHERE status = 'ok')"
)

ITEM_VALUE = f"""if(
    regexp_full_match(trim(item, {_WHITE_SPACE}), '[+-]?[0-9]+'),
    try_cast(trim(item, {_WHITE_SPACE}) AS BIGINT),
    NULL
)"""

LINES = f"(SELECT DISTINCT *, {ITEM_VALUE} AS item_value FROM item_lines)"
ITEMS = "(SELECT DISTINCT * FROM item_lines WHERE item IS NOT NULL)"
INTEGERS = f"(SELECT * FROM {LINES} WHERE item_value IS NOT NULL)"


def hour(timestamp: str) -> str:
    return f"date_trunc('hour', make_timestamp(epoch_us({timestamp})))"


def day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def is_on_time(event_time: str) -> str:
    return f"epoch_us(batch_time) - epoch_us({event_time}) <= 600000000"


def draw(salt: str) -> str:
    return f"('0x' || md5('{salt}:42:' || seq)[:13])::BIGINT / 4503599627370496e0"


def within(distance: float | str) -> str:
    """Build a join predicate matching points ``a`` and ``b`` at most ``distance`` apart.

    The range filter on ``x`` only speeds up the join.
    """
    radius = f"({distance})::DOUBLE"
    return f"b.x BETWEEN a.x - 2 * {radius} AND a.x + 2 * {radius} AND {SQUARED_DISTANCE} <= {radius} * {radius}"


def with_neighbor_counts(
    points: str, distance: float | str, join_condition: str = "true"
) -> str:
    return f"""(
        SELECT * FROM {points} JOIN (
            SELECT a.point_id, count(*) AS n_neighbors
            FROM {points} a JOIN {points} b ON {within(distance)} AND {join_condition} GROUP BY ALL
        ) USING (point_id)
    )"""


def with_cells(points: str, distance: float | str) -> str:
    side = f"(({distance})::DOUBLE / (2 * sqrt(2)))"
    i, j = (
        f"round(({axis} - {axis} % {side}) / {side})::BIGINT - ({axis} % {side} < 0)::INT"
        for axis in "xy"
    )
    return f"(SELECT *, {i} AS i, {j} AS j FROM {points})"


def classify_cells(
    points: str, distance: float | str, max_neighbors: int | str, run_key: str = "0"
) -> str:
    """Build SQL for the block counts and class of each non-empty cell, grouped by ``run_key``."""
    return f"""(
        WITH cells AS (
            SELECT {run_key} AS run, {max_neighbors} AS m, i, j, count(*) AS size
            FROM {with_cells(points, distance)} GROUP BY ALL
        )
        SELECT a.run, a.i, a.j, a.size,
            (sum(b.size) FILTER (abs(di) <= 1 AND abs(dj) <= 1))::BIGINT AS n3,
            sum(b.size)::BIGINT AS n7,
            CASE WHEN n7 <= a.m THEN 'sure' WHEN n3 <= a.m THEN 'uncertain' ELSE 'inlier' END
                AS cell_class
        FROM (SELECT *, unnest(range(-3, 4)) AS dj
              FROM (SELECT *, unnest(range(-3, 4)) AS di FROM cells)) a
        JOIN cells b ON b.run = a.run AND b.i = a.i + di AND b.j = a.j + dj
        GROUP BY a.run, a.m, a.i, a.j, a.size
    )"""


def assign_nearest_center(
    points: str, centers: str, id_col: str, join_condition: str = "true"
) -> str:
    """Build SQL that adds each point's nearest center (``id_col``) and squared distance ``d2``."""
    return f"""(
        SELECT a.*, min({SQUARED_DISTANCE}) AS d2, first(b.{id_col} ORDER BY {SQUARED_DISTANCE}, b.{id_col}) AS {id_col}
        FROM {points} a LEFT JOIN {centers} b ON {join_condition} GROUP BY ALL
    )"""


def farthest_first(
    points: str, group_cols: str, initial_d2: str = "'infinity'::DOUBLE"
) -> str:
    """Build SQL that selects up to ``k`` centers per group by farthest-first traversal.

    The ``gap`` column is each center's squared distance to the nearest previously selected center.
    """
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT {group_cols}, k, point_id, x, y, 1 AS center_rank, {initial_d2} AS gap FROM {points}
            UNION ALL
            SELECT {group_cols}, k, point_id, x, y, center_rank + 1,
                least(gap, (x - first(x) OVER w) * (x - first(x) OVER w)
                         + (y - first(y) OVER w) * (y - first(y) OVER w))
            FROM walk WHERE center_rank < k
            WINDOW w AS (PARTITION BY {group_cols} ORDER BY gap DESC, point_id)
        )
        SELECT * FROM walk WHERE gap > 0
        QUALIFY row_number() OVER (PARTITION BY {group_cols}, center_rank ORDER BY gap DESC, point_id) = 1
    )"""


def as_single_run(points: str, k: int) -> str:
    """Build SQL for a single ``run`` with ``k`` centers and ``l = ceil(sqrt(n / k))`` buckets."""
    return f"""(
        SELECT 0 AS run, {k} AS k, ceil(sqrt(count(*) OVER () / {k}))::BIGINT AS l, point_id, x, y
        FROM {points}
    )"""


def with_buckets(run_points: str) -> str:
    return f"(SELECT *, ((point_id % l + l) % l)::INT AS bucket FROM {run_points})"


def coreset(run_points: str) -> str:
    return farthest_first(with_buckets(run_points), "run, bucket")


def coreset_centers(points: str, k: int) -> str:
    return farthest_first(coreset(as_single_run(points, k)), "run")
