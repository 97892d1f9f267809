"""DuckDB reference SQL for the queries in :mod:`tallygrid.queries.items`.

Support thresholds use scientific notation because DuckDB parses ``0.07`` as DECIMAL, not DOUBLE.
"""

from tallygrid.queries.shared_sql import (
    INTEGERS,
    ITEM_VALUE,
    ITEMS,
    day,
    draw,
    hour,
    is_on_time,
)

FREQUENT_ITEMS_EXACT = f"""
SELECT item, freq, freq / n AS share,
       row_number() OVER (ORDER BY {ITEM_VALUE} NULLS LAST, item)::INT AS rank
FROM (SELECT item, count(*) AS freq, sum(count(*)) OVER () AS n FROM {ITEMS} GROUP BY item)
WHERE freq >= 1e-4 * n
"""

FREQUENT_ITEMS_SORTED = f"""
SELECT *, row_number() OVER (PARTITION BY port ORDER BY {ITEM_VALUE} NULLS LAST, item)::INT AS rank
FROM (
    SELECT port, item, count(*) AS freq, sum(count(*)) OVER (PARTITION BY port)::BIGINT AS n_items
    FROM {ITEMS} GROUP BY port, item
) WHERE freq >= 1e-2 * n_items
"""

FREQUENT_ITEMS_RESERVOIR = f"""
SELECT port, item, count(*) AS freq, count(*) FILTER (place <= 34) AS n_sampled,
       CASE WHEN n_sampled = 0 THEN 'missed' WHEN freq >= 3e-2 * n THEN '+' ELSE '-' END AS verdict
FROM (
    SELECT *, count(*) OVER (PARTITION BY port) AS n,
           row_number() OVER (PARTITION BY port ORDER BY {draw("res")}, seq) AS place
    FROM {ITEMS}
) GROUP BY port, item, n HAVING n_sampled > 0 OR freq >= 3e-2 * n
"""

FREQUENT_ITEMS_STICKY = f"""
SELECT item, count(*) FILTER (is_tracked) AS est_freq, count(*) AS freq,
       if(freq >= 5e-3 * n, '+', '-') AS sign
FROM (
    SELECT *, bool_or({draw("sticky")} <= 2534 / n) OVER (PARTITION BY item ORDER BY seq)
        AS is_tracked
    FROM (SELECT *, count(*) OVER () AS n FROM {ITEMS})
) GROUP BY item, n HAVING est_freq >= (5e-3 - 3e-3) * n
"""

_RUN_ITEMS = f"""(
    SELECT *, coalesce(param_n, count(*) OVER (PARTITION BY run_id)) AS n
    FROM runs JOIN {ITEMS} USING (port)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) <= n
)"""

FREQUENT_ITEMS_RUNS = f"""
WITH runs AS (
    SELECT * FROM item_runs
    WHERE NOT isnan(phi) AND phi > 0 AND phi <= 1 AND coalesce(param_n, 1) >= 1
)
SELECT run_id, item, count(*) AS freq, n FROM {_RUN_ITEMS}
GROUP BY run_id, item, n, phi HAVING freq >= phi * n
"""

STICKY_ACCURACY_RUNS = f"""
WITH runs AS (
    SELECT * FROM item_runs WHERE 0 < epsilon AND epsilon < phi AND phi <= 1
    AND 0 < delta AND delta < 1 AND coalesce(param_n, 1) >= 1
    AND NOT isnan(phi) AND NOT isnan(epsilon) AND NOT isnan(delta)
),
counted AS (
    SELECT run_id, item, count(*) FILTER (is_tracked) AS estimate,
           count(*) >= phi * n AS frequent, estimate >= (phi - epsilon) * n AS reported
    FROM (
        SELECT *, bool_or({draw("sticky")} <= ceil((1 / epsilon) * ln(1 / (delta * phi))) / n)
            OVER (PARTITION BY run_id, item ORDER BY seq) AS is_tracked
        FROM {_RUN_ITEMS}
    ) GROUP BY run_id, item, n, phi, epsilon
)
SELECT run_id, count(item) AS n_distinct, count(*) FILTER (estimate > 0) AS n_tracked,
       count(*) FILTER (frequent) AS n_frequent, count(*) FILTER (reported) AS n_reported,
       count(*) FILTER (reported AND NOT frequent) AS n_false,
       count(*) FILTER (frequent AND NOT reported) AS n_missed
FROM runs LEFT JOIN counted USING (run_id) GROUP BY run_id
"""

DISTINCT_ITEMS_RUNS = f"""
WITH runs AS (SELECT * FROM item_runs WHERE coalesce(threshold, 1) >= 1)
SELECT run_id, count(DISTINCT batch_time) AS n_batches, count(item_value) AS n_items,
       count(DISTINCT item_value) AS n_distinct, max(item_value) AS largest_item
FROM runs LEFT JOIN (
    SELECT * FROM runs JOIN {INTEGERS} USING (port)
    QUALIFY threshold IS NULL OR rank() OVER (PARTITION BY run_id ORDER BY batch_time) <= threshold
) USING (run_id) GROUP BY run_id
"""

TRENDING_ITEMS = f"""
WITH counts AS (
    SELECT *, sum(freq) OVER (PARTITION BY hour_start)::BIGINT AS n_items
    FROM (SELECT {hour("batch_time")} AS hour_start, item, count(*) AS freq
          FROM {ITEMS} GROUP BY ALL)
)
SELECT a.hour_start, a.item, a.freq, coalesce(b.freq, 0) AS prev_freq, a.n_items
FROM counts a
LEFT JOIN counts b ON b.item = a.item AND b.hour_start = a.hour_start - INTERVAL 1 HOUR
WHERE 100 * a.freq >= a.n_items AND a.freq >= 3 * prev_freq
AND a.hour_start - INTERVAL 1 HOUR IN (SELECT hour_start FROM counts)
"""

ITEM_FREQUENCY_SPECTRUM = f"""
SELECT freq, n_items, sum(n_items) OVER (ORDER BY freq DESC)::BIGINT AS n_at_least,
       sum(freq * n_items) OVER (ORDER BY freq DESC) / sum(freq * n_items) OVER () AS covered_share
FROM (
    SELECT freq, count(*) AS n_items FROM (SELECT count(*) AS freq FROM {ITEMS} GROUP BY item)
    GROUP BY freq
)
"""

ITEM_COUNTS_DAILY_MERGE = f"""
SELECT {day("coalesce(sent_at, batch_time)")} AS sent_day, item, count(*) AS freq,
       max({day("batch_time")}) AS last_load_day
FROM {ITEMS} GROUP BY ALL
"""

ITEM_SPELLING_VARIANTS = f"""
SELECT item_value, count(*) AS n_spellings, sum(n)::BIGINT AS freq,
       first(item ORDER BY n DESC, item) AS top_spelling, max(n) AS top_freq
FROM (SELECT item_value, item, count(*) AS n FROM {INTEGERS} GROUP BY ALL)
GROUP BY item_value HAVING n_spellings > 1
"""

FEED_DELIVERY_AUDIT = f"""
SELECT port, {day("batch_time")} AS received_day, count(*) AS n_deliveries,
       count(DISTINCT seq) AS n_lines,
       count(DISTINCT seq) FILTER (item IS NULL) AS n_missing,
       count(DISTINCT seq) FILTER (item IS NOT NULL AND {ITEM_VALUE} IS NULL) AS n_not_integer,
       count(DISTINCT seq) FILTER (sent_at IS NULL) AS n_undated,
       count(DISTINCT seq) FILTER (NOT {is_on_time("sent_at")}) AS n_late,
       count(DISTINCT seq) FILTER (sent_at > batch_time) AS n_ahead
FROM item_lines GROUP BY ALL
"""

DISTINCT_ITEMS_GROWTH = f"""
WITH seen AS (
    SELECT {hour("batch_time")} AS h, item_value, count(*) AS n FROM {INTEGERS} GROUP BY ALL
)
SELECT hour_start, (sum(n) FILTER (h = hour_start))::BIGINT AS n_items,
       count(*) FILTER (h = hour_start) AS n_distinct,
       count(DISTINCT item_value) - count(DISTINCT item_value) FILTER (h < hour_start) AS n_new,
       count(DISTINCT item_value) FILTER (h > hour_start - INTERVAL 24 HOUR) AS distinct_24h,
       count(DISTINCT item_value) AS total_distinct, max(item_value) AS largest_item
FROM (SELECT DISTINCT h AS hour_start FROM seen) JOIN seen ON h <= hour_start GROUP BY hour_start
"""

PORT_OVERLAP = f"""
WITH sets AS (SELECT port, list(DISTINCT item_value) AS members FROM {INTEGERS} GROUP BY port)
SELECT a.port AS port_a, b.port AS port_b, len(a.members) AS n_a, len(b.members) AS n_b,
       len(list_intersect(a.members, b.members)) AS n_shared,
       n_shared / (n_a + n_b - n_shared) AS jaccard
FROM sets a JOIN sets b ON a.port < b.port
"""

FREQUENT_ITEM_TRANSITIONS = f"""
SELECT item, next_item, count(*) AS freq,
       freq / sum(freq) OVER (PARTITION BY item) AS confidence,
       confidence / (sum(freq) OVER (PARTITION BY next_item) / sum(freq) OVER ()) AS lift
FROM (SELECT item, lead(item) OVER (PARTITION BY port ORDER BY seq) AS next_item FROM {ITEMS})
WHERE next_item IS NOT NULL GROUP BY item, next_item
QUALIFY freq >= 5e-4 * sum(freq) OVER ()
"""
