"""DuckDB SQL reference implementations of the queries in :mod:`tallygrid.queries.item_streams`."""

from tallygrid.queries.shared_sql import INTEGERS, ITEMS, LINES, hour, is_on_time

_STATISTICS = """count(DISTINCT batch_time) AS n_batches, count(*) AS n_items,
    count(DISTINCT item_value) AS n_distinct, max(item_value) AS largest_item"""

DISTINCT_ITEMS_REPORT = f"""
SELECT {_STATISTICS} FROM (
    SELECT * FROM {INTEGERS}
    QUALIFY rank() OVER (ORDER BY batch_time) <= (9 * count(*) OVER () + 9) // 10
)
"""

STREAM_DISTINCT_STATS = f"SELECT {_STATISTICS} FROM {INTEGERS}"

ITEM_STREAM_SCAN = f"""
SELECT seq, port, batch_time, item, item_value,
       CASE WHEN item IS NULL THEN 'missing' WHEN item_value IS NULL THEN 'text' ELSE 'integer' END
           AS status
FROM {LINES}
"""

STREAM_PREFIX = f"""
SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS position, item FROM {ITEMS}
QUALIFY position < 9 * count(*) OVER () // 10
"""

STREAM_ITEM_COUNTS = f"SELECT item, count(*) AS freq FROM {ITEMS} GROUP BY item"

STREAM_TOP_ITEMS = f"""
SELECT port, row_number() OVER (PARTITION BY port ORDER BY freq DESC, item)::INT AS rank,
       item, freq, freq / sum(freq) OVER (PARTITION BY port) AS share
FROM (SELECT port, item, count(*) AS freq FROM {ITEMS} GROUP BY ALL) QUALIFY rank <= 10
"""

FREQUENT_ITEMS_HOURLY = f"""
SELECT *, sum(freq) OVER (PARTITION BY hour_start)::BIGINT AS n_items FROM (
    SELECT {hour("sent_at")} AS hour_start, item, count(*) AS freq FROM {ITEMS}
    WHERE {is_on_time("sent_at")} GROUP BY ALL
) QUALIFY freq >= 2e-2 * n_items
"""

FREQUENT_ITEMS_SLIDING = f"""
SELECT *, sum(freq) OVER (PARTITION BY port, window_start)::BIGINT AS n_items FROM (
    SELECT port, {hour("batch_time")} - to_hours(back) AS window_start, item, count(*) AS freq
    FROM (SELECT *, unnest(range(6)) AS back FROM {ITEMS}) GROUP BY ALL
) QUALIFY freq >= 5e-2 * n_items
"""

FREQUENT_SET_CHANGES = f"""
WITH items AS {ITEMS},
ever_frequent AS (
    SELECT DISTINCT item FROM items
    QUALIFY count(*) OVER (PARTITION BY item ORDER BY batch_time)
        >= 1e-2 * count(*) OVER (ORDER BY batch_time)
),
states AS (
    SELECT batch_time, item, n_items,
           sum(coalesce(n, 0)) OVER (PARTITION BY item ORDER BY batch_time)::BIGINT AS freq,
           freq >= 1e-2 * n_items AS frequent
    FROM (SELECT DISTINCT batch_time, count(*) OVER (ORDER BY batch_time) AS n_items FROM items)
    JOIN ever_frequent ON true
    LEFT JOIN (SELECT batch_time, item, count(*) AS n FROM items GROUP BY ALL)
    USING (batch_time, item)
)
SELECT batch_time, item, if(frequent, 'enter', 'leave') AS change, freq, n_items FROM states
QUALIFY frequent != lag(frequent, 1, false) OVER (PARTITION BY item ORDER BY batch_time)
"""

STREAM_BATCH_SIZES = f"""
SELECT *, sum(batch_size) OVER (ORDER BY batch_time)::BIGINT AS running_length,
       running_length - batch_size < (9 * sum(batch_size) OVER () + 9) // 10 AS accepted
FROM (SELECT batch_time, count(DISTINCT seq) AS batch_size FROM item_lines GROUP BY ALL)
"""

STREAM_DISTINCT_ITEMS = f"""
SELECT item_value, min(seq) AS first_seq, arg_min(batch_time, seq) AS first_batch_time
FROM {INTEGERS} GROUP BY item_value
"""
