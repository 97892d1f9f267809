"""Parse and deduplicate items from delivered lines ``seq, port, item, sent_at, batch_time``.

Delivery is at-least-once, and lines with the same ``seq`` are identical in all columns.
Deduplication is therefore a plain ``distinct``, which partially aggregates before the shuffle.
Frequent-item jobs compare items as exact strings; distinct-item jobs compare them as integers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    min_by,
    struct,
    when,
)

from tallygrid.functions.clock import event_time_violation, utc_day
from tallygrid.functions.parsing import integer_value


def with_item_values(lines: DataFrame) -> DataFrame:
    """Add ``item_value`` and a ``status`` of ``integer``, ``text`` or ``missing``."""
    status = (
        when(col("item").isNull(), "missing")
        .when(col("item_value").isNull(), "text")
        .otherwise("integer")
    )
    return lines.withColumn("item_value", integer_value(col("item"))).withColumn(
        "status", status
    )


def filter_integer_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with an integer item and add ``item_value``. Duplicates are kept."""
    # Use explode to block predicate pushdown, which would make Spark parse every item twice.
    parsed = lines.withColumn("item_value", explode(array(integer_value(col("item")))))
    return parsed.filter(col("item_value").isNotNull())


def select_delivered_items(lines: DataFrame, *columns: str) -> DataFrame:
    """Select ``seq, item, *columns`` for lines with a non-null item, including redeliveries."""
    return lines.filter(col("item").isNotNull()).select("seq", "item", *columns)


def deduplicate_item_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return distinct ``seq, item, *columns`` for lines with a non-null item."""
    return select_delivered_items(lines, *columns).distinct()


def deduplicate_integer_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return distinct ``seq, item_value, *columns`` for lines with an integer item."""
    return filter_integer_lines(lines).select("seq", "item_value", *columns).distinct()


def audit_deliveries(lines: DataFrame) -> DataFrame:
    """Count deliveries, distinct lines and data quality violations per port and UTC day received.

    Violations are counted after deduplication.
    """
    time_violation = event_time_violation("sent_at")
    checks = {
        "n_missing": col("status") == "missing",
        "n_not_integer": col("status") == "text",
        "n_undated": time_violation == "undated",
        "n_late": time_violation == "late",
        "n_ahead": col("sent_at") > col("batch_time"),
    }
    return (
        with_item_values(lines)
        .withColumns({"received_day": utc_day("batch_time"), **checks})
        .groupBy("seq", "port", "received_day", *checks)
        .count()
        .groupBy("port", "received_day")
        .agg(
            F.sum("count").alias("n_deliveries"),
            count("*").alias("n_lines"),
            *(count_if(name).alias(name) for name in checks),
        )
    )


def find_spelling_variants(counts: DataFrame) -> DataFrame:
    """Find integers with multiple spellings in ``item, freq``, each with its most common one."""
    return (
        filter_integer_lines(counts)
        .groupBy("item_value")
        .agg(
            count("*").alias("n_spellings"),
            F.sum("freq").alias("freq"),
            min_by("item", struct(-col("freq"), "item")).alias("top_spelling"),
            F.max("freq").alias("top_freq"),
        )
        .filter("n_spellings > 1")
    )
