"""Exact and HyperLogLog distinct counts of the integer ``item_value`` in a stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    sort_array,
)

from tallygrid.functions.clock import hour_number, hour_start
from tallygrid.parameters import check_count
from tallygrid.plans.ordering import cumulative_window
from tallygrid.plans.scratch import materialize

# 2**14 registers take 16 KB and give a standard error of 0.8%.
_SKETCH_BITS = 14


def distinct_stats(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_distinct`` and ``largest_item`` from values already deduplicated per group."""
    return values.groupBy(*by).agg(
        count("*").alias("n_distinct"), F.max("item_value").alias("largest_item")
    )


def distinct_growth(items: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute exact distinct-count statistics per UTC hour of ``batch_time``.

    Hourly: ``n_items``, ``n_distinct`` and ``n_new``. Over the sliding window ending in that hour:
    ``distinct_<window_hours>h``. Cumulative: ``total_distinct`` and ``largest_item``.

    The window count is a running sum of deltas, which avoids exploding values into every window.
    A value is added when it occurs after being absent for a full window, and expires one window
    after its last occurrence.
    """
    check_count("window_hours", window_hours)
    hour = col("hour")
    value_window = Window.partitionBy("item_value").orderBy("hour")

    def exceeds_window(gap: Column) -> Column:
        return coalesce(gap > window_hours, lit(True))

    hourly_stats = materialize(
        items.groupBy("item_value", hour_number("batch_time").alias("hour"))
        .count()
        .withColumns(
            {
                "last": lag(hour).over(value_window),
                "next": lead(hour).over(value_window),
            }
        )
        .groupBy("hour")
        .agg(
            F.sum("count").alias("n_items"),
            count("*").alias("n_distinct"),
            count_if(col("last").isNull()).alias("n_new"),
            F.max("item_value").alias("largest"),
            count_if(exceeds_window(hour - col("last"))).alias("window_change"),
            count_if(exceeds_window(col("next") - hour)).alias("expiring"),
        )
    )
    expirations = hourly_stats.selectExpr(
        f"hour + {window_hours} AS hour", "-expiring AS window_change"
    )
    running_window = cumulative_window(["hour", col("n_items").asc_nulls_first()])
    return (
        hourly_stats.unionByName(expirations, allowMissingColumns=True)
        .select(
            hour_start(hour).alias("hour_start"),
            "n_items",
            "n_distinct",
            "n_new",
            F.sum("window_change")
            .over(running_window)
            .alias(f"distinct_{window_hours}h"),
            F.sum("n_new").over(running_window).alias("total_distinct"),
            F.max("largest").over(running_window).alias("largest_item"),
        )
        .filter("n_items IS NOT NULL")
    )


def port_overlap(items: DataFrame) -> DataFrame:
    """Compute distinct counts, intersection size and ``jaccard`` similarity for each port pair.

    Values are first counted by the set of ports they occur in, so pairs are generated once per
    distinct set rather than once per value. An extra set of all ports, with a count of zero,
    ensures that pairs with no shared values are included.
    """
    ports = sort_array(collect_set("port")).alias("ports")
    port_sets = materialize(
        items.groupBy("item_value").agg(ports).groupBy("ports").count()
    )
    sizes = (
        port_sets.selectExpr("explode(ports) AS port", "count")
        .groupBy("port")
        .sum("count")
    )
    return (
        port_sets.union(sizes.agg(ports, lit(0)))
        .selectExpr("*", "posexplode(ports) AS (position, port_b)")
        .selectExpr("explode(slice(ports, 1, position)) AS port_a", "port_b", "count")
        .groupBy("port_a", "port_b")
        .agg(F.sum("count").alias("n_shared"))
        .join(sizes.toDF("port_a", "n_a"), "port_a")
        .join(sizes.toDF("port_b", "n_b"), "port_b")
        .select("port_a", "port_b", "n_a", "n_b", "n_shared")
        .withColumn("jaccard", expr("n_shared / (n_a + n_b - n_shared)"))
    )


def distinct_sketches(items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build an HLL ``sketch`` and exact ``largest_item`` per group. Duplicates have no effect."""
    return items.groupBy(*by).agg(
        hll_sketch_agg("item_value", _SKETCH_BITS).alias("sketch"),
        F.max("item_value").alias("largest_item"),
    )


def estimate_distinct(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``est_distinct`` and ``largest_item`` over the cube of ``by``; null means all."""
    return sketches.cube(*by).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("est_distinct"),
        F.max("largest_item").alias("largest_item"),
    )
