"""Ranks, row numbers and running totals that avoid sorting a large table or group in one task."""

import math
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallygrid.plans.joins import SmallLookup
from tallygrid.settings import WINDOW_ROWS, partitions_for

_MAX_RANGES = 16_384
_SAMPLES_PER_RANGE = 50


def cumulative_window(
    order: Sequence[str | Column], by: Sequence[str] = ()
) -> WindowSpec:
    """Return a window framed from the first row of a group to the current row."""
    window = Window.partitionBy(*by).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def top_k_per_group(
    df: DataFrame, order: Sequence[str | Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    The limit is also applied in every task before the shuffle, so a skewed group shuffles at most
    ``k`` rows per task. Spark does this automatically, but only up to a configured ``k``.
    """

    def take_top_k(candidates: DataFrame, *group_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    if not by:
        df = df.orderBy(*order).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(df.withColumn("task", spark_partition_id()), *by, "task").drop(
            "task"
        )
    return take_top_k(df, *by)


def estimate_range_bounds(
    df: DataFrame, key: str, n_ranges: int, row_threshold: int = 0
) -> list[float]:
    """Estimate bounds that split ``df`` into evenly sized ranges of a numeric or timestamp ``key``.

    Returns no bounds if ``df`` has at most ``row_threshold`` rows. The bounds come from a sample
    of bounded size and only affect partitioning.
    """
    if n_ranges < 2 or (n_rows := df.count()) <= row_threshold:
        return []
    return _sample_range_bounds(df, key, n_ranges, n_rows)


def _sample_range_bounds(
    df: DataFrame, key: str, n_ranges: int, n_rows: int
) -> list[float]:
    # PySpark ignores a seed passed by keyword unless the fraction is also passed by keyword.
    sample_df = df.sample(
        fraction=min(1.0, _SAMPLES_PER_RANGE * n_ranges / n_rows), seed=0
    )
    sorted_keys = np.sort(
        sample_df.select(col(key).cast("double")).toArrow().column(0).to_numpy()
    )
    bounds = sorted_keys[np.arange(1, n_ranges) * len(sorted_keys) // n_ranges]
    # A bound on the smallest key would leave the first range empty and overfill the second.
    return np.unique(
        np.maximum(bounds, np.nextafter(sorted_keys[0], math.inf))
    ).tolist()


def with_range(df: DataFrame, key: str, bounds: Sequence[float]) -> DataFrame:
    """Add a ``range`` index: the number of ascending ``bounds`` less than or equal to ``key``."""
    if not bounds:
        return df.withColumn("range", lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="at", outputCol="range"
    )
    bucketed_df = bucketizer.transform(df.withColumn("at", col(key).cast("double")))
    return bucketed_df.select(*df.columns, col("range").cast("int"))


def _window_bounds(df: DataFrame, key: str, n_rows: int) -> list[float]:
    """Return bounds for range-partitioning ``df``, or an empty list if it fits in one window."""
    spark = df.sparkSession
    if n_rows <= WINDOW_ROWS.get(spark):
        return []
    return _sample_range_bounds(
        df, key, min(4 * partitions_for(spark, n_rows), _MAX_RANGES), n_rows
    )


def _with_ranges(
    df: DataFrame, key: str, weight: Column, by: Sequence[str]
) -> tuple[DataFrame, DataFrame] | None:
    """Return ``df`` with a ``range`` index, and the cumulative weights per group and range.

    Weights are given before and through each range. Returns ``None`` if ``df`` fits in one window.
    """
    bounds = _window_bounds(df, key, df.count())
    if not bounds:
        return None
    bucketed_df = with_range(df, key, bounds)
    cumulative_weight = F.sum("range_weight").over(cumulative_window(["range"], by))
    range_totals = (
        bucketed_df.groupBy(*by, "range")
        .agg(F.sum(weight).alias("range_weight"))
        .select(
            *by,
            "range",
            (cumulative_weight - col("range_weight")).alias("before_range"),
            cumulative_weight.alias("through_range"),
        )
    )
    return bucketed_df, range_totals


def running_total(
    df: DataFrame, key: str, weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of ``weight`` ordered by ``key``.

    ``key`` must be a unique number or timestamp. Key ranges are summed in parallel and then offset
    by the totals of the preceding ranges. ``df`` is read several times.
    """
    ranges = _with_ranges(df, key, weight, by=())
    if ranges is None:
        return df.withColumn(output_col, F.sum(weight).over(cumulative_window([key])))
    bucketed_df, range_totals = ranges
    total = col("before_range") + F.sum(weight).over(
        cumulative_window([key], ["range"])
    )
    return (
        SmallLookup(range_totals, ["range"])
        .join(bucketed_df)
        .select(*df.columns, total.alias(output_col))
    )


def _find_threshold_keys(
    df: DataFrame,
    key: str,
    weight: Column,
    by: Sequence[str],
    with_thresholds: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``*by, goal, key``, sorting only the range in which each threshold is reached."""
    ranges = _with_ranges(df, key, weight, by)
    if ranges is None:
        candidates = with_thresholds(df).withColumn("before_range", lit(0))
    else:
        bucketed_df, range_totals = ranges
        matching_ranges = with_thresholds(range_totals).filter(
            "before_range < goal AND goal <= through_range"
        )
        candidates = SmallLookup(matching_ranges, [*by, "range"]).join(bucketed_df)
    total = col("before_range") + F.sum(weight).over(
        cumulative_window([key], [*by, "goal"])
    )
    return (
        candidates.withColumn("total", total)
        .filter("total >= goal")
        .groupBy(*by, "goal")
        .agg(F.min(key).alias(key))
    )


def find_threshold_keys(
    df: DataFrame, key: str, weight: Column, thresholds: Sequence[int]
) -> list[Any]:
    """Return the first numeric ``key`` at which the cumulative weight reaches each threshold.

    A threshold that is never reached gives ``None``.
    """
    threshold = explode(lit(sorted(set(thresholds))))
    keys = dict(
        _find_threshold_keys(
            df, key, weight, (), lambda x: x.withColumn("goal", threshold)
        ).collect()
    )
    return [keys.get(threshold) for threshold in thresholds]


def find_threshold_keys_per_group(
    df: DataFrame, key: str, weight: Column, thresholds: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the first ``key`` at which a group's cumulative weight reaches each of its thresholds.

    ``thresholds`` holds distinct ``*by, goal`` rows. A threshold that is never reached gives no row.
    """
    return _find_threshold_keys(
        df, key, weight, by, lambda x: x.join(thresholds, list(by))
    )


def pair_consecutive_values(
    df: DataFrame, key: str, value: str, by: Sequence[str]
) -> DataFrame:
    """Return ``value`` and ``next_<value>`` for consecutive rows in each group, ordered by ``key``.

    Values must be non-null, and rows with the same ``key`` must be duplicates, which count once.
    Each key range is sorted independently, and only its first and last values are used to pair
    rows across ranges.
    """
    next_col, n_rows = f"next_{value}", df.count()
    range_window = Window.partitionBy(*by, "range").orderBy(key, value)
    group_window = Window.partitionBy(*by).orderBy("range")
    bucketed_df = with_range(
        df.select(*by, key, value), key, _window_bounds(df, key, n_rows)
    )
    partitioned_df = bucketed_df.repartition(
        partitions_for(df.sparkSession, n_rows), *by, "range"
    )
    # Sorting makes duplicates adjacent, so deduplication needs no hash table.
    next_key, next_value = (lead(name).over(range_window) for name in (key, value))
    is_duplicate = next_key.eqNullSafe(col(key)) & next_value.eqNullSafe(col(value))
    within_ranges = (
        partitioned_df.select(
            value, next_value.alias(next_col), is_duplicate.alias("is_copy")
        )
        .filter("NOT is_copy")
        .drop("is_copy")
    )
    between_ranges = (
        partitioned_df.groupBy(*by, "range")
        .agg(min_by(value, key).alias("first"), max_by(value, key).alias("last"))
        .select("last", lead("first").over(group_window))
    )
    return within_ranges.union(between_ranges).filter(col(next_col).isNotNull())


def with_scan_order(df: DataFrame) -> DataFrame:
    """Add ``task``, the partition id, and ``scan_order``, which is consecutive within a partition."""
    return df.withColumns(
        {"task": spark_partition_id(), "scan_order": monotonically_increasing_id()}
    )


def number_rows(
    df: DataFrame, chunk_cols: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers from ``start`` without shuffling the rows.

    ``df`` must be a materialized result of :func:`with_scan_order`. ``chunk_cols``, such as a file
    and an offset in it, identify and order the chunks of consecutively read rows.
    Only one row per chunk is sorted.
    """
    chunk_cols = [*chunk_cols, "task"]
    chunk_end = F.sum("n_rows").over(cumulative_window(chunk_cols)) + start
    offsets = (
        df.groupBy(*chunk_cols)
        .agg(count("*").alias("n_rows"), F.max("scan_order").alias("last"))
        .select(*chunk_cols, (chunk_end - 1 - col("last")).alias("shift"))
    )
    return (
        SmallLookup(offsets, chunk_cols)
        .join(df)
        .withColumn(output_col, col("scan_order") + col("shift"))
        .drop("task", "scan_order", "shift")
    )
