"""Exact frequent items.

An item is frequent among ``n`` items if its count is at least ``phi * n``. The threshold is a
double and deliberately not rounded: with ``phi = 0.07`` and ``n = 100`` it is just above 7.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tallygrid.functions.clock import hour_number, hour_start
from tallygrid.functions.parsing import numeric_order
from tallygrid.parameters import check_count, check_fraction
from tallygrid.plans.joins import SmallLookup
from tallygrid.plans.ordering import (
    running_total,
    pair_consecutive_values,
    cumulative_window,
)
from tallygrid.plans.scratch import (
    materialize,
    materialize_with_metrics,
    self_contained,
)

# Bucket width for the range join that matches a count to the batch where the threshold exceeds it.
_THRESHOLD_BAND = 64


def is_frequent(count: Column, phi: float | Column, n: int | Column) -> Column:
    """Return whether ``count`` is at least the fraction ``phi`` of ``n`` items."""
    return count >= lit(phi) * lit(n)


def item_counts(items: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Compute ``freq`` per group and ``item``. Map-side aggregation limits skew from hot keys."""
    return items.groupBy(*by, "item").agg(F.count("*").alias("freq"))


def rank_numerically(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each ``item``'s ``rank`` in numeric order. ``report`` must be of bounded size."""
    window = Window.partitionBy(*by).orderBy(*numeric_order(col("item")))
    return report.withColumn("rank", row_number().over(window))


def frequent_items(items: DataFrame, phi: float) -> DataFrame:
    """Return ``item, freq, share, rank`` for the frequent items (at most ``1 / phi`` rows)."""
    check_fraction("phi", phi)
    counts = item_counts(items)
    total = counts.agg(F.sum("freq")).scalar()
    frequent = counts.filter(is_frequent(col("freq"), phi, total))
    return rank_numerically(frequent.withColumn("share", col("freq") / total))


def _totals(
    counts: DataFrame, by: Sequence[str], count_column: str = "freq"
) -> DataFrame:
    return counts.groupBy(*by).agg(F.sum(count_column).alias("n_items"))


def frequent_per_group(counts: DataFrame, by: Sequence[str], phi: float) -> DataFrame:
    """Filter materialized ``counts`` to each group's frequent items; add its total ``n_items``."""
    with_totals = SmallLookup(_totals(counts, by), by).join(counts)
    return with_totals.filter(is_frequent(col("freq"), phi, col("n_items")))


@self_contained
def frequent_items_by(items: DataFrame, by: Sequence[str], phi: float) -> DataFrame:
    """Return ``*by, item, freq, n_items, rank`` of frequent items per group, ranked numerically."""
    check_fraction("phi", phi)
    return rank_numerically(
        frequent_per_group(materialize(item_counts(items, by)), by, phi), by
    )


def frequent_per_window(
    hourly_counts: DataFrame, by: Sequence[str], phi: float, hours: int
) -> DataFrame:
    """Find frequent items per sliding window, keyed by start ``hour``, from materialized counts.

    An item that is frequent in a window must be frequent in at least one of its hours, so only
    those candidates' counts are exploded into the windows that contain them.
    """
    check_count("hours", hours)
    group_keys = [*by, "hour"]

    def explode_windows(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "hour", explode(sequence(col("hour") - (hours - 1), "hour"))
        )

    relaxed_phi = phi * (1 - 1e-9)
    candidates = (
        frequent_per_group(hourly_counts, group_keys, relaxed_phi)
        .select(*by, "item")
        .distinct()
    )
    counts = explode_windows(
        SmallLookup(candidates, candidates.columns).join(hourly_counts)
    )
    return (
        counts.groupBy(*group_keys, "item")
        .agg(F.sum("freq").alias("freq"))
        .join(
            _totals(
                explode_windows(_totals(hourly_counts, group_keys)),
                group_keys,
                "n_items",
            ),
            group_keys,
        )
        .filter(is_frequent(col("freq"), phi, col("n_items")))
    )


@self_contained
def trending_items(items: DataFrame, min_percent: int, growth: int) -> DataFrame:
    """Return items that reach ``min_percent`` of an hour and ``growth`` times their previous count.

    Each UTC hour of ``batch_time`` is compared with the hour before. An hour that follows an empty
    hour has no baseline and is excluded.
    """
    counts = materialize(item_counts(items, [hour_number("batch_time").alias("hour")]))
    totals = _totals(counts, ["hour"])
    comparable_hours = totals.join(
        totals.selectExpr("hour + 1 AS hour"), "hour", "semi"
    )
    candidates = SmallLookup(
        SmallLookup(comparable_hours, ["hour"])
        .join(counts)
        .filter(col("freq") * 100 >= col("n_items") * min_percent),
        ["hour", "item"],
    )
    prev_counts = counts.selectExpr("hour + 1 AS hour", "item", "freq AS prev_freq")
    return (
        candidates.table.join(
            candidates.join(prev_counts, "semi"), ["hour", "item"], "left"
        )
        .fillna(0, "prev_freq")
        .filter(col("freq") >= col("prev_freq") * growth)
        .withColumn("hour_start", hour_start(col("hour")))
        .select("hour_start", "item", "freq", "prev_freq", "n_items")
    )


@self_contained
def frequent_transitions(items: DataFrame, by: Sequence[str], phi: float) -> DataFrame:
    """Find transitions ``item, next_item`` in ``seq`` order with support of at least ``phi``.

    Transitions never cross groups, and rows with the same ``seq`` count once. ``confidence`` is the
    pair's share of all transitions from ``item``, and ``lift`` is the confidence divided by the
    share of all transitions that lead to ``next_item``.
    """
    check_fraction("phi", phi)
    pairs = item_counts(
        pair_consecutive_values(items, "seq", "item", by), ["next_item"]
    )
    pairs, (n_transitions,) = materialize_with_metrics(
        pairs, coalesce(F.sum("freq"), lit(0))
    )
    frequent = SmallLookup(
        pairs.filter(is_frequent(col("freq"), phi, n_transitions)), ()
    ).table

    def count_transitions_by(key: str) -> DataFrame:
        matching_pairs = SmallLookup(frequent.select(key), [key]).join(pairs, "semi")
        return matching_pairs.groupBy(key).agg(F.sum("freq").alias(f"{key}_total"))

    confidence = col("freq") / col("item_total")
    lift = confidence / (col("next_item_total") / max(n_transitions, 1))
    return (
        frequent.join(count_transitions_by("item"), "item")
        .join(count_transitions_by("next_item"), "next_item")
        .select(
            "item",
            "next_item",
            "freq",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )


def frequency_spectrum(items: DataFrame) -> DataFrame:
    """For each ``freq``, count the items that occur exactly and at least that many times.

    ``covered_share`` is the latter's share of all occurrences. ``n`` items have fewer than
    ``sqrt(2 * n)`` distinct frequencies, so the final unpartitioned window stays small.
    """
    spectrum = item_counts(items).groupBy("freq").agg(F.count("*").alias("n_items"))
    running_window = cumulative_window([desc("freq")])
    occurrences = F.sum(col("freq") * col("n_items"))
    return spectrum.withColumns(
        {
            "n_at_least": F.sum("n_items").over(running_window),
            "covered_share": occurrences.over(running_window)
            / occurrences.over(Window.partitionBy()),
        }
    )


def frequent_set_changes(
    counts: DataFrame,
    phi: float,
    prior_counts: DataFrame | None = None,
    n_prior: int = 0,
) -> DataFrame:
    """Find when items ``enter`` and ``leave`` the frequent set.

    ``counts`` holds materialized counts per ``batch_time``. Returns ``batch_time, item, change``
    with the running ``freq`` and ``n_items`` at that time. To resume a stream after ``n_prior``
    items, pass as ``prior_counts`` the previous ``item, freq`` of all items that occur now or were
    frequent.

    An item is evaluated only in the batches where it occurs, with at most one row per batch. Its
    count is constant in between, so one range join finds the batch where the threshold exceeds it.
    """
    check_fraction("phi", phi)
    batch_sizes = materialize(
        counts.groupBy("batch_time").agg(F.sum("freq").alias("size"))
    )
    running_totals = running_total(
        batch_sizes, "batch_time", col("size"), "length"
    ).selectExpr(
        "batch_time",
        f"length + {n_prior} AS n_items",
        f"length - size + {n_prior} AS n_before",
    )
    batches = SmallLookup(running_totals, ["batch_time"])
    batch_counts = batches.join(counts)
    if prior_counts is not None:
        batch_counts = batch_counts.unionByName(
            prior_counts.withColumn("n_items", lit(n_prior)), allowMissingColumns=True
        )

    def meets_threshold(count_column: str, total_column: str) -> Column:
        return (col(count_column) > 0) & is_frequent(
            col(count_column), phi, col(total_column)
        )

    running_freq = F.sum("freq").over(cumulative_window(["batch_time"], ["item"]))
    n_until_next = lead("n_before").over(
        Window.partitionBy("item").orderBy("batch_time")
    )
    n_final = batches.table.agg(F.max("n_items")).scalar()
    is_now_frequent = meets_threshold("freq", "n_items")
    was_frequent = meets_threshold("freq_before", "n_before")
    changes = materialize(
        batch_counts.withColumns(
            {
                "freq_before": running_freq - col("freq"),
                "freq": running_freq,
                "n_until_next": coalesce(n_until_next, n_final),
            }
        )
        .withColumns(
            {
                "change": when(is_now_frequent & ~was_frequent, "enter").when(
                    was_frequent & ~is_now_frequent, "leave"
                ),
                "fades": is_now_frequent & ~meets_threshold("freq", "n_until_next"),
            }
        )
        .filter("change IS NOT NULL OR fades")
    )

    def bucketize(count: Column) -> Column:
        return floor(count / _THRESHOLD_BAND)

    threshold_buckets = sequence(
        bucketize(phi * col("n_before")), bucketize(phi * col("n_items"))
    )
    exits_between_occurrences = (
        changes.filter("fades")
        .select(
            "item",
            "freq",
            bucketize(col("freq")).alias("band"),
            lit("leave").alias("change"),
        )
        .join(batches.table.withColumn("band", explode(threshold_buckets)), "band")
        .filter(meets_threshold("freq", "n_before") & ~is_now_frequent)
    )
    columns = ["batch_time", "item", "change", "freq", "n_items"]
    return (
        changes.select(*columns)
        .dropna()
        .union(exits_between_occurrences.select(*columns))
    )
