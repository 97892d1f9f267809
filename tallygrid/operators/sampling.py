"""Reservoir sampling and sticky sampling of item occurrences ``seq, item``.

Both algorithms are usually defined sequentially. Here each occurrence has a uniform random value
``draw``, which turns them into order-independent aggregations with the same distribution:

* The occurrences with the ``m`` smallest draws form a uniform sample, and per-partition samples
  merge into a sample of the full dataset (Cohen and Kaplan 2007).
* Sticky sampling (Manku and Motwani 2002) counts an item from its first occurrence whose draw
  is at most the sampling rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from tallygrid.functions.draws import DEFAULT_SEED, deterministic_uniform, draw
from tallygrid.operators.frequent import is_frequent, item_counts, rank_numerically
from tallygrid.parameters import FrequencyGoal, check_count, reservoir_size
from tallygrid.plans.bitmaps import count_distinct_keys
from tallygrid.plans.concurrency import run_concurrently
from tallygrid.plans.joins import SmallLookup
from tallygrid.plans.ordering import top_k_per_group
from tallygrid.plans.scratch import materialize, materialize_with_count, self_contained

RESERVOIR_RNG_STREAM = "res"
STICKY_RNG_STREAM = "sticky"

METHODS = ("exact", "reservoir", "sticky")

_MIN_SEQ_SENTINEL = -(2**63)

# A reservoir of size m is selected from about factor * (m + extra rows) candidates.
_OVERSAMPLE_FACTOR = 2
_OVERSAMPLE_ROWS = 25


def reservoir(drawn: DataFrame, m: int) -> DataFrame:
    """Return the ``m`` rows with the smallest ``draw``, breaking ties by ``seq``."""
    check_count("m", m)
    return drawn.orderBy("draw", "seq").limit(m)


def reservoirs_per_group(drawn: DataFrame, m: int, by: Sequence[str] = ()) -> DataFrame:
    """Return a :func:`reservoir` of each group's distinct rows. Duplicates share their ``draw``.

    Each group's estimated size gives a draw threshold that selects about ``2 * m`` rows, and only
    those are shuffled, regardless of group size. If a group yields too few rows, the threshold is
    raised, so the estimate never affects the result. ``drawn`` is scanned at least twice.
    """
    check_count("m", m)
    group_sizes = SmallLookup(
        drawn.groupBy(*by).agg(approx_count_distinct("seq").alias("n")), by
    )
    with_size = (
        group_sizes.join(drawn)
        if by
        else drawn.withColumn("n", lit(group_sizes.table.first().n))
    )
    n_expected = _OVERSAMPLE_FACTOR * (m + _OVERSAMPLE_ROWS)
    while True:
        candidates = with_size.filter(col("draw") * col("n") <= n_expected).distinct()
        sample = materialize(top_k_per_group(candidates, ["draw", "seq"], m, by))
        is_downsampled = col("n") > n_expected
        n_full = sample.filter(is_downsampled & (col("rank") == m)).count()
        if n_full == group_sizes.table.filter(is_downsampled).count():
            return sample.select(*drawn.columns)
        n_expected *= 4


def compute_sticky_counts(
    drawn: DataFrame,
    rate: float | Column,
    by: Sequence[str] = (),
    tracked: DataFrame | None = None,
) -> DataFrame:
    """Return each sampled item's count since it was first sampled (``est_freq``) and true ``freq``.

    Items in ``tracked`` were sampled earlier and are counted from the start. The materialized input
    is scanned twice, once to sample and once to count. Unsampled items get no counter.
    """
    keys = [*by, "item"]
    sampled = drawn.filter(col("draw") <= rate).select(*keys, "seq")
    if tracked is not None:
        sampled = sampled.union(tracked.select(*keys, lit(_MIN_SEQ_SENTINEL)))
    first_sampled = SmallLookup(
        sampled.groupBy(*keys).agg(F.min("seq").alias("since")), keys
    )
    return (
        first_sampled.join(drawn.drop("draw"))
        .groupBy(*keys)
        .agg(expr("count_if(seq >= since) AS est_freq"), count("*").alias("freq"))
    )


def filter_sticky_candidates(
    counters: DataFrame, goal: FrequencyGoal, n: int | Column
) -> DataFrame:
    """Keep the counters that are high enough that their item may be frequent."""
    return counters.filter(is_frequent(col("est_freq"), goal.phi - goal.epsilon, n))


def _verdict_sign(truly_frequent: Column) -> Column:
    return when(truly_frequent, "+").otherwise("-")


@self_contained
def audit_sticky(
    items: DataFrame, goal: FrequencyGoal, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return sticky sampling results with the true ``freq`` and a ``sign``: + if truly frequent."""
    items, n = materialize_with_count(items)
    drawn = items.withColumn(
        "draw", deterministic_uniform("seq", STICKY_RNG_STREAM, seed)
    )
    reported = filter_sticky_candidates(
        compute_sticky_counts(drawn, goal.sticky_size / max(n, 1)), goal, n
    )
    return reported.withColumn(
        "sign", _verdict_sign(is_frequent(col("freq"), goal.phi, n))
    )


def audit_reservoirs(
    items: DataFrame, phi: float, by: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``freq``, ``n_sampled`` and ``verdict`` for each group's sampled or frequent items.

    The verdict is ``+`` if the item is both, ``-`` if only sampled and ``missed`` if only frequent.
    Rows of ``items`` with the same ``seq`` are duplicates and are counted once.
    """
    keys = [*by, "item"]
    drawn = items.withColumn(
        "draw", deterministic_uniform("seq", RESERVOIR_RNG_STREAM, seed)
    )
    sample, group_sizes = run_concurrently(
        items.sparkSession,
        partial(reservoirs_per_group, drawn, reservoir_size(phi), by),
        partial(SmallLookup, count_distinct_keys(items, "seq", by), by),
    )
    sample_counts = SmallLookup(
        item_counts(sample, by).withColumnRenamed("freq", "n_sampled"), keys
    )
    counts = sample_counts.join(item_counts(items.distinct(), by), "left").fillna(
        0, "n_sampled"
    )
    frequent = is_frequent(col("freq"), phi, col("n_keys"))
    verdict = when(col("n_sampled") > 0, _verdict_sign(frequent)).when(
        frequent, "missed"
    )
    return (
        group_sizes.join(counts)
        .select(*counts.columns, verdict.alias("verdict"))
        .filter("verdict IS NOT NULL")
    )


@dataclass(frozen=True)
class FrequencySummaries:
    """Three summaries of the same items: exact ``counts``, a reservoir ``sample``, and sticky
    sampling ``counters``. Each ``by`` group is treated as a separate feed."""

    counts: DataFrame
    sample: DataFrame
    counters: DataFrame
    goal: FrequencyGoal
    by: Sequence[str] = ()

    def _reports(self, n: int | Column) -> DataFrame:
        """Return ``*by, method, item`` per reported item; ``is_true`` flags true positives."""
        reported = (
            self.counts.filter(is_frequent(col("freq"), self.goal.phi, n)),
            self.sample.select(*self.by, "item").distinct(),
            filter_sticky_candidates(self.counters, self.goal, n),
        )
        labeled = (
            df.select(*self.by, lit(method).alias("method"), "item")
            for method, df in zip(METHODS, reported)
        )
        is_true_positive = bool_or(col("method") == "exact").over(
            Window.partitionBy(*self.by, "item")
        )
        return reduce(DataFrame.union, labeled).withColumn("is_true", is_true_positive)

    def graded(self, n: int) -> DataFrame:
        """Return one row per ``method`` and reported ``item`` for a single feed of ``n`` items.

        ``sign`` is + for truly frequent items. ``rank`` is the numeric order within the method,
        ``n_reported`` its row count, and ``structure_size`` the number of entries it stores.
        """
        sizes = (
            self.counts.count(),
            reservoir_size(self.goal.phi),
            self.counters.count(),
        )
        size = map_from_arrays(lit(list(METHODS)), lit(list(sizes)))[col("method")]
        return rank_numerically(self._reports(n), ["method"]).select(
            "method",
            "item",
            _verdict_sign(col("is_true")).alias("sign"),
            "rank",
            size.cast("long").alias("structure_size"),
            count("*").over(Window.partitionBy("method")).alias("n_reported"),
        )

    def scorecard(self, n: int | Column, feeds: DataFrame | None = None) -> DataFrame:
        """Return a row per ``method`` and row of ``feeds`` (if given), even if nothing is reported.

        Each row has ``structure_size``, the reported ``items`` in numeric order, their count
        ``n_reported``, and the false positive count ``n_false``.
        """
        feeds = self.counts.sparkSession.range(1) if feeds is None else feeds
        keys = [*self.by, "method"]
        entries = self.counts.select(*self.by, lit("exact").alias("method")).union(
            self.counters.select(*self.by, lit("sticky"))
        )
        method_results = (
            rank_numerically(self._reports(n), keys)
            .groupBy(*keys)
            .agg(
                count_if(~col("is_true")).alias("n_false"),
                sort_array(collect_list(struct("rank", "item")))["item"].alias("items"),
            )
        )
        size = when(col("method") == "reservoir", reservoir_size(self.goal.phi))
        items = coalesce("items", array())
        return (
            feeds.withColumn("method", explode(lit(list(METHODS))))
            .join(entries.groupBy(*keys).count(), keys, "left")
            .join(method_results, keys, "left")
            .select(
                *keys,
                coalesce(size, "count", lit(0)).alias("structure_size"),
                F.size(items).cast("long").alias("n_reported"),
                coalesce("n_false", lit(0)).alias("n_false"),
                items.alias("items"),
            )
        )


def _build_frequency_summaries(
    items: DataFrame, goal: FrequencyGoal, seed: int
) -> tuple[FrequencySummaries, int]:
    """Return the summaries and row count of a batch input, using the streaming job's draws."""
    items, n = materialize_with_count(items)

    def with_draw(rng_stream: str) -> DataFrame:
        return items.withColumn("draw", draw("seq", rng_stream, seed))

    sample = reservoir(with_draw(RESERVOIR_RNG_STREAM), reservoir_size(goal.phi))
    counters = compute_sticky_counts(
        with_draw(STICKY_RNG_STREAM), goal.sticky_size / max(n, 1)
    )
    return (
        FrequencySummaries(
            materialize(item_counts(items)), sample, materialize(counters), goal
        ),
        n,
    )


@self_contained
def compare_methods(
    items: DataFrame, goal: FrequencyGoal, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute :meth:`FrequencySummaries.graded` for a batch input."""
    summaries, n = _build_frequency_summaries(items, goal, seed)
    return summaries.graded(n)


@self_contained
def summarize_methods(
    items: DataFrame, goal: FrequencyGoal, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return exactly three ``method, structure_size, n_reported, n_false`` rows for a batch input."""
    summaries, n = _build_frequency_summaries(items, goal, seed)
    return summaries.scorecard(n).drop("items")
