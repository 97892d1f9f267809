"""Item statistics over feed prefixes, computed for a whole table of runs in one query plan.

A run has a ``run_id``, a ``port`` and valid parameters. Runs that request the same prefix of the
same feed share its counts. A prefix is selected by its cutoff key, which avoids a global sort or
row numbering of the feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from tallygrid.functions.draws import DEFAULT_SEED, deterministic_uniform
from tallygrid.operators.distinct import distinct_stats
from tallygrid.operators.frequent import is_frequent, item_counts
from tallygrid.operators.lines import (
    filter_integer_lines,
    deduplicate_integer_lines,
    deduplicate_item_lines,
)
from tallygrid.operators.sampling import STICKY_RNG_STREAM, compute_sticky_counts
from tallygrid.plans.joins import SmallLookup
from tallygrid.plans.ordering import find_threshold_keys_per_group
from tallygrid.plans.scratch import materialize

# A prefix is identified by its feed and its target length.
_PREFIX_KEYS = ["port", "goal"]

# Sentinel for a null length or threshold, large enough that no feed ever reaches it.
_UNLIMITED = 2**63 - 1


class _FeedPrefixes:
    """The distinct feed prefixes requested by the runs, with each feed ordered by ``key``."""

    def __init__(
        self, runs: DataFrame, df: DataFrame, key: str, weight: Column
    ) -> None:
        prefixes = runs.select(*_PREFIX_KEYS).distinct()
        cutoffs = find_threshold_keys_per_group(
            df, key, weight, prefixes, ["port"]
        ).toDF(*_PREFIX_KEYS, "last")
        self._ends = SmallLookup(prefixes.join(cutoffs, _PREFIX_KEYS, "left"), ["port"])
        self._key = key

    def select(self, df: DataFrame) -> DataFrame:
        """Return each row once per prefix that contains it, with that prefix's ``goal``."""
        in_prefix = col("last").isNull() | (col(self._key) <= col("last"))
        return self._ends.join(df).filter(in_prefix).drop("last")


def _with_goal(runs: DataFrame, length: str) -> DataFrame:
    return runs.withColumn("goal", coalesce(length, lit(_UNLIMITED)))


def _with_length(runs: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``goal`` and ``n``, where ``n`` is ``param_n`` or, if that is null, the feed length."""
    runs_with_counts = _with_goal(runs, "param_n").join(
        items.groupBy("port").count(), "port"
    )
    return runs_with_counts.withColumn("n", coalesce("param_n", "count"))


def frequent_per_run(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``run_id, item, freq, n`` for items meeting support ``phi`` in the first ``param_n``."""
    items = materialize(deduplicate_item_lines(lines, "port"))
    run_lookup = SmallLookup(_with_length(runs, items), _PREFIX_KEYS)
    counts = item_counts(
        _FeedPrefixes(run_lookup.table, items, "seq", lit(1)).select(items),
        _PREFIX_KEYS,
    )
    frequent_items = run_lookup.join(counts).filter(
        is_frequent(col("freq"), col("phi"), col("n"))
    )
    return frequent_items.select("run_id", "item", "freq", "n")


def sticky_accuracy_per_run(
    lines: DataFrame, runs: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate sticky sampling accuracy on the first ``param_n`` items with ``phi, epsilon, delta``.

    Counts the distinct items that are seen, tracked, frequent and reported, plus false positives
    and false negatives. The random draws are reproducible outside Spark.
    """
    items = materialize(
        deduplicate_item_lines(lines, "port").withColumn(
            "draw", deterministic_uniform("seq", STICKY_RNG_STREAM, seed)
        )
    )
    runs_with_length = materialize(_with_length(runs, items))
    prefix_items = _FeedPrefixes(runs_with_length, items, "seq", lit(1)).select(items)

    config_keys = [*_PREFIX_KEYS, "n", "phi", "epsilon", "delta"]
    config_lookup = SmallLookup(
        runs_with_length.select(*config_keys).distinct(), _PREFIX_KEYS
    )
    sampling_rate = expr(
        "coalesce(ceil((1 / epsilon) * ln(try_divide(1, delta * phi))) / n, 1D)"
    )
    is_truly_frequent = is_frequent(col("freq"), col("phi"), col("n"))
    is_reported = is_frequent(col("est_freq"), col("phi") - col("epsilon"), col("n"))
    ground_truth = (
        config_lookup.join(item_counts(prefix_items, _PREFIX_KEYS))
        .groupBy(*config_keys)
        .agg(
            count("*").alias("n_distinct"),
            count_if(is_truly_frequent).alias("n_frequent"),
        )
    )
    estimates = (
        compute_sticky_counts(
            config_lookup.join(prefix_items), sampling_rate, config_keys
        )
        .groupBy(*config_keys)
        .agg(
            count("*").alias("n_tracked"),
            count_if(is_reported).alias("n_reported"),
            count_if(is_reported & ~is_truly_frequent).alias("n_false"),
        )
    )
    run_metrics = runs_with_length.join(ground_truth, config_keys).join(
        estimates, config_keys, "left"
    )
    return (
        runs.select("run_id")
        .join(run_metrics, "run_id", "left")
        .select(
            "run_id", "n_distinct", "n_tracked", "n_frequent", "n_reported", "n_false"
        )
        .fillna(0)
        .withColumn("n_missed", expr("n_frequent - (n_reported - n_false)"))
    )


def distinct_per_run(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``run_id, n_batches, n_items, n_distinct, largest_item`` for each run's accepted batches.

    A run consumes whole batches from its port until it has at least ``threshold`` integers.
    """
    runs = _with_goal(runs, "threshold")
    batch_keys = ["port", "batch_time"]
    batch_counts = materialize(
        deduplicate_integer_lines(lines, *batch_keys).groupBy(*batch_keys).count()
    )
    prefixes = _FeedPrefixes(runs, batch_counts, "batch_time", col("count"))
    prefix_lengths = (
        prefixes.select(batch_counts)
        .groupBy(*_PREFIX_KEYS)
        .agg(count("*").alias("n_batches"), F.sum("count").alias("n_items"))
    )
    first_seen = (
        filter_integer_lines(lines)
        .groupBy("port", "item_value")
        .agg(F.min("batch_time").alias("batch_time"))
    )
    count_columns = ["n_batches", "n_items", "n_distinct"]
    return (
        runs.join(prefix_lengths, _PREFIX_KEYS, "left")
        .join(
            distinct_stats(prefixes.select(first_seen), _PREFIX_KEYS),
            _PREFIX_KEYS,
            "left",
        )
        .select("run_id", *count_columns, "largest_item")
        .fillna(0, count_columns)
    )
