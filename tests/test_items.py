"""Test frequent-item operators on a hand-checked stream, and the samplers' statistical properties."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tallygrid.functions.draws import deterministic_uniform, draw
from tallygrid.operators import frequent, sampling
from tallygrid.operators.summaries import trim_counters
from tallygrid.parameters import FrequencyGoal, ParameterError, reservoir_size
from tests.comparison import frame, items, rows
from tests.examples import STREAM_ITEMS

GOAL = FrequencyGoal(phi=0.25, epsilon=0.15, delta=0.5)


def trials(spark, n_trials, n_items):
    """Build ``n_trials`` streams keyed by ``trial``, with an independent random draw per row."""
    return spark.range(n_trials * n_items).select(
        expr(f"id div {n_items} AS trial"),
        expr(f"id % {n_items} AS seq"),
        draw("id", "trials").alias("draw"),
    )


def test_sample_sizes_are_derived_from_frequency_goal():
    assert (reservoir_size(GOAL.phi), GOAL.sticky_size) == (4, 14)
    assert FrequencyGoal(0.01, 0.004, 0.000001).sticky_size == 4606


@pytest.mark.parametrize(
    "goal",
    [(0.1, 0.1, 0.5), (0.1, 0, 0.5), (1.1, 0.1, 0.5), (0.2, 0.1, 1), (0.2, 0.1, 0)],
)
def test_frequency_goal_rejects_invalid_parameters(goal):
    with pytest.raises(ParameterError):
        FrequencyGoal(*goal)


def test_item_exactly_at_threshold_is_frequent(spark):
    frequent_df = frequent.frequent_items(items(spark, STREAM_ITEMS[:20]), 0.25)
    assert rows(frequent_df) == [("3", 5, 0.25, 1), ("7", 8, 0.4, 2)]


def test_threshold_is_double_and_items_are_compared_as_strings(spark):
    frequent_df = frequent.frequent_items(items(spark, ["7"] * 7 + ["07"] * 93), 0.07)
    assert rows(frequent_df.select("item")) == [("07",)]


def test_samplers_on_a_known_stream(spark):
    items_df = items(spark, STREAM_ITEMS[:20])
    sample_df = sampling.reservoir(
        items_df.withColumn("draw", deterministic_uniform("seq", "res")), 4
    )
    assert rows(sample_df.drop("draw")) == [(3, "10"), (6, "2"), (11, "3"), (12, "10")]
    assert rows(sampling.audit_sticky(items_df, GOAL)) == [
        ("10", 3, 3, "-"),
        ("3", 5, 5, "+"),
        ("7", 8, 8, "+"),
    ]


def test_reservoir_samples_positions_uniformly(spark):
    sample_df = sampling.reservoirs_per_group(trials(spark, 2000, 50), 5, ["trial"])
    counts = np.array(
        [row["count"] for row in sample_df.groupBy("seq").count().collect()]
    )
    assert len(counts) == 50 and counts.sum() == 2000 * 5
    assert np.abs(counts - 200).max() < 5 * np.sqrt(200)


def test_sticky_sampling_failure_rate_is_at_most_delta(spark):
    goal = FrequencyGoal(phi=0.1, epsilon=0.05, delta=0.2)
    n = 1000
    n_trials = 500
    items_df = trials(spark, n_trials, n).withColumn("item", col("seq") % 10)
    counters_df = sampling.compute_sticky_counts(
        items_df, goal.sticky_size / n, ["trial"]
    )
    candidates_df = sampling.filter_sticky_candidates(counters_df, goal, n)
    successful_trials_df = candidates_df.groupBy("trial").count().filter("count = 10")
    assert (1 - goal.delta) * n_trials <= successful_trials_df.count() < n_trials


def test_trim_counters_subtracts_largest_dropped_count(spark):
    counters_df = frame(
        spark, "item string, n long", [("a", 9), ("b", 4), ("c", 4), ("d", 1)]
    )
    assert rows(trim_counters(counters_df, "n", 2)) == [("a", 5)]
    assert rows(trim_counters(counters_df, "n", 4)) == rows(counters_df)


def test_summary_includes_methods_with_no_reported_items(spark):
    unique_items_df = spark.range(20_000).selectExpr("id AS seq", "string(id) AS item")
    exact, reservoir, sticky = rows(sampling.summarize_methods(unique_items_df, GOAL))
    assert (exact, reservoir) == (("exact", 20_000, 0, 0), ("reservoir", 4, 4, 4))
    assert sticky[0] == "sticky" and 0 < sticky[1] < 40 and sticky[2:] == (0, 0)


def test_reservoir_is_full_when_all_draws_are_high(spark):
    high_draws_df = trials(spark, 2, 500).withColumn("draw", 0.9 + col("seq") / 5000)
    sample_df = sampling.reservoirs_per_group(
        high_draws_df.union(high_draws_df), 3, ["trial"]
    )
    assert rows(sample_df.drop("draw")) == [
        (trial, seq) for trial in (0, 1) for seq in range(3)
    ]
