"""Hand-computed test cases for results that are otherwise only checked against reference SQL."""

from datetime import timedelta

import pytest

from tallygrid.functions.clock import hour_number
from tallygrid.operators import distinct, frequent, isolation, learning
from tallygrid.sources.feeds import Replay
from tallygrid.streaming import counts, outliers
from tests.comparison import frame, points, rows
from tests.odd_tables import START

FIRST_HOUR = int(START.timestamp()) // 3600


def make_hourly_lines(spark, *hourly_items: str):
    """Build item lines for one port. Each string is one hour and each character is one line."""
    events = [
        (item, START + timedelta(hours=n))
        for n, items in enumerate(hourly_items)
        for item in items
    ]
    records = ((seq, 1, *event) for seq, event in enumerate(events))
    return frame(
        spark, "seq long, port long, item string, batch_time timestamp", records
    )


def collect_with_hour_offsets(df, *timestamp_cols: str) -> list[tuple]:
    """Collect rows with the given timestamp columns converted to hours since ``START``."""
    return rows(
        df.withColumns(
            {name: hour_number(name) - FIRST_HOUR for name in timestamp_cols}
        )
    )


def test_trending_items_meet_frequency_and_growth_thresholds(spark):
    lines_df = make_hourly_lines(spark, "abb", "aaabbbbbcd", "", "zzz")
    trending_df = frequent.trending_items(lines_df, min_percent=20, growth=3)
    assert collect_with_hour_offsets(trending_df, "hour_start") == [(1, "a", 3, 1, 10)]


def test_distinct_values_expire_from_window_but_not_cumulative_count(spark):
    lines_df = make_hourly_lines(spark, "112", "23", "", "1").selectExpr(
        "*", "bigint(item) AS item_value"
    )
    assert collect_with_hour_offsets(
        distinct.distinct_growth(lines_df, window_hours=2), "hour_start"
    ) == [
        (0, 3, 2, 2, 2, 2, 2),
        (1, 2, 2, 1, 3, 3, 3),
        (3, 1, 1, 0, 1, 3, 3),
    ]


def test_item_can_leave_frequent_set_when_absent_from_batch(spark, folder):
    feed = Replay(make_hourly_lines(spark, "aab", "b", "c", "aaa"), "seq", n_batches=2)
    assert collect_with_hour_offsets(
        counts.FrequentSetLog(spark, folder, phi=0.5).run(feed), "batch_time"
    ) == [
        (0, "a", "enter", 2, 3),
        (1, "b", "enter", 2, 4),
        (2, "a", "leave", 2, 5),
        (2, "b", "leave", 2, 5),
        (3, "a", "enter", 5, 8),
    ]


def test_sliding_windows_include_partial_windows_at_both_ends(spark, folder):
    feed = Replay(make_hourly_lines(spark, "aab", "bbc"), "seq", n_batches=2)
    result_df = counts.SlidingFrequentItems(spark, folder, phi=0.5, hours=2).run(feed)
    assert collect_with_hour_offsets(result_df, "window_start") == [
        (1, -1, "a", 2, 3),
        (1, 0, "b", 3, 6),
        (1, 1, "b", 2, 3),
    ]


def test_untracked_item_can_become_top_item(spark, folder):
    first = "aaaaaaaaaabcdefghijz"
    second = "aaaaaaaaaaaaaaazzzzz"
    third = "z" * 20
    feed = Replay(make_hourly_lines(spark, first, second, third), "seq", n_batches=3)
    assert rows(counts.TopItems(spark, folder, k=1).run(feed)) == [
        (1, 1, "z", 26, 26 / 60)
    ]


def test_transition_frequency_is_relative_to_all_overlapping_pairs(spark):
    lines_df = make_hourly_lines(spark, "ababac")
    transitions_df = frequent.frequent_transitions(
        lines_df.union(lines_df), ["port"], phi=0.4
    )
    assert rows(transitions_df) == [
        ("a", "b", 2, 2 / 3, pytest.approx(5 / 3)),
        ("b", "a", 2, 1, 2.5),
    ]


def test_alert_clears_when_neighbor_count_exceeds_threshold(spark, folder):
    arrivals = [
        (n, x, 0.0, START + timedelta(hours=n))
        for n, x in enumerate([0, 9, 1, -1, 0.0])
    ]
    arrivals_df = frame(
        spark, "arrival_id long, x double, y double, batch_time timestamp", arrivals
    )
    alerts_df = outliers.OutlierAlerts(spark, folder, 1.0, 2).run(
        Replay(arrivals_df, "arrival_id", 2)
    )
    assert collect_with_hour_offsets(alerts_df, "raised_at", "cleared_at") == [
        (0, 0, 1, 3),
        (1, 1, 1, None),
        (2, 2, 2, 4),
        (3, 3, 2, 4),
    ]


def test_parameter_selection_uses_only_training_labels(spark):
    points_df = points(spark, [(x, 0) for x in (50, 0, 1, 3, 90, 52)])
    labels_df = points_df.selectExpr("point_id", "point_id IN (0, 4) AS is_anomaly")
    assert rows(
        learning.fit_outlier_parameters(points_df, labels_df, [1.0, 2.0], [1])
    ) == [
        (1.0, 1, 2 / 3, 2 / 3, False),
        (2.0, 1, 1.0, 0.0, True),
    ]


def test_nearest_neighbors_break_ties_by_id_across_locations(spark):
    points_df = points(spark, [(x, 0) for x in (0, 1, -1, 1, -1, 0)])
    neighbors_df = isolation.nearest_neighbors(points_df, k=3).filter(
        "point_id IN (0, 3)"
    )
    assert rows(neighbors_df) == [
        *[(0, 1, 5, 0), (0, 2, 1, 1), (0, 3, 2, 1)],
        *[(3, 1, 1, 0), (3, 2, 0, 1), (3, 3, 5, 1)],
    ]
