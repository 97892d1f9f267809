"""Queries that replay the stored item lines through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.jobs.item_reports import (
    run_distinct_items_report,
    run_feed_evaluation,
    run_frequent_items_report,
)
from tallygrid.operators.lines import filter_integer_lines
from tallygrid.operators.summaries import CountMinSketch
from tallygrid.parameters import reservoir_size
from tallygrid.plans.bitmaps import count_distinct_keys
from tallygrid.plans.scratch import scratch_folder
from tallygrid.queries.items import GOAL
from tallygrid.sources.feeds import Replay, replay_table, stream_table
from tallygrid.sources.tables import read_table
from tallygrid.streaming import counts, distinct, ingest, quantiles, samplers

_TABLE = "item_lines"


def _read_item_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_table(spark, sf_dir, _TABLE)


def _replay_in_order(
    spark: SparkSession, sf_dir: str, order: str, *columns: str
) -> Replay:
    return replay_table(spark, sf_dir, _TABLE, [order, *columns, "item"], order)


def _read_lines_with_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, _TABLE).filter("item IS NOT NULL")


def _count_distinct_lines(lines: DataFrame) -> int:
    return count_distinct_keys(lines, "seq").first().n_keys


def _ceil_ninety_percent(length: int) -> int:
    return max(1, length - length // 10)


def frequent_items_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full frequent-items report, stopping automatically after 90% of the stream."""
    n_items = max(
        1, _count_distinct_lines(_read_lines_with_items(spark, sf_dir)) * 9 // 10
    )
    stream = _replay_in_order(spark, sf_dir, "seq")
    return run_frequent_items_report(
        stream, scratch_folder(spark), n_items, GOAL.phi, GOAL.epsilon, GOAL.delta
    )


def feed_method_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each frequent-item method per feed: state size, items reported and false positives."""
    item_seqs = read_table(spark, sf_dir, _TABLE).selectExpr(
        "port", "nvl2(item, seq, NULL) AS seq"
    )
    feed_lengths = count_distinct_keys(item_seqs, "seq", ["port"]).toDF(
        "port", "n_items"
    )
    feed = _replay_in_order(spark, sf_dir, "seq", "port")
    return run_feed_evaluation(
        feed, scratch_folder(spark), feed_lengths, phi=0.1, epsilon=0.02, delta=0.000001
    )


def distinct_items_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full distinct-items report, stopping automatically after 90% of the integers."""
    threshold = _ceil_ninety_percent(
        _count_distinct_lines(filter_integer_lines(read_table(spark, sf_dir, _TABLE)))
    )
    stream = _replay_in_order(spark, sf_dir, "batch_time", "seq")
    return run_distinct_items_report(stream, scratch_folder(spark), threshold)


def stream_distinct_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count, distinct count and maximum of the integers in the entire stream."""
    job = distinct.DistinctStatistics(spark, scratch_folder(spark), threshold=None)
    return job.run(_read_item_stream(spark, sf_dir))


def item_stream_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each line exactly once, with its item as text and as an integer."""
    return ingest.LineIngest(spark, scratch_folder(spark)).run(
        _read_item_stream(spark, sf_dir)
    )


def item_stream_numbering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign stable sequence numbers to the raw items in arrival order."""
    feed = replay_table(spark, sf_dir, _TABLE, ["item"], order=None, min_batches=2)
    return ingest.LineNumbering(spark, scratch_folder(spark)).run(feed)


def stream_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exactly the first 90% of the items, with their positions."""
    n_items = _count_distinct_lines(_read_lines_with_items(spark, sf_dir)) * 9 // 10
    job = ingest.StreamPrefix(spark, scratch_folder(spark), n_items)
    return job.run(_replay_in_order(spark, sf_dir, "seq"))


def stream_item_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact count of each item."""
    return counts.ItemCounts(spark, scratch_folder(spark)).run(
        _read_item_stream(spark, sf_dir)
    )


def stream_top_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 most frequent items in each feed."""
    return counts.TopItems(spark, scratch_folder(spark), k=10).run(
        _read_item_stream(spark, sf_dir)
    )


def frequent_items_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return items making up at least 2% of an hourly event-time window, excluding late lines."""
    job = counts.HourlyFrequentItems(spark, scratch_folder(spark), phi=0.02)
    return job.run(_read_item_stream(spark, sf_dir))


def frequent_items_sliding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return items making up at least 5% of a feed in a 6-hour window that slides hourly."""
    job = counts.SlidingFrequentItems(spark, scratch_folder(spark), phi=0.05, hours=6)
    return job.run(_read_item_stream(spark, sf_dir))


def frequent_set_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a changelog of items entering and leaving the frequent set as the stream grows."""
    job = counts.FrequentSetLog(spark, scratch_folder(spark), GOAL.phi)
    return job.run(_read_item_stream(spark, sf_dir))


def reservoir_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a uniform reservoir sample of 2,000 item occurrences."""
    job = samplers.ReservoirSample(
        spark, scratch_folder(spark), reservoir_size(phi=0.0005)
    )
    return job.run(_read_item_stream(spark, sf_dir))


def sticky_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sticky sampling counters at the end of the stream."""
    n_items = max(1, _count_distinct_lines(_read_lines_with_items(spark, sf_dir)))
    job = samplers.StickySample(spark, scratch_folder(spark), n_items, GOAL)
    return job.run(_replay_in_order(spark, sf_dir, "seq"))


def item_count_sketch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each item's count with a fixed-size count-min sketch."""
    job = samplers.CountSketch(
        spark, scratch_folder(spark), CountMinSketch(epsilon=0.0001, delta=0.007)
    )
    job.run(_read_item_stream(spark, sf_dir))
    return job.estimate(_read_lines_with_items(spark, sf_dir).select("item").distinct())


def stream_batch_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each batch, flagging those that start in the first 90% of the stream."""
    threshold = _ceil_ninety_percent(
        _count_distinct_lines(read_table(spark, sf_dir, _TABLE))
    )
    job = distinct.BatchLedger(spark, scratch_folder(spark), threshold)
    return job.run(_read_item_stream(spark, sf_dir))


def stream_distinct_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct integer with its first occurrence."""
    return distinct.DistinctItems(spark, scratch_folder(spark)).run(
        _read_item_stream(spark, sf_dir)
    )


def distinct_items_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct integers per feed and day, per feed, per day and overall."""
    return distinct.DistinctSketches(spark, scratch_folder(spark)).run(
        _read_item_stream(spark, sf_dir)
    )


def stream_item_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate nine percentiles of the integers, per feed and overall."""
    percentiles = (0, 1, 5, 25, 50, 75, 95, 99, 100)
    job = quantiles.ItemQuantiles(spark, scratch_folder(spark), percentiles)
    return job.run(_read_item_stream(spark, sf_dir))
