"""Report jobs for item feeds. Each job stores its state under ``output`` and resumes from it.

A feed is any streaming DataFrame with an ``item`` column, or a replay of stored rows; see
:mod:`tallygrid.sources.feeds`. Rows are deduplicated on ``seq`` if present. With ``follow``, a job
waits for more input until it completes; otherwise it reports on the data available so far.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.draws import DEFAULT_SEED
from tallygrid.parameters import FrequencyGoal, check_count
from tallygrid.sources.feeds import Feed, read_text_stream, get_feed_session
from tallygrid.sources.stores import VersionedOutput
from tallygrid.streaming.distinct import DistinctStatistics
from tallygrid.streaming.samplers import FeedScorecard, FrequentItemsComparison


def _publish_report(
    output: str, report: DataFrame, **extra_tables: DataFrame
) -> DataFrame:
    sink = VersionedOutput(report.sparkSession, output)
    sink.write(report=report, **extra_tables)
    return sink.read("report")


def run_frequent_items_report(
    feed: Feed,
    output: str,
    n: int,
    phi: float,
    epsilon: float,
    delta: float,
    seed: int = DEFAULT_SEED,
    follow: bool = False,
) -> DataFrame:
    """Find the exact frequent items among the first ``n`` and evaluate two samplers against them.

    Publishes and returns ``report``: ``method, item, sign, rank, structure_size, n_reported``.
    Also publishes ``methods``, with one row per method even if it reports no items.
    Thresholds are based on ``n`` even if the feed has fewer items.
    """
    params = FrequencyGoal(phi, epsilon, delta)
    job = FrequentItemsComparison(
        get_feed_session(feed), f"{output}/state", n, params, seed
    )
    return _publish_report(output, job.run(feed, follow), methods=job.scorecard())


def run_feed_evaluation(
    feed: Feed,
    output: str,
    feed_lengths: DataFrame,
    phi: float,
    epsilon: float,
    delta: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate the three frequent-item methods on each port of a feed.

    ``feed`` has columns ``seq, port, item`` and ``feed_lengths`` has ``port, n_items``.
    Publishes and returns ``report``, with one row per port and method even if it reports no items:
    ``port, method, n_items, structure_size, n_reported, n_false, items``.
    """
    params = FrequencyGoal(phi, epsilon, delta)
    job = FeedScorecard(
        get_feed_session(feed), f"{output}/state", feed_lengths, params, seed
    )
    return _publish_report(output, job.run(feed))


def run_distinct_items_report(
    feed: Feed, output: str, threshold: int, follow: bool = False
) -> DataFrame:
    """Consume whole batches until ``threshold`` integers have been read, and report statistics.

    Publishes and returns ``report``: one row ``n_batches, n_items, n_distinct, largest_item``.
    Also publishes ``batches``, with each batch's timestamp, size and cumulative statistics.
    """
    check_count("threshold", threshold)
    job = DistinctStatistics(get_feed_session(feed), f"{output}/state", threshold)
    return _publish_report(output, job.run(feed, follow), batches=job.batches())


def run_text_feed_report(
    spark: SparkSession,
    input_dir: str,
    output: str,
    threshold: int,
    follow: bool = False,
) -> DataFrame:
    """Run :func:`run_distinct_items_report` on text files, batched by file timestamp.

    Returns ``batches``: ``batch_time, batch_size, n_rejected, n_items, n_distinct, largest_item``.
    """
    run_distinct_items_report(
        read_text_stream(spark, input_dir), output, threshold, follow
    )
    return VersionedOutput(spark, output).read("batches")
