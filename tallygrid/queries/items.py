"""Batch queries over the ``item_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.jobs import item_rollups, runs
from tallygrid.operators import distinct, frequent, lines, sampling
from tallygrid.parameters import FrequencyGoal
from tallygrid.plans.scratch import scratch_folder
from tallygrid.sources.tables import read_table

# Default target: report items with at least 1% support with high probability, and none below 0.6%.
GOAL = FrequencyGoal(phi=0.01, epsilon=0.004, delta=0.000001)


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "item_lines")


def _items(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return lines.deduplicate_item_lines(_lines(spark, sf_dir), *columns)


def frequent_items_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return items with at least 0.01% support, ranked by numeric value."""
    return frequent.frequent_items(_items(spark, sf_dir), phi=0.0001)


def frequent_items_sorted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frequent items for each feed, ranked by numeric value."""
    return frequent.frequent_items_by(_items(spark, sf_dir, "port"), ["port"], GOAL.phi)


def frequent_items_reservoir(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return reservoir sampling's true positives, false positives and false negatives per feed."""
    delivered_items = lines.select_delivered_items(_lines(spark, sf_dir), "port")
    return sampling.audit_reservoirs(delivered_items, phi=0.03, by=["port"])


def frequent_items_sticky(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the items reported by sticky sampling, with estimated and exact counts."""
    goal = FrequencyGoal(phi=0.005, epsilon=0.003, delta=0.1)
    return sampling.audit_sticky(_items(spark, sf_dir), goal)


def label_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each item reported by the two samplers as a true or false positive."""
    comparison = sampling.compare_methods(_items(spark, sf_dir), GOAL)
    return comparison.filter("method != 'exact'").select(
        "method", "item", "sign", "rank"
    )


def frequent_items_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored entries, reported items and false positives for each method."""
    return sampling.summarize_methods(_items(spark, sf_dir), GOAL)


def frequent_items_merged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge per-feed sketches to find global frequent items with guaranteed count bounds."""
    return item_rollups.run_merged_frequent_items(
        _lines(spark, sf_dir), scratch_folder(spark), phi=0.002, epsilon=0.001
    )


def reservoir_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge per-feed reservoirs into a uniform sample of 4,000 lines across all feeds."""
    return item_rollups.run_merged_reservoir(
        _lines(spark, sf_dir), scratch_folder(spark), m=4000
    )


def frequent_items_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frequent items for each requested feed, stream length and support threshold."""
    run_requests = read_table(spark, sf_dir, "item_runs")
    return runs.run_frequent_requests(
        _lines(spark, sf_dir), run_requests, scratch_folder(spark)
    )


def sticky_accuracy_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report sticky sampling memory use and accuracy for each requested feed and parameter set."""
    run_requests = read_table(spark, sf_dir, "item_runs")
    return runs.run_sticky_requests(
        _lines(spark, sf_dir), run_requests, scratch_folder(spark)
    )


def distinct_items_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count, distinct count and maximum of integers per requested feed and threshold."""
    run_requests = read_table(spark, sf_dir, "item_runs")
    return runs.run_distinct_requests(
        _lines(spark, sf_dir), run_requests, scratch_folder(spark)
    )


def trending_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return items with at least 1% hourly support and at least 3x their previous hour's count."""
    return frequent.trending_items(
        _items(spark, sf_dir, "batch_time"), min_percent=1, growth=3
    )


def frequent_item_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return consecutive item pairs that make up at least 0.05% of all within-feed transitions."""
    delivered_items = lines.select_delivered_items(_lines(spark, sf_dir), "port")
    return frequent.frequent_transitions(delivered_items, ["port"], phi=0.0005)


def item_frequency_spectrum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of items and the stream coverage at each frequency threshold."""
    return frequent.frequency_spectrum(_items(spark, sf_dir))


def item_counts_daily_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return item counts per event date, merged incrementally by ingestion date."""
    daily_counts = item_rollups.DailyItemCounts(spark, scratch_folder(spark))
    daily_counts.merge_all(_lines(spark, sf_dir))
    return daily_counts.read()


def item_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return integers whose count is split across multiple string representations."""
    return lines.find_spelling_variants(frequent.item_counts(_items(spark, sf_dir)))


def feed_delivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicate, invalid and late lines per feed and day."""
    return lines.audit_deliveries(_lines(spark, sf_dir))


def distinct_items_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return new, rolling 24-hour and cumulative distinct integer counts for each hour."""
    return distinct.distinct_growth(
        lines.deduplicate_integer_lines(_lines(spark, sf_dir), "batch_time")
    )


def port_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct integers shared by each pair of feeds."""
    return distinct.port_overlap(lines.filter_integer_lines(_lines(spark, sf_dir)))
