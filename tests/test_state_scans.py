"""The state scanned by a small, localized micro-batch stays roughly constant as history grows."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_add

from tallygrid.operators.proximity import AffectedRegion
from tallygrid.sources.stores import AppendTable
from tallygrid.streaming import cells, counts, outliers
from tests.comparison import points
from tests.odd_tables import START

BATCH_ROWS = 2_000


def count_scanned_rows(spark: SparkSession, job_group: str, action) -> int:
    """Run ``action`` and return the total number of input records read by its Spark jobs."""
    context = spark.sparkContext
    context.setJobGroup(job_group, job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)


def make_batch(spark: SparkSession, batch_id: int, n_rows: int) -> DataFrame:
    """Build item/point rows. Batches share items, but each starts in its own region and hour."""
    key = col("id") + batch_id * 10**6
    start_time = lit(START + timedelta(hours=batch_id))
    return spark.range(0, n_rows, 1, 1).select(
        *(key.alias(name) for name in ("seq", "point_id", "arrival_id")),
        (1000 * batch_id + 0.3 * col("id")).alias("x"),
        (col("id") / 100).alias("y"),
        (col("id") % 500).cast("string").alias("item"),
        timestamp_add("millisecond", "id", start_time).alias("batch_time"),
    )


def test_append_table_scan_stays_bounded_as_batches_accumulate(spark, folder):
    table = AppendTable(spark, folder, "x double, y double", sorted_by="x")
    region = AffectedRegion(points(spark, [(2010, 3)]), 2.0)
    rows_read = {}
    for batch_id in range(50):
        table.write(make_batch(spark, batch_id, BATCH_ROWS), batch_id)
        if batch_id + 1 in (5, 50):
            rows_read[batch_id + 1] = count_scanned_rows(
                spark, f"{batch_id}", region.filter(table.read()).count
            )
    assert 0 < rows_read[50] <= 2 * rows_read[5] <= 2 * BATCH_ROWS
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 4


JOBS = {
    "alerts": lambda spark, state_dir, _: outliers.OutlierAlerts(
        spark, state_dir, 1.0, 5
    ),
    "grid": lambda spark, state_dir, _: cells.HourlyGridOutliers(
        spark, state_dir, 1.0, 5
    ),
    "scoring": lambda spark, state_dir, points_df: outliers.PointScoring(
        spark, state_dir, points_df, 1.0, 5
    ),
    "changes": lambda spark, state_dir, _: counts.FrequentSetLog(spark, state_dir, 0.5),
}


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_avoids_full_history_scan(spark, tmp_path, name):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    history_df = make_batch(session, 0, 50 * BATCH_ROWS)
    job = JOBS[name](session, str(tmp_path), history_df)
    job.set_up()
    if name != "scoring":
        job.process(job.prepare(history_df), 0)
    batch_df = job.prepare(make_batch(session, 1, 10))
    assert (
        0
        < count_scanned_rows(session, name, lambda: job.process(batch_df, 1))
        < 5 * BATCH_ROWS
    )


def test_small_batch_avoids_full_change_log_scan(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    job = counts.FrequentSetLog(session, folder, 0.5)
    history_df, batch_df = (
        job.prepare(
            make_batch(session, batch_id, size).withColumn(
                "item", expr("string(seq % 2)")
            )
        )
        for batch_id, size in enumerate([50 * BATCH_ROWS, 10])
    )
    job.set_up()
    job.process(history_df, 0)
    assert (
        0
        < count_scanned_rows(session, "log", lambda: job.process(batch_df, 1))
        < 5 * BATCH_ROWS
    )
    # The second item enters the frequent set on each occurrence and leaves on the next line.
    assert job.result().count() == 50 * BATCH_ROWS + 10
