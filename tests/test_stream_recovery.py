"""Streaming results are unaffected by micro-batch boundaries, restarts, replays and compaction."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallygrid.operators.summaries import CountMinSketch
from tallygrid.parameters import FrequencyGoal
from tallygrid.queries import shared_sql
from tallygrid.queries.items import GOAL
from tallygrid.sources.feeds import read_parquet_stream
from tallygrid.sources.tables import SCHEMAS, read_points, read_table, table_path
from tallygrid.streaming import (
    cells,
    centers,
    counts,
    distinct,
    ingest,
    outliers,
    samplers,
)
from tallygrid.streaming.quantiles import ItemQuantiles
from tests.catalog import QUERIES, assert_query_result
from tests.comparison import run_sql
from tests.feeding import Inbox, split_table, undo_last_commit
from tests.guarantees import PERCENTILES

# Jobs that stop at an exact row count need ordered input. All others receive it out of order.
ORDER_COLUMNS = {
    "stream_prefix": "seq",
    "frequent_items_report": "seq",
    "sticky_sample": "seq",
}

STREAMING_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__.endswith("_streams")
]


def job_settings(spark, data_dir):
    """Map each streaming query to its job class and the arguments after the state directory."""
    n_lines, n_items, n_integers = (
        run_sql(f"FROM {relation}", data_dir).num_rows
        for relation in (shared_sql.LINES, shared_sql.ITEMS, shared_sql.INTEGERS)
    )
    points_df = read_points(spark, data_dir)
    port_counts = (
        f"SELECT port, count(item) AS n_items FROM {shared_sql.LINES} GROUP BY port"
    )
    port_counts = spark.createDataFrame(run_sql(port_counts, data_dir))
    return {
        "feed_method_scorecard": (
            samplers.FeedScorecard,
            port_counts,
            FrequencyGoal(0.1, 0.02, 1e-6),
        ),
        "stream_item_quantiles": (ItemQuantiles, PERCENTILES),
        "frequent_items_report": (
            samplers.FrequentItemsComparison,
            n_items * 9 // 10,
            GOAL,
        ),
        "distinct_items_report": (
            distinct.DistinctStatistics,
            -(-n_integers * 9 // 10),
        ),
        "stream_distinct_stats": (distinct.DistinctStatistics, None),
        "item_stream_scan": (ingest.LineIngest,),
        "item_stream_numbering": (ingest.LineNumbering,),
        "stream_prefix": (ingest.StreamPrefix, n_items * 9 // 10),
        "stream_item_counts": (counts.ItemCounts,),
        "stream_top_items": (counts.TopItems, 10),
        "frequent_items_hourly": (counts.HourlyFrequentItems, 0.02),
        "frequent_items_sliding": (counts.SlidingFrequentItems, 0.05, 6),
        "frequent_set_changes": (counts.FrequentSetLog, 0.01),
        "reservoir_sample": (samplers.ReservoirSample, 2000),
        "sticky_sample": (samplers.StickySample, n_items, GOAL),
        "item_count_sketch": (samplers.CountSketch, CountMinSketch(0.0001, 0.007)),
        "stream_batch_sizes": (distinct.BatchLedger, -(-n_lines * 9 // 10)),
        "stream_distinct_items": (distinct.DistinctItems,),
        "distinct_items_approx": (distinct.DistinctSketches,),
        "stream_cell_counts": (cells.CellCounts, points_df, 1.0),
        "stream_hot_cells": (cells.HotCells, 10.0, 0.004, 0.002),
        "stream_grid_outliers": (cells.HourlyGridOutliers, 1.0, 5),
        "stream_point_scoring": (outliers.PointScoring, points_df, 1.0, 5),
        "stream_window_outliers": (outliers.WindowOutliers, 1.0, 5, 60),
        "stream_outlier_alerts": (outliers.OutlierAlerts, 1.0, 5),
        "stream_kcenter": (centers.StreamingKCenter, 20),
        "stream_center_drift": (centers.CenterDrift, points_df, 50),
    }


def check_recovery(spark, compacting, data_dir: str, work_dir: Path, name: str) -> None:
    job_class, *job_args = job_settings(spark, data_dir)[name]
    source = "item_lines" if "item" in QUERIES[name].__module__ else "point_arrivals"
    table = pq.read_table(table_path(data_dir, source))
    first, second, third = split_table(
        table.sort_by(ORDER_COLUMNS[name]) if name in ORDER_COLUMNS else table, 3
    )
    inbox = Inbox(work_dir / "inbox")
    state_dir = work_dir / "state"

    def restart_job(session=spark):
        job = job_class(session, str(state_dir), *job_args)
        job.run(
            read_parquet_stream(session, inbox.path, SCHEMAS[source], files_per_batch=1)
        )
        return job

    inbox.deliver(first)
    restart_job()
    undo_last_commit(state_dir, lose_last_write=False)
    inbox.deliver(second)
    restart_job()
    undo_last_commit(state_dir, lose_last_write=True)
    inbox.deliver(third)
    job = restart_job(compacting)

    if isinstance(job, samplers.CountSketch):
        result_df = job.estimate(
            read_table(spark, data_dir, source).select("item").dropna().distinct()
        )
    else:
        result_df = job.result()
    assert_query_result(name, result_df, data_dir)


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_recovers_from_two_crashes_across_three_batches(
    spark, compacting, folders, tmp_path, side_by_side, name
):
    data_dir = folders["odd"]
    side_by_side(
        lambda name: check_recovery(spark, compacting, data_dir, tmp_path / name, name)
    )
