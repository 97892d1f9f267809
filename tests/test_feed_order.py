"""Test streams with varying batch boundaries, out-of-order rows or old files, and table replays."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallygrid.cli import main
from tallygrid.jobs.item_reports import (
    run_distinct_items_report,
    run_frequent_items_report,
    run_text_feed_report,
)
from tallygrid.plans.ordering import estimate_range_bounds, with_range
from tallygrid.settings import BATCH_BYTES_PER_CORE
from tallygrid.sources.feeds import Replay, read_parquet_stream, read_text_stream
from tallygrid.sources.stores import VersionedOutput
from tallygrid.sources.tables import SCHEMAS, table_path
from tallygrid.streaming import ingest
from tallygrid.streaming.job import OutOfOrderError, StreamJob
from tests.catalog import QUERIES, assert_query_result
from tests.comparison import items, rows
from tests.examples import STREAM_ITEMS
from tests.feeding import Inbox, split_table
from tests.odd_tables import START, arrow_table

LINES_SCHEMA = SCHEMAS["item_lines"]


def deliver_seqs(inbox: Inbox, *seqs_per_file: list[int]) -> None:
    for seqs in seqs_per_file:
        lines = [
            (seq, 0, str(seq), None, START + timedelta(seconds=seq)) for seq in seqs
        ]
        inbox.deliver(arrow_table(LINES_SCHEMA, lines))


def test_file_older_than_a_week_is_ingested_after_restart(spark, inbox, folder):
    deliver_seqs(inbox, [1, 2])
    ingest.LineIngest(spark, folder).run(
        read_parquet_stream(spark, inbox.path, LINES_SCHEMA)
    )
    deliver_seqs(inbox, [3])
    old_mtime = time.time() - timedelta(days=8).total_seconds()
    os.utime(min(Path(inbox.path).iterdir()), (old_mtime, old_mtime))
    assert (
        ingest.LineIngest(spark, folder)
        .run(read_parquet_stream(spark, inbox.path, LINES_SCHEMA))
        .count()
        == 3
    )


@pytest.mark.parametrize("follow", [False, True])
def test_prefix_rejects_out_of_order_line_within_its_range(
    spark, inbox, folder, follow
):
    deliver_seqs(inbox, [1, 3, 4], [2, 5])
    stream = read_parquet_stream(spark, inbox.path, LINES_SCHEMA, files_per_batch=1)
    for _ in range(2):
        with pytest.raises(OutOfOrderError, match="seq 2 first arrived after seq 4"):
            ingest.StreamPrefix(spark, folder, 3).run(stream, follow)


def test_prefix_allows_any_order_within_batch_and_late_duplicates(spark, inbox, folder):
    deliver_seqs(inbox, [1, 3, 4], [2, 5], [1, 2, 6])
    prefix_df = ingest.StreamPrefix(spark, folder, 3).run(
        read_parquet_stream(spark, inbox.path, LINES_SCHEMA, 2)
    )
    assert rows(prefix_df.select("seq")) == [(1,), (2,), (3,)]


def test_frequent_report_publishes_nothing_on_out_of_order_input(
    spark, inbox, folder, capsys
):
    deliver_seqs(inbox, [1, 3, 4], [2, 5])
    with pytest.raises(OutOfOrderError):
        run_frequent_items_report(
            read_parquet_stream(spark, inbox.path, LINES_SCHEMA, 1),
            folder,
            3,
            0.5,
            0.1,
            0.1,
        )
    options = "--format parquet --n 3 --phi 0.5 --epsilon 0.1 --delta 0.1"
    with pytest.raises(SystemExit):
        main(["frequent", inbox.path, folder, *options.split()])
    assert "deliver the lines in order" in capsys.readouterr().err
    assert VersionedOutput(spark, folder).edition() is None


def test_distinct_report_handles_out_of_order_input(spark, inbox, folder):
    deliver_seqs(inbox, [1, 3, 4, 6], [2, 5])
    report_df = run_distinct_items_report(
        read_parquet_stream(spark, inbox.path, LINES_SCHEMA, 1), folder, threshold=3
    )
    assert rows(report_df) == [(3, 3, 3, 3)]


@pytest.mark.parametrize("files_per_batch", [1, 2, 9])
def test_text_files_with_same_mtime_form_one_batch(
    spark, inbox, folder, files_per_batch
):
    inbox.deliver("1\n01\njunk")
    inbox.deliver("5")
    inbox.deliver("7\n1", seconds_later=0)
    inbox.deliver("9")
    stream = read_text_stream(spark, inbox.path, files_per_batch)
    assert rows(run_distinct_items_report(stream, folder, threshold=3)) == [
        (2, 5, 3, 7)
    ]
    batches_df = run_text_feed_report(spark, inbox.path, folder, threshold=3)
    assert [row[1:] for row in rows(batches_df)] == [(2, 1, 2, 1, 1), (3, 0, 5, 3, 7)]


def test_replay_resumes_from_failed_batch(spark, folder, monkeypatch):
    replay = Replay(items(spark, STREAM_ITEMS), "seq", n_batches=4)
    original_consume = ingest.StreamPrefix.consume

    def fail_on_second_batch(job, lines, n_earlier, batch_id):
        if batch_id:
            raise InterruptedError
        original_consume(job, lines, n_earlier, batch_id)

    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patcher.setattr(ingest.StreamPrefix, "consume", fail_on_second_batch)
        ingest.StreamPrefix(spark, folder, 15).run(replay)
    prefix_df = ingest.StreamPrefix(spark, folder, 15).run(replay)
    assert rows(prefix_df) == [(n, n, item) for n, item in enumerate(STREAM_ITEMS[:15])]


def test_range_bounds_are_deterministic(spark):
    lines_df = spark.range(100_000).toDF("seq")
    assert estimate_range_bounds(lines_df, "seq", 4) == estimate_range_bounds(
        lines_df, "seq", 4
    )


def test_skewed_first_key_gets_its_own_range(spark):
    lines_df = spark.range(90).selectExpr(
        "timestamp_seconds(1e9 + greatest(id, 39)) AS batch_time"
    )
    bucketed_df = with_range(
        lines_df, "batch_time", estimate_range_bounds(lines_df, "batch_time", 3)
    )
    assert rows(bucketed_df.groupBy("range").count()) == [(0, 40), (1, 20), (2, 30)]


@pytest.fixture(scope="module")
def split_tables(folders, tmp_path_factory) -> str:
    """Split each edge-case streaming table into three files and return the root directory."""
    tables_dir = str(tmp_path_factory.mktemp("split"))
    for name in ("item_lines", "point_arrivals"):
        inbox = Inbox(Path(table_path(tables_dir, name)))
        for part in split_table(pq.read_table(table_path(folders["odd"], name)), 3):
            inbox.deliver(part)
    return tables_dir


@pytest.fixture(scope="module")
def last_batch_ids():
    """Record the ID of the last micro-batch handled in each Spark session."""
    batch_id_by_session = {}
    original_handle = StreamJob._handle

    def record_and_handle(job, batch, batch_id):
        batch_id_by_session[job.spark] = batch_id
        original_handle(job, batch, batch_id)

    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(StreamJob, "_handle", record_and_handle)
        yield batch_id_by_session


@pytest.mark.parametrize(
    "name",
    [
        "stream_outlier_alerts",
        "stream_window_outliers",
        "stream_grid_outliers",
        "frequent_set_changes",
        "frequent_items_report",
        "feed_method_scorecard",
        "distinct_items_report",
        "frequent_items_hourly",
        "frequent_items_sliding",
        "stream_prefix",
        "sticky_sample",
        "item_stream_numbering",
    ],
)
def test_queries_are_correct_across_multiple_micro_batches(
    spark, split_tables, last_batch_ids, side_by_side, name
):
    def check_query(name):
        source = (
            "item_lines" if "item" in QUERIES[name].__module__ else "point_arrivals"
        )
        total_bytes = sum(
            file.stat().st_size
            for file in Path(table_path(split_tables, source)).iterdir()
        )
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 2)
        session.conf.set(
            BATCH_BYTES_PER_CORE.key, total_bytes // (3 * os.cpu_count()) + 1
        )
        assert_query_result(name, QUERIES[name](session, split_tables), split_tables)
        assert last_batch_ids[session] >= 2

    side_by_side(check_query)
