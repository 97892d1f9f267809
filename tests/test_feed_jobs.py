"""Test streaming jobs: automatic termination, side outputs, bounded state and restarts."""

from datetime import timedelta

import numpy as np
import pytest

from tallygrid.cli import main
from tallygrid.jobs.item_reports import (
    run_distinct_items_report,
    run_frequent_items_report,
)
from tallygrid.jobs.item_rollups import DailyItemCounts, run_merged_frequent_items
from tallygrid.operators.sampling import compare_methods
from tallygrid.parameters import FrequencyGoal, ParameterError
from tallygrid.queries.items_sql import ITEM_COUNTS_DAILY_MERGE
from tallygrid.sources.feeds import (
    Replay,
    read_parquet_stream,
    read_text_stream,
    stream_table,
)
from tallygrid.sources.stores import VersionedOutput
from tallygrid.sources.tables import SCHEMAS, read_table
from tallygrid.streaming import (
    cells,
    centers,
    counts,
    distinct,
    ingest,
    outliers,
    samplers,
)
from tests.comparison import assert_same_table, frame, items, points, rows, run_sql
from tests.examples import STREAM_ITEMS
from tests.guarantees import farthest_first, squared_distances
from tests.odd_tables import START, arrow_table


def deliver_stream_in_chunks(inbox):
    for start in range(0, len(STREAM_ITEMS), 7):
        inbox.deliver("\n".join(STREAM_ITEMS[start : start + 7]))


def make_arrivals(spark, positions):
    return points(spark, positions).withColumnRenamed("point_id", "arrival_id")


def test_frequent_report_stops_mid_batch_on_unbounded_text_stream(spark, inbox, folder):
    deliver_stream_in_chunks(inbox)
    stream = read_text_stream(spark, inbox.path, files_per_batch=2)
    report_df = run_frequent_items_report(
        stream, folder, 20, 0.25, 0.15, 0.5, follow=True
    )
    assert rows(report_df.filter("method = 'exact'")) == [
        ("exact", "3", "+", 1, 7, 2),
        ("exact", "7", "+", 2, 7, 2),
    ]
    expected_df = compare_methods(
        items(spark, STREAM_ITEMS[:20]), FrequencyGoal(0.25, 0.15, 0.5)
    )
    assert_same_table(report_df, expected_df)
    assert_same_table(VersionedOutput(spark, folder).read("report"), report_df)
    assert VersionedOutput(spark, folder).read("methods").count() == 3
    assert not spark.streams.active


def test_distinct_report_includes_entire_batch_that_crosses_threshold(
    spark, inbox, folder
):
    deliver_stream_in_chunks(inbox)
    stream = read_text_stream(spark, inbox.path, files_per_batch=1)
    assert rows(run_distinct_items_report(stream, folder, 20, follow=True)) == [
        (3, 21, 8, 555)
    ]


def test_distinct_report_stops_at_threshold_without_waiting_for_input(
    spark, inbox, folder
):
    inbox.deliver("1\n2")
    stream = read_text_stream(spark, inbox.path)
    assert rows(run_distinct_items_report(stream, folder, 2, follow=True)) == [
        (1, 2, 2, 2)
    ]


def test_prefix_accepts_any_streaming_source_with_item_column(spark, folder):
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=30, numPartitions=1
    )
    stream = rate_stream.selectExpr("string(value) AS item")
    prefix_df = ingest.StreamPrefix(spark, folder, 45).run(stream, follow=True)
    assert rows(prefix_df) == [(n, n, str(n)) for n in range(45)]


def test_batch_split_across_micro_batches_is_fully_processed(spark, inbox, folder):
    schema = "seq long, item string, batch_time timestamp"
    next_batch_time = START + timedelta(seconds=1)
    inbox.deliver(
        arrow_table(schema, [(0, "1", START), (1, "junk", START), (2, "01", START)])
    )
    inbox.deliver(arrow_table(schema, [(3, "5", START), (4, "9", next_batch_time)]))
    job = distinct.DistinctStatistics(spark, folder, threshold=1)
    assert rows(
        job.run(read_parquet_stream(spark, inbox.path, schema, 1), follow=True)
    ) == [(1, 3, 2, 5)]
    assert rows(job.batches().select("batch_size")) == [(3,)]
    assert rows(job.set_aside.read().select("seq", "item")) == [(1, "junk")]


def test_reports_reject_invalid_parameters(spark, inbox, folder):
    stream = read_text_stream(spark, inbox.path)
    with pytest.raises(ParameterError):
        run_frequent_items_report(stream, folder, 0, 0.25, 0.15, 0.5)
    with pytest.raises(ParameterError):
        run_distinct_items_report(stream, folder, 0)


def test_cli_resumes_only_with_same_parameters(spark, inbox, folder, capsys):
    for lines, expected_output in [("4\n4", "|2      |1 "), ("-3", "|3      |2 ")]:
        inbox.deliver(lines)
        main(["distinct", inbox.path, folder, "--threshold", "9"])
        assert expected_output in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["distinct", inbox.path, folder, "--threshold", "8"])
    assert "was started with" in capsys.readouterr().err


def test_text_line_numbering_is_stable_across_restarts(spark, inbox, folder):
    for files in (["a\nb", "c"], [""], ["d\na"]):
        for text in files:
            inbox.deliver(text)
        numbered_df = ingest.LineNumbering(spark, folder).run(
            read_text_stream(spark, inbox.path)
        )
    assert rows(numbered_df) == [
        (0, 0, "a"),
        (1, 0, "b"),
        (2, 0, "c"),
        (3, 1, "d"),
        (4, 1, "a"),
    ]


def test_reservoir_sample_is_independent_of_batching(spark, folders, folder):
    lines_df = read_table(spark, folders["odd"], "item_lines")
    single_batch_source = stream_table(spark, folders["odd"], "item_lines")
    single_batch_df = samplers.ReservoirSample(spark, f"{folder}/1", 50).run(
        single_batch_source
    )
    multi_batch_df = samplers.ReservoirSample(spark, f"{folder}/2", 50).run(
        Replay(lines_df, None, 3)
    )
    assert single_batch_df.count() == 50
    assert_same_table(single_batch_df, multi_batch_df)


def test_streaming_kcenter_uses_bounded_summary(spark, folder):
    positions = (
        np.random.default_rng(0).normal(0, 1, (6000, 2)) * np.arange(6000)[:, None]
    )
    jobs = [centers.StreamingKCenter(spark, f"{folder}/{n}", k=2) for n in range(2)]
    centers_df = jobs[0].run(Replay(make_arrivals(spark, positions), "arrival_id", 3))
    assert_same_table(
        centers_df, jobs[1].run(Replay(make_arrivals(spark, positions), None, 1))
    )
    assert 128 <= jobs[0].summary.read().count() <= 512
    streaming_radius, reference_radius = (
        squared_distances(positions, center_positions).min(1).max() ** 0.5
        for center_positions in (
            rows(centers_df.select("x", "y")),
            positions[farthest_first(positions, 2)],
        )
    )
    assert streaming_radius <= 2.41 * reference_radius


def test_hot_cells_use_bounded_number_of_counters(spark, folder):
    positions = [(0, 0) if n % 3 == 0 else (n, n) for n in range(900)]
    job = cells.HotCells(spark, folder, distance=1.0, phi=0.3, epsilon=0.1)
    ((i, j, size),) = rows(
        job.run(Replay(make_arrivals(spark, positions), "arrival_id", 3))
    )
    assert (i, j) == (0, 0) and 210 <= size <= 300
    assert job.counters.read().count() <= 10


@pytest.mark.parametrize(
    ("table", "job", "expected"),
    [
        ("item_lines", lambda s, f: counts.HourlyFrequentItems(s, f, 0.5), [2, 3]),
        (
            "point_arrivals",
            lambda s, f: outliers.WindowOutliers(s, f, 1.0, 5, 60),
            [2, 3],
        ),
        (
            "point_arrivals",
            lambda s, f: cells.CellCounts(s, f, points(s, []), 1.0),
            [4],
        ),
    ],
    ids=["late lines", "late points", "unusable points"],
)
def test_late_or_invalid_rows_are_quarantined_once(spark, folder, table, job, expected):
    late_cutoff = START - timedelta(minutes=10)
    event_times = [
        (1, late_cutoff),
        (2, late_cutoff - timedelta(microseconds=1)),
        (3, None),
        (3, None),
    ]
    if table == "item_lines":
        input_rows = [
            (key, 0, "7", event_time, START) for key, event_time in event_times
        ]
    else:
        input_rows = [
            (key, 0, 0.0, 0.0, event_time, START) for key, event_time in event_times
        ]
        input_rows.append((4, 0, None, 0.0, START, START))
    stream_job = job(spark, folder)
    stream_job.run(Replay(frame(spark, SCHEMAS[table], input_rows), None, 1))
    assert [row[0] for row in rows(stream_job.set_aside.read())] == expected


def test_daily_loads_are_idempotent_and_order_independent(spark, folders, folder):
    lines_df = read_table(spark, folders["odd"], "item_lines")
    DailyItemCounts(spark, folder).merge_day(lines_df, START.date() + timedelta(days=1))
    resumed_counts = DailyItemCounts(spark, folder)
    for _ in range(2):
        resumed_counts.merge_all(lines_df)
    assert_same_table(
        resumed_counts.read(), run_sql(ITEM_COUNTS_DAILY_MERGE, folders["odd"])
    )


def test_partial_day_is_completed_by_later_load(spark, folders, folder):
    lines_df = read_table(spark, folders["odd"], "item_lines")
    daily_counts = DailyItemCounts(spark, folder)
    daily_counts.merge_all(
        lines_df.filter(lines_df.batch_time < START + timedelta(hours=6))
    )
    daily_counts.merge_all(lines_df)
    assert_same_table(
        daily_counts.read(), run_sql(ITEM_COUNTS_DAILY_MERGE, folders["odd"])
    )


def test_summaries_stay_small_and_bound_true_counts(spark, folder):
    values = (
        [(1, "hot")] * 60 + [(2, "hot")] * 3 + [(n % 2 + 1, str(n)) for n in range(200)]
    )
    numbered_rows = ((seq, *value) for seq, value in enumerate(values))
    lines_df = frame(spark, "seq long, port long, item string", numbered_rows)
    assert rows(run_merged_frequent_items(lines_df, folder, 0.2, 0.1)) == [
        ("hot", 60, 63)
    ]
    assert VersionedOutput(spark, folder).read("summaries").count() == 3
