"""End-to-end tests for point jobs: ingestion, validation, quarantine and output."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from tallygrid.cli import main
from tallygrid.jobs import models
from tallygrid.jobs.point_editing import GridStore, PointStore
from tallygrid.jobs.point_loading import PointLoader, export_clean_points
from tallygrid.jobs.point_reports import (
    ZeroRadiusError,
    run_kcenter_outliers,
    run_outlier_report,
)
from tallygrid.jobs.runs import run_kcenter_requests
from tallygrid.operators import grid, learning
from tallygrid.parameters import ParameterError
from tallygrid.queries.point_tables_sql import POINT_EDITS_MERGE
from tallygrid.sources.point_files import (
    select_valid_points,
    parse_point_lines,
    read_point_files,
)
from tallygrid.sources.stores import VersionedOutput
from tallygrid.sources.tables import SCHEMAS, read_points, read_table
from tests.comparison import assert_same_table, frame, points, rows, run_sql
from tests.examples import TINY_POINTS
from tests.guarantees import area_under_curve
from tests.odd_tables import START


@pytest.fixture
def point_files(tmp_path) -> str:
    input_dir = tmp_path / "input"
    (input_dir / "more").mkdir(parents=True)
    lines = [f"{x},{y}" for x, y in TINY_POINTS]
    (input_dir / "a.txt").write_text("\n".join(lines[:6]) + "\n")
    (input_dir / "more" / "b.txt").write_bytes(
        "\r\n".join([*lines[6:], "x,y"]).encode()
    )
    return str(input_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_outlier_report_from_files(spark, point_files, output):
    report_df = run_outlier_report(
        spark, point_files, output, 1.0, 3, k=1, partitions=3
    )
    assert rows(report_df) == [
        ("outliers", 1, None, None, None, None, 7),
        ("points", 1, None, None, None, None, 13),
        ("small_cell", 1, None, None, -12, 19, 1),
        ("sure", 1, None, None, None, None, 6),
        ("top_outlier", 1, -4.0, 7.0, None, None, 1),
        ("uncertain", 1, None, None, None, None, 2),
    ]
    rejected_df = VersionedOutput(spark, output).read("rejected")
    assert rows(rejected_df.drop("file_name")) == [(13, "x,y", "not_number")]
    grid_only_df = run_outlier_report(
        spark, point_files, output, 1.0, 3, k=1, exact=False
    )
    assert rows(grid_only_df) == rows(report_df.where("section NOT LIKE '%outlier%'"))


def test_clustering_report_from_files(spark, point_files, output):
    report_df = run_kcenter_outliers(
        spark, point_files, output, max_neighbors=3, k=4, buckets=2
    )
    assert rows(report_df) == [(13, pytest.approx(1.41421356), 6, 2)]
    centers_df = (
        VersionedOutput(spark, output).read("centers").select("center_rank", "point_id")
    )
    assert rows(centers_df) == [(1, 0), (2, 10), (3, 9), (4, 8)]
    with pytest.raises(ZeroRadiusError):
        run_kcenter_outliers(spark, point_files, output, max_neighbors=3, k=10)


def test_tiny_clustering_radius_is_not_treated_as_zero(spark, tmp_path, output):
    (tmp_path / "close.txt").write_text("0,0\n5e-8,0\n9,9\n")
    report_df = run_kcenter_outliers(
        spark, str(tmp_path / "close.txt"), output, max_neighbors=1, k=2
    )
    assert rows(report_df) == [(3, pytest.approx(5e-8), 1, 2)]


def test_reports_reject_invalid_requests_without_writing_output(
    spark, point_files, output
):
    with pytest.raises(ParameterError):
        run_outlier_report(spark, point_files, output, 0.0, 3, 1)
    with pytest.raises(ParameterError):
        run_kcenter_outliers(spark, point_files, output, 3, k=2, buckets=0)
    with pytest.raises(FileNotFoundError):
        run_outlier_report(spark, f"{point_files}/missing", output, 1.0, 3, 1)
    with pytest.raises(PySparkException, match=r"not_number.*b\.txt: x,y"):
        run_outlier_report(spark, point_files, output, 1.0, 3, 1, strict=True)
    assert not Path(output).exists()


@pytest.mark.parametrize("line", [None, "8", "nan,inf", "1e9,0"])
def test_strict_parsing_raises_even_when_only_counting_rows(spark, line):
    lines_df = frame(
        spark, SCHEMAS["point_lines"], [(0, "f", "5,6,7"), (1, "f", line)]
    ).repartition(1)
    with pytest.raises(PySparkException, match="bad line"):
        parse_point_lines(lines_df, strict=True).count()


def test_line_ids_do_not_depend_on_file_splits(spark, tmp_path):
    for name, numbers in {"a": range(30), "b": range(30, 500)}.items():
        (tmp_path / name).write_text("".join(f"{n},0\n" for n in numbers))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    small_split_session.conf.set("spark.sql.files.openCostInBytes", 1)
    for session in (spark, small_split_session):
        points_df = select_valid_points(read_point_files(session, str(tmp_path)))
        assert rows(points_df) == [(n, n, 0) for n in range(500)]


def test_incremental_load_ingests_only_new_files(spark, point_files, output):
    loader = PointLoader(spark, output)
    loader.load_files(point_files)
    before = rows(loader.points.read())
    Path(point_files, "0-sorts-first.txt").write_text("1,2\n\n")
    loader.load_files(point_files)
    after = rows(loader.points.read())
    assert len(before) == 13 and after[:13] == before and after[13][2:] == (1, 2)
    quarantined_df = loader.quarantine.read().select("line_text", "status")
    assert rows(quarantined_df) == [("", "blank"), ("x,y", "not_number")]
    Path(point_files, "a.txt").write_text("1,2\n")
    with pytest.raises(ValueError, match="has changed"):
        loader.load_files(point_files)


def test_export_round_trips_and_replaces_previous_version(spark, output):
    clean_rows = [
        (1, 5, 0.1 + 0.2, 1e-5),
        (2, None, -0.0, 5e-324),
        (3, 5, 1e7, 0.0),
        (4, 5, 1e7, 1 / 3),
    ]
    points_df = frame(
        spark, SCHEMAS["points"], [*clean_rows, (5, 5, 9.0, 9.0), (6, 6, None, 0.0)]
    )
    export_clean_points(points_df, output, 1.0, max_neighbors=0)
    export_clean_points(points_df, output, 1.0, max_neighbors=1)
    published = VersionedOutput(spark, output)
    exported_df = read_point_files(spark, output)
    assert rows(exported_df.select("x", "y")) == sorted(row[2:] for row in clean_rows)
    assert read_point_files(spark, f"{published.path('points')}/set_id=5").count() == 3
    excluded_df = published.read("left_out").select("point_id", "reason")
    assert rows(excluded_df) == [(5, "outlier"), (6, "unusable")]


def test_merges_out_of_order_edits_and_refreshes_grid(spark, folders, output):
    edits_df = read_table(spark, folders["odd"], "point_edits")
    is_recent = col("edited_at") > START + timedelta(hours=12)
    point_store = PointStore(spark, output)
    point_store.initialize(read_table(spark, folders["odd"], "points"))
    grid_store = GridStore(point_store, 1.0, 5)
    for batch_df in (
        edits_df.where(is_recent).where("edit_id % 2 = 0"),
        edits_df.where(~is_recent),
    ):
        point_store.merge(batch_df)
    grid_store.refresh()
    point_store.merge(edits_df.where(is_recent))
    assert not grid_store.refresh().isEmpty()
    point_store.merge(edits_df)
    assert grid_store.refresh().isEmpty()

    assert_same_table(point_store.read(), run_sql(POINT_EDITS_MERGE, folders["odd"]))
    recomputed_df = grid.classify_cells(
        grid.cell_counts(point_store.read(), 1.0), 5
    ).drop("n3", "n7")
    assert_same_table(grid_store.cells.read(), recomputed_df)
    invalid_edits_df = edits_df.where(
        "coalesce(edit_kind, '') NOT IN ('put', 'delete')"
    ).distinct()
    assert_same_table(point_store.quarantine.read(), invalid_edits_df)


def test_invalid_runs_are_rejected_with_a_reason(spark, output):
    runs_df = frame(
        spark,
        SCHEMAS["point_runs"],
        [(1, 0, None, None, 3, 2), (2, 0, 1.0, 5, 3, None)],
    )
    points_df = points(spark, TINY_POINTS).withColumn("set_id", lit(0).cast("long"))
    assert rows(run_kcenter_requests(points_df, runs_df, output)) == [
        (1, True, 13, 6, 3, pytest.approx(7.6694198)),
        (2, False, None, None, None, None),
    ]
    rejected_df = (
        VersionedOutput(spark, output).read("rejected").select("run_id", "reason")
    )
    assert rows(rejected_df) == [(2, "param_l must be at least 1")]


def test_kcenter_writes_every_assignment(spark, output):
    models.run_kcenter(points(spark, TINY_POINTS), output, k=4)
    assignments = (
        VersionedOutput(spark, output).read("assignments").orderBy("point_id").collect()
    )
    assert [row.center_rank for row in assignments] == [1] * 7 + [4, 4, 3, 2, 2, 2]


def test_saved_kmeans_model_reproduces_clusters(spark, output):
    points_df = points(spark, TINY_POINTS)
    clusters_df = models.run_kmeans(points_df, output, k=4)
    sizes_df = (
        models.load_kmeans(spark, output)
        .assign(points_df)
        .groupBy("cluster_no")
        .count()
    )
    assert rows(sizes_df) == rows(clusters_df.select("cluster_no", "n_points"))
    assert rows(sizes_df) == [(1, 1), (2, 7), (3, 2), (4, 3)]


def test_saved_classifier_uses_holdout_labels_only_for_evaluation(
    spark, sample, output
):
    points_df = read_points(spark, sample)
    labels_df = read_table(spark, sample, "point_reviews")
    scores_df = models.run_anomaly_classifier(points_df, labels_df, output, 1.0)
    holdout = scores_df.join(
        labels_df.dropna().where("point_id % 5 = 0"), "point_id"
    ).toPandas()
    quality = VersionedOutput(spark, output).read("quality").first()
    assert quality.n_examples == len(holdout)
    assert quality.auc == pytest.approx(
        area_under_curve(holdout.score, holdout.is_anomaly)
    )

    flipped_labels_df = labels_df.withColumn(
        "is_anomaly", expr("is_anomaly != (point_id % 5 = 0)")
    )
    models.run_anomaly_classifier(points_df, flipped_labels_df, output, 1.0)
    features_df = learning.compute_density_features(points_df, 1.0)
    rescored_df = learning.score_points(
        models.load_classifier(spark, output), features_df
    )
    assert_same_table(rescored_df.select("point_id", "score"), scores_df)


def test_cli_prints_results_and_validation_errors(spark, point_files, output, capsys):
    main(["kcenter", point_files, output, "--max-neighbors", "3", "--centers", "3"])
    assert "|13      |7.6694" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(
            [
                "outliers",
                point_files,
                output,
                "--distance",
                "-1",
                "--max-neighbors",
                "3",
            ]
        )
    assert "distance must be" in capsys.readouterr().err


def test_cli_lists_and_runs_queries(spark, folders, output, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "point_count\n    The number of usable points" in capsys.readouterr().out
    main(["query", folders["empty"], output, "--name", "point_count"])
    assert rows(VersionedOutput(spark, output).read("result")) == [(0,)]
