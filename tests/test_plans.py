"""Tests for the helpers that balance work across tasks and the physical plans built from them."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallygrid.plans.joins import Lookup, SmallLookup, salted_join
from tallygrid.plans.ordering import find_threshold_keys, running_total
from tallygrid.plans.scratch import materialize, scratch_scope, shared_folder
from tallygrid.queries import clusters, items, outliers
from tests.comparison import assert_same_table, rows


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_skewed_df(session):
    return session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(cramped, how):
    skewed_df = make_skewed_df(cramped)
    small_df = cramped.range(4000).selectExpr("id div 2 * 7 AS key", "id AS value")
    assert_same_table(
        salted_join(skewed_df, small_df, ["key"], how),
        skewed_df.join(small_df, "key", how),
    )


def test_salting_spreads_a_hot_key_over_all_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.tallygrid.hotKeyRows", 100)
    session.conf.set("spark.tallygrid.broadcastBytes", 1000)
    joined_df = salted_join(
        make_skewed_df(session), session.range(30_000).toDF("key"), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.5 * 30_000 / 8


@pytest.mark.parametrize("kind", [Lookup, SmallLookup])
def test_lookup_is_broadcast_only_within_size_threshold(spark, kind):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.tallygrid.broadcastBytes", 1000)

    def get_join_plan(text_length):
        lookup_df = session.range(3).selectExpr(
            "id", f"repeat('x', {text_length}) AS text"
        )
        return get_final_plan(kind(lookup_df, ["id"]).join(session.range(10)))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(1000)


@pytest.mark.parametrize(
    ("n_rows", "text_length", "is_stored"),
    [(20, 9, False), (20, 9_000, True), (20_000, 9, True)],
)
def test_small_lookup_writes_files_only_for_many_or_wide_rows(
    spark, n_rows, text_length, is_stored
):
    lookup_df = spark.range(n_rows).selectExpr(
        "id", f"repeat('x', {text_length}) AS text"
    )
    lookup = SmallLookup(lookup_df, ["id"])
    assert (
        rows(lookup.table) == rows(lookup_df)
        and bool(lookup.table.inputFiles()) == is_stored
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_running_total_handles_keys_beyond_double_precision(request, session):
    keys_df = request.getfixturevalue(session).range(2**62, 2**62 + 3000 * 7, 7)
    totals_df = running_total(keys_df, "id", lit(2), "total")
    assert rows(totals_df) == [(2**62 + 7 * n, 2 * n + 2) for n in range(3000)]
    assert find_threshold_keys(keys_df, "id", lit(2), [2001, 6001, 1]) == [
        2**62 + 7000,
        None,
        2**62,
    ]


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(shared_folder(spark)).path
        )
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_grid_plan_has_one_pruned_scan_and_no_shuffle_after_join(spark, sample):
    plan = get_final_plan(outliers.cell_classify(spark, sample))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<x:double,y:double>"]
    assert "PushedFilters: [IsNotNull(" in plan
    assert "Exchange" not in plan.split("SortMergeJoin")[0]


def test_nearest_centers_need_no_shuffle(spark, sample):
    assert "Exchange" not in get_final_plan(clusters.nearest_center(spark, sample))


@pytest.mark.parametrize(
    "query",
    [
        outliers.exact_outliers,
        outliers.neighbor_counts,
        outliers.neighbor_pairs,
        items.port_overlap,
    ],
)
def test_pairwise_queries_use_equi_joins_without_python_udfs(spark, sample, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_final_plan(query(spark, sample))
    )
