"""Check each built-in query against its reference SQL, or its guarantees if it has no SQL."""

import pytest

from tests.catalog import QUERIES, assert_query_result

parametrize_queries = pytest.mark.parametrize("name", QUERIES)


def make_query_checker(session, data_dir):
    return lambda name: assert_query_result(
        name, QUERIES[name](session, data_dir), data_dir
    )


@parametrize_queries
def test_on_sample_tables(spark, sample, side_by_side, name):
    side_by_side(make_query_checker(spark, sample))


@parametrize_queries
def test_on_edge_case_rows_with_large_table_plans(cramped, folders, side_by_side, name):
    side_by_side(make_query_checker(cramped, folders["odd"]))


@parametrize_queries
def test_on_empty_tables(spark, folders, side_by_side, name):
    side_by_side(make_query_checker(spark, folders["empty"]))
