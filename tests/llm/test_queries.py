"""Every text query equals its brute-force version, and its SQL where it has any."""

import duckdb
import pytest

from tallygrid.llm import queries, queries_sql
from tests.comparison import assert_same_table
from tests.llm import expectations

parametrize_queries = pytest.mark.parametrize(
    "name",
    [
        "repeated_bytes_removed",
        "repeated_words_removed",
        "language_model_scores",
        "benchmark_contamination",
        "simhash_groups",
        "quality_verdicts",
        "quality_scores",
        "token_file_contents",
        "packed_pieces",
        "archived_pages",
    ],
)


def run_and_check_query(name, session, folder):
    result = getattr(queries, name)(session, folder).toArrow()
    getattr(expectations, name)(result, folder)
    return result


@parametrize_queries
def test_on_sample_tables(roomy, sample_folder, side_by_side, name):
    result = side_by_side(lambda name: run_and_check_query(name, roomy, sample_folder))
    if sql := getattr(queries_sql, name.upper(), None):
        with duckdb.connect() as connection:
            for table in ("documents", "benchmark", "pages"):
                connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(
                    table
                )
            assert_same_table(result, connection.sql(sql).to_arrow_table())


@parametrize_queries
def test_on_odd_rows_with_the_plans_for_huge_tables(
    tight, odd_folder, side_by_side, name
):
    side_by_side(lambda name: run_and_check_query(name, tight, odd_folder))


@parametrize_queries
def test_on_empty_tables(roomy, empty_folder, side_by_side, name):
    side_by_side(lambda name: run_and_check_query(name, roomy, empty_folder))
