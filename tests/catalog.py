"""Registry of built-in queries, with helpers to validate their results."""

from importlib import import_module

from pyspark.sql import DataFrame

from tallygrid.queries import all_queries
from tests import guarantees
from tests.comparison import assert_same_table, run_sql

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


def assert_query_result(name: str, result: DataFrame, folder: str) -> None:
    if sql := get_reference_sql(name):
        assert_same_table(result, run_sql(sql, folder))
    else:
        getattr(guarantees, name)(result.toArrow().to_pandas(), folder)
