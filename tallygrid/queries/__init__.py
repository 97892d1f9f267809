"""Predefined queries: functions of ``(spark, sf_dir)`` that apply operators to the standard tables.

``sf_dir`` is a folder laid out as in :mod:`tallygrid.sources.tables`. Queries write only to scratch
space; to persist the output, call the job or streaming class with a folder of your own.

Each module has a companion ``*_sql`` module with reference implementations in plain DuckDB SQL.
These are written for clarity, not speed, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallygrid.queries import (
    clusters,
    item_streams,
    items,
    outliers,
    point_streams,
    point_tables,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions keyed by name, ordered by module."""
    return {
        name: query
        for module in (
            outliers,
            point_tables,
            clusters,
            items,
            item_streams,
            point_streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
