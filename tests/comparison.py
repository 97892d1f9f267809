"""Helpers for building test DataFrames and comparing results against DuckDB or expected rows."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallygrid.sources.tables import SCHEMAS, table_path
from tests.odd_tables import arrow_table


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL against the standard tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(folder, name))
            if path.exists():
                files = path / "[!_.]*" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Make timestamps timezone-naive and sort rows, using floating-point columns last."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        _normalize_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif actual_col != expected_col:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def frame(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, list(values)))


def points(spark: SparkSession, coordinates: Iterable[Sequence[float]]) -> DataFrame:
    """Create a points DataFrame with ``point_id`` numbered from 0 in input order."""
    records = (
        (point_id, float(x), float(y)) for point_id, (x, y) in enumerate(coordinates)
    )
    return frame(spark, "point_id long, x double, y double", records)


def items(spark: SparkSession, values: Iterable[str]) -> DataFrame:
    """Create an items DataFrame with ``seq`` numbered from 0 in input order."""
    return frame(spark, "seq long, item string", enumerate(values))


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )
