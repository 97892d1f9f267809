"""Standard input tables, each a Parquet file or directory at ``<folder>/<name>.parquet``."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrid.functions.geometry import is_valid_point

SCHEMAS = {
    "points": "point_id long, set_id long, x double, y double",
    "point_lines": "line_id long, file_name string, line_text string",
    "point_arrivals": (
        "arrival_id long, set_id long, x double, y double, seen_at timestamp, batch_time timestamp"
    ),
    "point_edits": (
        "edit_id long, point_id long, edit_kind string, set_id long, x double, y double, "
        "edited_at timestamp"
    ),
    "point_reviews": "review_id long, point_id long, is_anomaly boolean",
    "point_runs": "run_id long, set_id long, param_d double, param_m int, param_k int, param_l int",
    "known_centers": "center_id long, x double, y double",
    "embeddings": "vec_id long, embedding array<float>",
    "item_lines": "seq long, port long, item string, sent_at timestamp, batch_time timestamp",
    "item_runs": (
        "run_id long, port long, param_n long, phi double, epsilon double, delta double, "
        "threshold long"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def literal_table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a small local relation, e.g. of parameters. Arrow avoids the job a list would need."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of ``points`` that have valid coordinates."""
    return read_table(spark, folder, "points").where(is_valid_point())


def read_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of ``known_centers`` that have valid coordinates."""
    return read_table(spark, folder, "known_centers").where(is_valid_point())
