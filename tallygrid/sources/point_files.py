"""Read and write headerless text files with one ``x,y`` point per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    get,
    lit,
    raise_error,
    split,
    when,
)

from tallygrid.filesystem import HadoopPath
from tallygrid.functions.geometry import is_valid_point
from tallygrid.functions.parsing import decimal_value, is_blank
from tallygrid.plans.ordering import number_rows, with_scan_order
from tallygrid.plans.scratch import materialize
from tallygrid.sources.stores import VersionedOutput


def parse_point_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``status``, ``x`` and ``y`` to rows with a ``file_name`` and a ``line_text``.

    The status is the first match among ``blank``, ``one_field``, ``not_number``,
    ``out_of_range`` and ``ok``; fields after the second are ignored. Valid lines keep their
    coordinates and invalid lines keep their raw text. In strict mode an invalid line fails any
    action on the result, including ``count()``.
    """
    text = col("line_text")

    def reject_line(reason: str) -> Column:
        if not strict:
            return lit(reason)
        return raise_error(
            format_string(f"bad line ({reason}) in %s: %s", "file_name", text)
        )

    status = (
        when(is_valid_point(), "ok")
        .when(is_blank(text), reject_line("blank"))
        .when(~text.contains(","), reject_line("one_field"))
        .when(col("x").isNull() | col("y").isNull(), reject_line("not_number"))
        .otherwise(reject_line("out_of_range"))
    )
    is_ok = col("status") == "ok"
    parsed = (
        lines.withColumn("fields", split(text, ",", 3))
        .withColumns(
            {axis: decimal_value(get("fields", i)) for i, axis in enumerate("xy")}
        )
        .withColumn("status", status)
        .withColumns({axis: when(is_ok, col(axis)) for axis in "xy"})
        .withColumn("line_text", when(~is_ok, text))
        .select(*lines.columns, "status", "x", "y")
    )
    return parsed.filter(is_ok) if strict else parsed


def select_valid_points(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as ``point_id, x, y``."""
    return parsed.filter("status = 'ok'").selectExpr("line_id AS point_id", "x", "y")


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their file name, raw text and rejection reason (``status``)."""
    return parsed.filter("status != 'ok'").select(
        "line_id", "file_name", "line_text", "status"
    )


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``line_text`` and the input split offset from a file or directory tree.

    If ``path`` is an export's output directory, read the points of its current version.
    """
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"no such file or folder: {path}")
    if (export_output := VersionedOutput(spark, path)).edition() is not None:
        path = export_output.path("points")
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS file_offset",
        "value AS line_text",
    )


def read_point_files(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Parse the files under ``path`` and add a ``line_id`` ordered by file and line.

    The ids are deterministic for a given set of files, regardless of how Spark splits them.
    """
    parsed = materialize(
        parse_point_lines(with_scan_order(scan_text_lines(spark, path)), strict)
    )
    return number_rows(parsed, ["file_name", "file_offset"], "line_id").drop(
        "file_offset"
    )


def load_point_lines(
    spark: SparkSession, source: str | DataFrame, strict: bool = False
) -> DataFrame:
    """Parse and materialize lines from a path or a ``line_id, file_name, line_text`` DataFrame."""
    if isinstance(source, str):
        return read_point_files(spark, source, strict)
    return materialize(parse_point_lines(source, strict))


def write_point_files(points: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write points as text, partitioned by the ``by`` columns. Doubles round-trip exactly."""
    line = concat_ws(",", col("x").cast("string"), col("y").cast("string"))
    points.select(*by, line.alias("value")).write.partitionBy(*by).text(path)
