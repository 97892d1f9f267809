"""Jobs that load points from text files into typed tables and export them back to text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_extract, when

from tallygrid.functions.geometry import bounding_box_aggs, is_valid_point
from tallygrid.operators.outliers import find_exact_outliers
from tallygrid.plans.joins import Lookup
from tallygrid.plans.scratch import materialize, scratch_scope
from tallygrid.sources.point_files import (
    load_point_lines,
    parse_point_lines,
    select_rejected_lines,
    scan_text_lines,
    write_point_files,
)
from tallygrid.sources.stores import AppendTable, VersionedOutput


class PointLoader:
    """Loads valid lines into the typed table :attr:`points` and the rest into :attr:`quarantine`.

    Loads are idempotent on ``line_id``, so reloading a line or retrying an interrupted load adds
    no duplicates. In strict mode, an invalid line fails the load before anything is written.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self.points = AppendTable(
            spark,
            f"{base_path}/points",
            "line_id long, file_name string, x double, y double",
        )
        self.quarantine = AppendTable(
            spark,
            f"{base_path}/quarantine",
            "line_id long, file_name string, line_text string, status string",
        )
        self._files = AppendTable(
            spark, f"{base_path}/files", "file_name string, first_id long, n_lines long"
        )

    def load_lines(self, lines: DataFrame, strict: bool = False) -> None:
        """Load a DataFrame with the columns ``line_id, file_name, line_text``."""
        with scratch_scope(self._spark):
            self._store(load_point_lines(self._spark, lines, strict))

    def load_files(self, path: str, strict: bool = False) -> None:
        """Load the text files under ``path``, which must not change once they have been loaded."""
        with scratch_scope(self._spark):
            lines = load_point_lines(self._spark, path, strict)
            lines_with_shift = self._register_files(lines).join(lines)
            self._store(
                lines_with_shift.withColumn("line_id", col("line_id") + col("shift"))
            )

    def _register_files(self, lines: DataFrame) -> Lookup:
        """Assign each new file a stable id range and return every file's id offset (``shift``)."""
        input_files = materialize(
            lines.groupBy("file_name").agg(
                F.min("line_id").alias("start"), count("*").alias("n_lines")
            )
        )
        registered_files = self._files.read()
        next_id = (
            registered_files.agg(F.max(col("first_id") + col("n_lines"))).first()[0]
            or 0
        )
        new_files = input_files.join(registered_files, "file_name", "anti")
        self._files.write(
            new_files.withColumn("first_id", col("start") + next_id),
            self._files.next_number(),
        )
        files = input_files.join(
            self._files.read().withColumnRenamed("n_lines", "n_loaded"), "file_name"
        )
        if changed_file := files.filter("n_lines != n_loaded").first():
            raise ValueError(
                f"{changed_file.file_name} has changed since it was loaded"
            )
        return Lookup(
            files.selectExpr("file_name", "first_id - start AS shift"), ["file_name"]
        )

    def _store(self, parsed_lines: DataFrame) -> None:
        for table, df in (
            (self.quarantine, select_rejected_lines(parsed_lines)),
            (self.points, parsed_lines.filter("status = 'ok'")),
        ):
            table.write(df.join(table.read(), "line_id", "anti"), table.next_number())

    def verdicts(self) -> DataFrame:
        """Return ``line_id, file_name, status, x, y`` for every line loaded so far."""
        valid_lines = self.points.read().selectExpr(
            "line_id", "file_name", "'ok' AS status", "x", "y"
        )
        return valid_lines.unionByName(
            self.quarantine.read().drop("line_text"), allowMissingColumns=True
        )


def export_clean_points(
    points: DataFrame, output_path: str, distance: float, max_neighbors: int
) -> DataFrame:
    """Publish each dataset without its outliers as text files, replacing any earlier export.

    ``points`` gets one directory of ``x,y`` files per ``set_id``, and ``left_out`` gets the excluded
    rows with their ``reason``. Jobs that read point files resolve ``output_path`` to the latest
    export. Returns row counts by outcome for each dataset; ``n_written`` and the bounding box are
    computed by reading the exported files back.
    """
    spark = points.sparkSession
    output = VersionedOutput(spark, output_path)
    with scratch_scope(spark), output.publish() as version_dir:
        outliers = find_exact_outliers(
            points.filter(is_valid_point()), distance, max_neighbors
        )
        reason = when(~is_valid_point(), "unusable").when(
            col("n_neighbors").isNotNull(), "outlier"
        )
        labeled_points = materialize(
            points.join(
                outliers.select("point_id", "n_neighbors"), "point_id", "left"
            ).select(*points.columns, reason.alias("reason"))
        )
        write_point_files(
            labeled_points.filter("reason IS NULL"),
            f"{version_dir}/points",
            by=["set_id"],
        )
        labeled_points.filter("reason IS NOT NULL").write.parquet(
            f"{version_dir}/left_out"
        )

    partition_value = regexp_extract("file_name", "set_id=([^/]*)/[^/]*$", 1)
    exported_points = parse_point_lines(scan_text_lines(spark, output_path)).select(
        partition_value.try_cast("long").alias("set_id"), "x", "y"
    )
    excluded_points = output.read("left_out").select("set_id", "reason")
    return (
        exported_points.unionByName(excluded_points, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(reason = 'unusable') AS n_unusable"),
            expr("count_if(reason = 'outlier') AS n_outliers"),
            count("x").alias("n_written"),
            *bounding_box_aggs(),
        )
    )
