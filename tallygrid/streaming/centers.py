"""Streaming k-center clustering and cluster drift monitoring over a point feed."""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, min_by

from tallygrid.functions.arrays import get_coordinates
from tallygrid.operators.centers import Centers
from tallygrid.operators.kcenter import compute_coreset_centers
from tallygrid.operators.proximity import LOCATION_COLUMNS
from tallygrid.operators.traversal import farthest_first_per_group
from tallygrid.parameters import check_count
from tallygrid.plans.joins import Lookup, SmallLookup
from tallygrid.plans.scratch import materialize_with_count
from tallygrid.sources.stores import MergeTable, Progress, SnapshotTable
from tallygrid.streaming.cells import select_valid_arrivals
from tallygrid.streaming.job import StreamJob

_CELLS_PER_CENTER = 256

# Cells have side length 2**level. At the coarsest level, four cells cover all valid coordinates.
_LEVELS = range(-38, 25)


def _deduplicate_by_cell(points: DataFrame, level: int | None) -> DataFrame:
    """Keep the point with the smallest id per cell, or per location if ``level`` is ``None``."""
    cell_key = [
        (col(axis) if level is None else floor(col(axis) / 2.0**level)).alias(
            f"cell_{axis}"
        )
        for axis in LOCATION_COLUMNS
    ]
    agg_exprs = (min_by(name, "point_id").alias(name) for name in points.columns)
    return points.groupBy(*cell_key).agg(*agg_exprs).select(*points.columns)


def _find_finest_level(points: pa.Table, capacity: int) -> int:
    """Return the lowest grid level at which the points occupy at most ``capacity`` cells."""
    coordinates = np.column_stack(get_coordinates(points))

    def is_within_capacity(level: int) -> bool:
        return len(np.unique(np.floor(coordinates / 2.0**level), axis=0)) <= capacity

    return _LEVELS[bisect_left(_LEVELS, True, key=is_within_capacity)]


class StreamingKCenter(StreamJob):
    """Maintains ``k`` centers ``arrival_id, x, y`` using a coreset of at most ``256 * k`` points.

    The coreset keeps one point per cell of the finest grid within capacity, and the cell size
    doubles on overflow. An overflow implies that ``k`` disks of optimal radius intersect that many
    cells, which bounds the cell size: each point is within 0.41 times the optimal radius of its
    representative, so farthest-first traversal of the coreset is a 2.41-approximation. The result
    is independent of duplicates, arrival order and batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int) -> None:
        check_count("k", k)
        super().__init__(spark, folder, k=k)
        self._k = k
        self._capacity = _CELLS_PER_CENTER * k
        location_ddl = "x double, y double"
        self.summary = SnapshotTable(
            spark, f"{folder}/summary", f"point_id long, {location_ddl}"
        )
        self._centers = SnapshotTable(
            spark, f"{folder}/centers", f"arrival_id long, {location_ddl}"
        )
        self._progress = Progress(spark, f"{folder}/progress", level=None)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_valid_arrivals(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        level = self._progress.read(before=batch_id)["level"]
        coreset = self.summary.read(before=batch_id).union(batch)
        while True:
            coreset, size = materialize_with_count(_deduplicate_by_cell(coreset, level))
            if size <= self._capacity:
                break
            # A subset never needs a coarser grid than the full set, so this cannot overshoot.
            level = _find_finest_level(
                coreset.limit(8 * self._capacity).toArrow(), self._capacity
            )
        self.summary.write(coreset, batch_id)
        coreset_with_k = coreset.withColumn("param_k", lit(self._k))
        centers = farthest_first_per_group(coreset_with_k, ["param_k"], size)
        self._centers.write(
            centers.withColumnRenamed("point_id", "arrival_id"), batch_id
        )
        self._progress.write(batch_id, level=level)

    def result(self) -> DataFrame:
        return self._centers.read()


class CenterDrift(StreamJob):
    """Tracks the distribution of arrivals across ``k`` clusters fitted to the stored ``points``.

    The centers are fitted and saved on the first run and loaded on every startup. ``n_beyond``
    counts the arrivals that are farther from their center than any stored point in that cluster.
    """

    delivery_key = "point_id"

    _centers: Centers
    _radii: Lookup

    def __init__(
        self, spark: SparkSession, folder: str, points: DataFrame, k: int
    ) -> None:
        check_count("k", k)
        super().__init__(spark, folder, k=k)
        self._points = points
        self._k = k
        self.model = SnapshotTable(
            spark,
            f"{folder}/centers",
            "center_rank int, point_id long, x double, y double, n_points long, max_d2 double",
        )
        self._counts = MergeTable(
            spark,
            f"{folder}/counts",
            "center_rank int, n_arrivals long, n_beyond long",
            {"n_arrivals": F.sum("n_arrivals"), "n_beyond": F.sum("n_beyond")},
        )

    def set_up(self) -> None:
        if not self.model.numbers():
            centers = compute_coreset_centers(self._points, self._k)
            assignments = centers.assign(self._points)
            self.model.write(
                centers.describe(assignments, F.max("d2").alias("max_d2")), 0
            )
        self._centers = Centers(self.model.read(), "center_rank")
        radii = self.model.read().select("center_rank", "max_d2")
        self._radii = SmallLookup(radii, ["center_rank"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_valid_arrivals(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        assignments = self._centers.assign(batch)
        counts = self._radii.join(assignments).selectExpr(
            "center_rank", "1 AS n_arrivals", "int(d2 > max_d2) AS n_beyond"
        )
        self._counts.write(self._counts.combine(counts), batch_id)

    def result(self) -> DataFrame:
        clusters = self.model.read().select("center_rank", "point_id", "n_points")
        return clusters.join(self._counts.read(), "center_rank", "left").fillna(0)
