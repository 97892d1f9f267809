"""Order-independent grid cell aggregations over a point feed ``arrival_id, x, y, batch_time``."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallygrid.functions.clock import hour_number, hour_start
from tallygrid.functions.geometry import is_valid_point
from tallygrid.operators import grid
from tallygrid.operators.frequent import is_frequent
from tallygrid.operators.proximity import LOCATION_COLUMNS, AffectedRegion
from tallygrid.operators.summaries import trim_counters
from tallygrid.operators.temporal import GRID_TOTAL_COLUMNS, compute_hourly_grid_deltas
from tallygrid.parameters import check_distance, check_error_bound, check_outlier_rule
from tallygrid.plans.ordering import cumulative_window
from tallygrid.plans.scratch import materialize, materialize_with_metrics
from tallygrid.sources.stores import AppendTable, MergeTable, Progress, SnapshotTable
from tallygrid.streaming.job import StreamJob


def select_valid_arrivals(stream: DataFrame, *columns: str) -> DataFrame:
    """Return valid arrivals as ``point_id, x, y, *columns``, using ``arrival_id`` as the id."""
    return stream.filter(is_valid_point()).selectExpr(
        "arrival_id AS point_id", *LOCATION_COLUMNS, *columns
    )


class CellCounts(StreamJob):
    """Incrementally maintains per-cell point counts, starting from the stored ``points``.

    Each cell also tracks ``n_arrivals`` and their ``last_batch_time``. The stored points are
    counted only on the first run. Arrivals with invalid coordinates are quarantined in
    :attr:`set_aside`.
    """

    delivery_key = "arrival_id"

    def __init__(
        self, spark: SparkSession, folder: str, points: DataFrame, distance: float
    ) -> None:
        check_distance(distance)
        super().__init__(spark, folder, distance=distance)
        self._points = points
        self._distance = distance
        self.set_aside = AppendTable(
            spark,
            f"{folder}/set_aside",
            "arrival_id long, x double, y double, batch_time timestamp",
        )
        self._cells = MergeTable(
            spark,
            f"{folder}/cells",
            "i long, j long, size long, n_arrivals long, last_batch_time timestamp",
            {
                "size": F.sum("size"),
                "n_arrivals": F.sum("n_arrivals"),
                "last_batch_time": F.max("last_batch_time"),
            },
        )

    def set_up(self) -> None:
        if not self._cells.numbers():
            initial_counts = grid.cell_counts(self._points, self._distance)
            self._cells.write(
                initial_counts.withColumn("n_arrivals", lit(0)), number=-1
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("arrival_id", *LOCATION_COLUMNS, "batch_time")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.set_aside.write(batch.filter(~is_valid_point()), batch_id)
        increments = grid.with_cells(
            batch.filter(is_valid_point()), self._distance
        ).selectExpr(
            *grid.CELL_KEY,
            "1 AS size",
            "1 AS n_arrivals",
            "batch_time AS last_batch_time",
        )
        self._cells.write(self._cells.combine(increments), batch_id)

    def result(self) -> DataFrame:
        return self._cells.read()


class HotCells(StreamJob):
    """Finds heavy-hitter cells, which receive at least a fraction ``phi`` of the points.

    Uses ``1 / epsilon`` counters. ``est_size`` undercounts by at most ``epsilon * n``, so there
    are no false negatives and no cell below ``phi - epsilon`` is reported.
    """

    delivery_key = "point_id"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        distance: float,
        phi: float,
        epsilon: float,
    ) -> None:
        check_distance(distance)
        check_error_bound(phi, epsilon)
        super().__init__(spark, folder, distance=distance, epsilon=epsilon)
        self._distance = distance
        self._least_share = phi - epsilon
        self._capacity = math.ceil(1 / epsilon)
        self.counters = SnapshotTable(
            spark, f"{folder}/counters", "i long, j long, est_size long"
        )
        self._progress = Progress(spark, f"{folder}/progress", n_points=0)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_valid_arrivals(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts, metrics = materialize_with_metrics(
            grid.cell_counts(batch, self._distance), F.sum("size").alias("size")
        )
        counters = (
            self.counters.read(before=batch_id)
            .union(batch_counts)
            .groupBy(*grid.CELL_KEY)
            .agg(F.sum("est_size").alias("est_size"))
        )
        self.counters.write(
            trim_counters(counters, "est_size", self._capacity), batch_id
        )
        previous_total = self._progress.read(before=batch_id)["n_points"]
        self._progress.write(batch_id, n_points=previous_total + (metrics["size"] or 0))

    def result(self) -> DataFrame:
        n_points = self._progress.read()["n_points"]
        return self.counters.read().filter(
            is_frequent(col("est_size"), self._least_share, n_points)
        )


class HourlyGridOutliers(StreamJob):
    """Maintains a cumulative grid summary as of the end of each UTC hour of ``batch_time``.

    Each micro-batch computes a delta by evaluating nearby stored cells with and without the new
    points. More distant cells, and truncated neighborhoods at the region boundary, cancel out.
    """

    delivery_key = "point_id"

    def __init__(
        self, spark: SparkSession, folder: str, distance: float, max_neighbors: int
    ) -> None:
        check_outlier_rule(distance, max_neighbors)
        super().__init__(spark, folder, distance=distance, max_neighbors=max_neighbors)
        self._distance = distance
        self._max_neighbors = max_neighbors
        totals_ddl = ", ".join(f"{name} long" for name in GRID_TOTAL_COLUMNS)
        self._cells = MergeTable(
            spark,
            f"{folder}/cells",
            "hour long, i long, j long, size long",
            {"size": F.sum("size")},
            sorted_by="i",
        )
        self._changes = MergeTable(
            spark,
            f"{folder}/changes",
            f"hour long, {totals_ddl}",
            {name: F.sum(name) for name in GRID_TOTAL_COLUMNS},
        )
        self._hours = SnapshotTable(
            spark, f"{folder}/hours", f"hour_start timestamp, {totals_ddl}"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_valid_arrivals(
            stream.withColumn("hour", hour_number("batch_time")), "hour"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._cells.write(grid.cell_counts(batch, self._distance, ["hour"]), batch_id)
        self._changes.write(
            self._effect(self._cells.read_from(batch_id), batch_id), batch_id
        )
        totals = (
            F.sum(name).over(cumulative_window(["hour"])).alias(name)
            for name in GRID_TOTAL_COLUMNS
        )
        start_time = hour_start(col("hour")).alias("hour_start")
        self._hours.write(self._changes.read().select(start_time, *totals), batch_id)

    def _effect(self, batch_counts: DataFrame, batch_id: int) -> DataFrame:
        if not self._cells.numbers(before=batch_id):
            return compute_hourly_grid_deltas(batch_counts, self._max_neighbors)
        region = AffectedRegion(batch_counts, 2 * grid.OUTER_STEPS, grid.CELL_KEY)
        nearby_counts = materialize(
            region.filter(self._cells.read_unmerged(before=batch_id))
        )
        old_deltas = compute_hourly_grid_deltas(nearby_counts, self._max_neighbors)
        new_deltas = compute_hourly_grid_deltas(
            nearby_counts.unionByName(batch_counts), self._max_neighbors
        )
        retractions = old_deltas.withColumns(
            {name: -col(name) for name in GRID_TOTAL_COLUMNS}
        )
        return self._changes.combine(new_deltas.union(retractions))

    def result(self) -> DataFrame:
        return self._hours.read()
