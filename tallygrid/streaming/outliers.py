"""Exact outlier detection on a point feed, independent of arrival order."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from tallygrid.functions.clock import (
    DEFAULT_LATENESS_MINUTES,
    MINUTE_MICROS,
    event_time_violation,
)
from tallygrid.functions.geometry import pad_distance
from tallygrid.operators.density import classify_new_points
from tallygrid.operators.proximity import (
    LOCATION_COLUMNS,
    AffectedRegion,
    aggregate_by_location,
)
from tallygrid.operators.temporal import (
    earliest_per_location,
    compute_outlier_alerts,
    find_window_outliers,
)
from tallygrid.parameters import check_count, check_outlier_rule
from tallygrid.plans.scratch import materialize
from tallygrid.sources.stores import AppendTable, SnapshotTable, UpsertTable
from tallygrid.streaming.cells import select_valid_arrivals
from tallygrid.streaming.job import StreamJob


class PointScoring(StreamJob):
    """Classify each incoming point independently as an outlier or not against static ``points``.

    ``n_neighbors`` is populated for outliers only. The static points are aggregated by location
    once, on the first start. Each micro-batch reads only the locations near its own points.
    """

    delivery_key = "point_id"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        points: DataFrame,
        distance: float,
        max_neighbors: int,
    ) -> None:
        check_outlier_rule(distance, max_neighbors)
        super().__init__(spark, folder, distance=distance, max_neighbors=max_neighbors)
        self._points = points
        self._distance = distance
        self._max_neighbors = max_neighbors
        self._stored = SnapshotTable(
            spark,
            f"{folder}/locations",
            "x double, y double, weight long, point_id long",
            "x",
        )
        self._verdicts = AppendTable(
            spark,
            f"{folder}/verdicts",
            "arrival_id long, is_outlier boolean, n_neighbors long",
        )

    def set_up(self) -> None:
        if not self._stored.numbers():
            self._stored.write(
                aggregate_by_location(self._points).repartitionByRange(
                    *LOCATION_COLUMNS
                ),
                0,
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_valid_arrivals(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        nearby_locations = materialize(
            AffectedRegion(batch, pad_distance(self._distance)).filter(
                self._stored.read()
            )
        )
        results = classify_new_points(
            batch, nearby_locations, self._distance, self._max_neighbors
        )
        self._verdicts.write(
            results.withColumnRenamed("point_id", "arrival_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self._verdicts.read()


class _IncrementalOutlierJob(StreamJob):
    """Base class for jobs where later points within ``distance`` can change a point's result.

    Points and results are stored in sorted files. Each micro-batch reads and re-evaluates only
    those near the new points.
    """

    delivery_key = "point_id"

    distance: float
    points: AppendTable
    verdicts: UpsertTable

    @abstractmethod
    def judge(self, points: DataFrame) -> DataFrame:
        """Return outlier results for materialized points, including ``point_id``, ``x``, ``y``."""

    def revise(self, known_points: DataFrame, in_scope: Column, batch_id: int) -> None:
        """Recompute from ``known_points`` and replace the affected results matching ``in_scope``."""
        if not self.points.numbers(before=batch_id):
            updates, outdated = self.judge(known_points), None
        else:
            new_points = self.points.read_from(batch_id)
            radius = pad_distance(self.distance)
            affected_region = AffectedRegion(new_points, radius)
            # Affected points lie within 3 * radius of a new one, their neighbors within 4 * radius.
            nearby_points = materialize(
                AffectedRegion(new_points, 4 * pad_distance(radius)).filter(
                    known_points
                )
            )
            updates = affected_region.filter(
                materialize(self.judge(nearby_points)).filter(in_scope)
            )
            outdated = affected_region.filter(
                self.verdicts.read(before=batch_id).filter(in_scope)
            )
        self.verdicts.write(
            updates.withColumnRenamed("point_id", "arrival_id"), batch_id, outdated
        )

    def result(self) -> DataFrame:
        return self.verdicts.read().drop(*LOCATION_COLUMNS)


class WindowOutliers(_IncrementalOutlierJob):
    """Find points with at most ``max_neighbors`` within ``distance`` and ``window_minutes``.

    Late points and points without an event time are quarantined in :attr:`set_aside`. Outliers are
    emitted without waiting for the window to close, and retracted if enough neighbors arrive later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        distance: float,
        max_neighbors: int,
        window_minutes: int,
        lateness_minutes: int = DEFAULT_LATENESS_MINUTES,
    ) -> None:
        check_outlier_rule(distance, max_neighbors)
        check_count("window_minutes", window_minutes)
        super().__init__(
            spark,
            folder,
            distance=distance,
            max_neighbors=max_neighbors,
            window_minutes=window_minutes,
            lateness_minutes=lateness_minutes,
        )
        self.distance = distance
        self._max_neighbors = max_neighbors
        self._window_micros = window_minutes * MINUTE_MICROS
        self._lateness_minutes = lateness_minutes
        point_schema = "x double, y double, seen_at timestamp"
        self.set_aside = AppendTable(
            spark,
            f"{folder}/set_aside",
            f"arrival_id long, {point_schema}, batch_time timestamp, reason string",
        )
        self.points = AppendTable(
            spark,
            f"{folder}/points",
            f"point_id long, {point_schema}, micros long",
            sorted_by="micros",
        )
        self.verdicts = UpsertTable(
            spark,
            f"{folder}/outliers",
            f"arrival_id long, {point_schema}, n_neighbors long",
            ["arrival_id", *LOCATION_COLUMNS, "seen_at"],
            sorted_by="x",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        points = select_valid_arrivals(stream, "seen_at", "batch_time")
        return points.withColumn(
            "reason", event_time_violation("seen_at", self._lateness_minutes)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Also store event time as a long so Parquet statistics can be used to skip old data.
        micros = unix_micros("seen_at")
        arrivals = batch.withColumn("micros", micros)
        rejected = arrivals.filter("reason IS NOT NULL").withColumnRenamed(
            "point_id", "arrival_id"
        )
        self.set_aside.write(rejected, batch_id)
        self.points.write(arrivals.filter("reason IS NULL"), batch_id)

        min_micros, max_micros = (
            self.points.read_from(batch_id)
            .agg(F.min("micros"), F.max("micros"))
            .first()
        )
        if min_micros is None:
            return
        window = self._window_micros
        in_scan_range = col("micros").between(
            min_micros - 2 * window, max_micros + 2 * window
        )
        known_points = self.points.read().filter(in_scan_range).drop("micros")
        self.revise(
            known_points,
            micros.between(min_micros - window, max_micros + window),
            batch_id,
        )

    def judge(self, points: DataFrame) -> DataFrame:
        return find_window_outliers(
            points, self.distance, self._max_neighbors, self._window_micros
        )


class OutlierAlerts(_IncrementalOutlierJob):
    """Alert on points that are outliers on arrival, and clear alerts once enough neighbors arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, distance: float, max_neighbors: int
    ) -> None:
        check_outlier_rule(distance, max_neighbors)
        super().__init__(spark, folder, distance=distance, max_neighbors=max_neighbors)
        self.distance = distance
        self._max_neighbors = max_neighbors
        self.points = AppendTable(
            spark,
            f"{folder}/points",
            "point_id long, x double, y double, batch_time timestamp",
            sorted_by="x",
        )
        self.verdicts = UpsertTable(
            spark,
            f"{folder}/alerts",
            "arrival_id long, x double, y double, "
            "raised_at timestamp, n_at_raise long, cleared_at timestamp",
            ["arrival_id", *LOCATION_COLUMNS],
            sorted_by="x",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_valid_arrivals(stream, "batch_time")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.points.write(earliest_per_location(batch, self._max_neighbors), batch_id)
        self.revise(self.points.read(), lit(True), batch_id)

    def judge(self, points: DataFrame) -> DataFrame:
        alerts = compute_outlier_alerts(points, self.distance, self._max_neighbors)
        return alerts.withColumnRenamed("batch_time", "raised_at")
