"""Nearest-center assignment for points."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    when,
)

from tallygrid.functions.arrays import find_nearest_centers
from tallygrid.functions.geometry import is_valid_point
from tallygrid.operators.outliers import flag_outliers
from tallygrid.operators.point_tree import PointTree
from tallygrid.operators.proximity import LOCATION_COLUMNS, aggregate_by_location
from tallygrid.plans.joins import salted_join
from tallygrid.plans.scratch import materialize
from tallygrid.settings import LISTED_CENTERS


class Centers:
    """Centers ``x, y`` with a unique integer id, materialized once in :attr:`frame`.

    Up to ``LISTED_CENTERS`` centers are collected and sent to every task, so points are assigned
    without a shuffle. Larger sets stay distributed and are queried through a ``PointTree``.
    """

    def __init__(self, centers: DataFrame, id_column: str = "center_id") -> None:
        spark = centers.sparkSession
        centers = centers.filter(is_valid_point())
        self.id_column = id_column
        self._id_type = dict(centers.dtypes)[id_column]
        self._tree: PointTree | None = None
        limit = LISTED_CENTERS.get(spark)
        collected = centers.limit(limit + 1).toArrow()
        if collected.num_rows <= limit:
            self.frame = spark.createDataFrame(collected)
            self._listed = collected.select([id_column, *LOCATION_COLUMNS]).sort_by(
                id_column
            )
        else:
            self.frame = materialize(centers)
            center_points = self.frame.select(
                col(id_column).alias("point_id"), *LOCATION_COLUMNS
            )
            self._tree = PointTree(aggregate_by_location(center_points))

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest center's id and squared distance ``d2``, breaking ties by smallest id.

        Both are null if there are no centers. Rows with invalid coordinates are dropped.
        """
        points = points.filter(is_valid_point())
        if self._tree is not None:
            nearest = self._tree.nearest(
                points.select(*LOCATION_COLUMNS).distinct(), 1
            ).select(
                *LOCATION_COLUMNS,
                struct(col("other_point_id").alias("id"), "d2").alias("nearest"),
            )
            matched = salted_join(points, nearest, LOCATION_COLUMNS)
        else:
            matched = points.withColumn("nearest", self._nearest_listed())
        return matched.selectExpr(
            *points.columns, f"nearest.id AS {self.id_column}", "nearest.d2"
        )

    def _nearest_listed(self) -> Column:
        centers, id_column = self._listed, self.id_column
        result_type = f"struct<id: {self._id_type}, d2: double>"
        if not centers.num_rows:
            return lit(None).cast(result_type)

        @arrow_udf(result_type)
        def nearest_center(x: pa.Array, y: pa.Array) -> pa.Array:
            indices, d2 = find_nearest_centers(x.to_numpy(), y.to_numpy(), centers)
            ids = centers[id_column].to_numpy()[indices]
            return pa.StructArray.from_arrays(
                [pa.array(ids), pa.array(d2)], names=["id", "d2"]
            )

        return nearest_center("x", "y")

    def describe(self, assigned: DataFrame, *aggregates: Column) -> DataFrame:
        """Return every center with ``n_points`` and ``aggregates`` over its assigned points."""
        totals = assigned.groupBy(self.id_column).agg(
            count("*").alias("n_points"), *aggregates
        )
        return self.frame.join(totals, self.id_column, "left").fillna(0, "n_points")


def nearest_center(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the nearest ``center_id`` and the Euclidean ``distance`` to that center."""
    return Centers(centers).assign(points).withColumn("distance", sqrt("d2")).drop("d2")


def center_outlier_profile(
    points: DataFrame, centers: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return each center's point count, outlier count, and radius with and without outliers."""
    center_index = Centers(centers)
    assigned = center_index.assign(flag_outliers(points, distance, max_neighbors))
    return center_index.describe(
        assigned,
        count_if("is_outlier").alias("n_outliers"),
        sqrt(F.max("d2")).alias("radius"),
        sqrt(F.max(when(~col("is_outlier"), col("d2")))).alias("inlier_radius"),
    ).fillna(0, "n_outliers")
