"""Distance, grid cell and spatial binning expressions for points with ``x`` and ``y`` columns."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, sequence, when

# Larger magnitudes are treated as sentinel values or measurement errors.
COORDINATE_LIMIT = 1e7

# Several times the spacing of doubles at the coordinate limit. Search ranges are widened, and
# guaranteed-match ranges narrowed, by this amount so that rounding errors cannot affect results.
ROUNDING_TOLERANCE = 1e-8

MIN_DISTANCE = 10 * ROUNDING_TOLERANCE

# The columns of a bounding box.
BBOX_COLUMNS = ("min_x", "max_x", "min_y", "max_y")

# A constant, or a column when the value varies by group.
Length = float | Column


def is_valid_point() -> Column:
    """Check that both coordinates are numbers within the limit. The result is never null."""
    in_range = f"BETWEEN -{COORDINATE_LIMIT}D AND {COORDINATE_LIMIT}D"
    return expr(f"x IS NOT NULL AND y IS NOT NULL AND x {in_range} AND y {in_range}")


def _squared_norm(dx: str, dy: str) -> Column:
    # Multiplication gives identical doubles in the JVM and NumPy; pow and hypot may not.
    return expr(f"({dx}) * ({dx}) + ({dy}) * ({dy})")


def squared_distance() -> Column:
    """Return the squared distance from ``(x, y)`` to ``(other_x, other_y)``."""
    return _squared_norm("x - other_x", "y - other_y")


def bounding_box_aggs() -> list[Column]:
    """Return the aggregates for a group's bounding box: ``min_x, max_x, min_y, max_y``."""
    return [
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    ]


def squared_distances_to_box() -> tuple[Column, Column]:
    """Return the minimum and maximum squared distance from ``(x, y)`` to a bounding box.

    Rounding is monotonic, so the bounds hold for floating-point distances as well as exact ones.
    """
    return (
        _squared_norm(
            "greatest(min_x - x, x - max_x, 0D)", "greatest(min_y - y, y - max_y, 0D)"
        ),
        _squared_norm(
            "greatest(x - min_x, max_x - x)", "greatest(y - min_y, max_y - y)"
        ),
    )


def squared_distances_between_boxes() -> tuple[Column, Column]:
    """Return the minimum and maximum squared distance from a bounding box to the ``other_`` box."""
    gap = "greatest(other_min_{0} - max_{0}, min_{0} - other_max_{0}, 0D)"
    span = "greatest(max_{0} - other_min_{0}, other_max_{0} - min_{0})"
    return _squared_norm(*map(gap.format, "xy")), _squared_norm(*map(span.format, "xy"))


def cell_index(value: Column, side: Length) -> Column:
    """Return the floor of the exact quotient ``value / side``.

    Floating-point division gives the wrong floor only when the quotient rounds up to an integer,
    as in 1.0 / 0.1. The remainder is exact, so it is used to correct those cases.
    """
    quotient = value / side
    index = floor(quotient)
    remainder = value % side
    rounds_up = when(remainder < 0, remainder + side).otherwise(remainder) > side / 2
    return index - ((quotient == index) & rounds_up).cast("int")


def grid_side(distance: Length) -> Length:
    """Return the side length of an outlier grid cell, whose diagonal is half of ``distance``."""
    return distance / (2 * math.sqrt(2))


def pad_distance(distance: Length) -> Length:
    """Return an upper bound on the per-axis difference between points within ``distance``."""
    return distance * (1 + ROUNDING_TOLERANCE) + ROUNDING_TOLERANCE


def with_clique_cells(points: DataFrame, distance: Length) -> DataFrame:
    """Add indices ``i, j`` for the largest cells whose points are pairwise within ``distance``."""
    side = distance * ((1 - ROUNDING_TOLERANCE) / math.sqrt(2)) - ROUNDING_TOLERANCE
    return points.withColumns(
        {"i": floor(col("x") / side), "j": floor(col("y") / side)}
    )


def with_bin(
    points: DataFrame, width: Length, axes: tuple[str, str] = ("x", "y")
) -> DataFrame:
    """Assign each point to a square bin of the given width, adding ``bin_i`` and ``bin_j``."""
    x_col, y_col = axes
    return points.withColumns(
        {"bin_i": floor(col(x_col) / width), "bin_j": floor(col(y_col) / width)}
    )


def explode_neighbor_bins(
    points: DataFrame, width: Length, radius: Length, axes: tuple[str, str] = ("x", "y")
) -> DataFrame:
    """Replicate each point to every bin ``(bin_i, bin_j)`` within ``radius`` along both axes."""
    for bin_col, axis in zip(("bin_i", "bin_j"), axes):
        value = col(axis)
        indices = sequence(
            floor((value - radius) / width), floor((value + radius) / width)
        )
        points = points.withColumn(bin_col, explode(indices))
    return points


def bin_key() -> Column:
    """Pack ``bin_i`` and ``bin_j`` into one 64-bit join key for faster shuffles and sorts.

    Keys collide only for bins at least 2**31 apart, and any distance filter removes those matches.
    The key is non-nullable; otherwise Spark would add a null filter to one side of a self-join
    and could not reuse the common subplan.
    """
    return expr("coalesce(shiftleft(bin_i, 32) ^ bin_j, 0L)")
