"""Approximate outlier detection using grid cell counts.

The plane is divided into square cells whose diagonal is half the distance threshold. For any point,
the 3x3 block around its cell contains only neighbors and the 7x7 block contains all neighbors, so
the block counts ``n3`` and ``n7`` are lower and upper bounds on its neighbor count.

Functions that take ``by`` process each group independently, and their parameters may be
expressions over the ``by`` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    greatest,
    lit,
    raise_error,
    when,
)

from tallygrid.functions.geometry import (
    COORDINATE_LIMIT,
    Length,
    bin_key,
    cell_index,
    grid_side,
    is_valid_point,
    explode_neighbor_bins,
    with_bin,
)
from tallygrid.parameters import check_count, check_distance
from tallygrid.plans.joins import prefix_columns, salted_join
from tallygrid.plans.ordering import top_k_per_group

CELL_KEY = ("i", "j")
CELL_CLASSES = ("sure", "uncertain", "inlier")

# Radii of the 3x3 and 7x7 blocks, in cells.
INNER_STEPS = 1
OUTER_STEPS = 3

_TILE_CELLS = 12

# Doubles represent every integer up to this value exactly.
_MAX_CELL_INDEX = 2**53


def with_cells(points: DataFrame, distance: Length) -> DataFrame:
    """Filter to valid points and add their cell indices ``(i, j)``.

    Accepts any positive distance. The job fails only if a point's cell index cannot be
    represented exactly.
    """
    check_distance(distance, smallest=0)
    side = grid_side(distance)
    # The coalesce default is never used; it marks the indices as non-nullable. Otherwise joins
    # would add null filters that compute them twice or prevent plan branches from reusing an input.
    i, j = (
        coalesce(cell_index(_checked_coordinate(axis, side), side), lit(0))
        for axis in "xy"
    )
    return points.filter(is_valid_point()).withColumns({"i": i, "j": j})


def _checked_coordinate(axis: str, side: Length) -> Column:
    if isinstance(side, Column) or side * _MAX_CELL_INDEX > COORDINATE_LIMIT:
        return col(axis)
    error_message = format_string(
        f"grid cells of side {side} are too small for {axis} = %s", axis
    )
    is_out_of_range = F.abs(axis) >= side * _MAX_CELL_INDEX
    return when(is_out_of_range, raise_error(error_message)).otherwise(col(axis))


def cell_counts(
    points: DataFrame, distance: Length, by: Sequence[str] = ()
) -> DataFrame:
    """Count the points in each non-empty cell, returning ``i, j, size``."""
    return (
        with_cells(points, distance)
        .groupBy(*by, *CELL_KEY)
        .agg(count("*").alias("size"))
    )


def join_neighbor_cells(
    cells: DataFrame,
    others: DataFrame,
    steps: int,
    by: Sequence[str] = (),
    n_partitions: int | None = None,
) -> DataFrame:
    """Join each cell to the rows of ``others`` that are at most ``steps`` cells away.

    The result has the cell's columns, the columns of ``others`` prefixed with ``other_``, their
    Chebyshev distance ``steps``, and the partition key ``tile``. Group by ``tile`` to avoid a second
    shuffle. Tiles have a fixed number of cells, so there are no hot join keys. Spark sizes tasks by
    input size, so callers that retain most of the pairs should set ``n_partitions``.
    """

    def with_tile_key(binned: DataFrame) -> DataFrame:
        tiled = binned.withColumn("tile", bin_key()).drop("bin_i", "bin_j")
        return tiled.repartition(n_partitions, *join_keys) if n_partitions else tiled

    join_keys = ["tile", *by]
    left = with_tile_key(with_bin(cells, _TILE_CELLS, CELL_KEY))
    right = prefix_columns(
        with_tile_key(explode_neighbor_bins(others, _TILE_CELLS, steps, CELL_KEY)),
        keep=join_keys,
    )
    cell_distance = greatest(
        F.abs(col("i") - col("other_i")), F.abs(col("j") - col("other_j"))
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .withColumn("steps", cell_distance)
        .filter(cell_distance <= steps)
    )


def block_sum(size_column: str, steps: int) -> Column:
    """Sum ``size_column`` within ``steps`` of a cell, over :func:`join_neighbor_cells` output."""
    return F.sum(when(col("steps") <= steps, col(f"other_{size_column}")).otherwise(0))


def block_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n3`` and ``n7``, the point counts of the 3x3 and 7x7 blocks centered on each cell."""
    return (
        join_neighbor_cells(
            cells, cells.select(*by, *CELL_KEY, "size"), OUTER_STEPS, by
        )
        .groupBy("tile", *cells.columns)
        .agg(
            block_sum("size", INNER_STEPS).alias("n3"), F.sum("other_size").alias("n7")
        )
        .drop("tile")
    )


def cell_class(n3: Column, n7: Column, max_neighbors: int | Column) -> Column:
    """Return ``sure`` if the 7x7 block is sparse, ``uncertain`` if only the 3x3 is, else ``inlier``."""
    return (
        when(n7 <= max_neighbors, "sure")
        .when(n3 <= max_neighbors, "uncertain")
        .otherwise("inlier")
    )


def classify_cells(
    cells: DataFrame, max_neighbors: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``n3``, ``n7`` and ``cell_class`` to the result of :func:`cell_counts`."""
    check_count("max_neighbors", max_neighbors, minimum=0)
    classification = cell_class(col("n3"), col("n7"), max_neighbors)
    return block_counts(cells, by).withColumn("cell_class", classification)


def classify_points(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Add the cell indices and ``cell_class`` to each point."""
    cells = classify_cells(cell_counts(points, distance), max_neighbors)
    return salted_join(
        with_cells(points, distance), cells.select(*CELL_KEY, "cell_class"), CELL_KEY
    )


def summarize_classes(classified: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_points``, ``n_cells``, and counts of sure and uncertain points (not cells)."""

    def count_points_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("size"))), lit(0))

    return classified.groupBy(*by).agg(
        count_points_where(lit(True)).alias("n_points"),
        count("*").alias("n_cells"),
        count_points_where(col("cell_class") == "sure").alias("n_sure"),
        count_points_where(col("cell_class") == "uncertain").alias("n_uncertain"),
    )


def grid_summary(
    points: DataFrame,
    distance: Length,
    max_neighbors: int | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count and classify cells, then apply :func:`summarize_classes`, in a single query plan."""
    cells = cell_counts(points, distance, by)
    return summarize_classes(classify_cells(cells, max_neighbors, by), by)


def smallest_cells(cells: DataFrame, k: int) -> DataFrame:
    """Rank the ``k`` non-empty cells with the fewest points, breaking ties by ``i``, then ``j``."""
    check_count("k", k, minimum=0)
    return top_k_per_group(cells, ["size", *CELL_KEY], k)
