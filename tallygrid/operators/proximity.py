"""Distance joins as equi-joins on spatial bins."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from tallygrid.functions.geometry import (
    Length,
    bin_key,
    is_valid_point,
    pad_distance,
    squared_distance,
    explode_neighbor_bins,
    with_bin,
)
from tallygrid.plans.joins import SmallLookup, in_ranges, prefix_columns, salted_join

LOCATION_COLUMNS = ("x", "y")
BIN_COLUMNS = ("bin_i", "bin_j")


def bin_width(distance: Length) -> Length:
    """Return the join bin width. Wider bins trade shuffled replicas for far cheaper distance checks."""
    return pad_distance(distance) * 4


def select_valid_positions(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select ``*by, point_id, x, y`` from the rows with valid coordinates."""
    return points.filter(is_valid_point()).select(*by, "point_id", *LOCATION_COLUMNS)


def aggregate_by_location(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate points by ``x, y``, with their count as ``weight`` and their minimum ``point_id``.

    Partial aggregation runs before the shuffle, so any number of duplicates costs one row per task.
    """
    return (
        select_valid_positions(points, by)
        .groupBy(*by, *LOCATION_COLUMNS)
        .agg(count("*").alias("weight"), F.min("point_id").alias("point_id"))
    )


def join_within_distance(
    probes: DataFrame,
    targets: DataFrame,
    distance: Length,
    by: Sequence[str] = (),
    *,
    sparse: Literal["probes", "targets"],
) -> DataFrame:
    """Join each probe to the targets in the same group that are within ``distance`` of it.

    The ``sparse`` side must have a bounded number of rows per unit area, which keeps the cost
    linear in the other side regardless of its density. It is replicated to all bins in range (2.25
    on average), while the other side stays in its home bin and is salted where that bin is hot.

    The result has the probe columns, the target columns prefixed with ``other_``, the squared
    distance ``d2``, and ``bin``. With sparse targets, grouping by ``bin`` as well as by the probe
    avoids a second shuffle. Group keys are compared with null-safe equality.
    """
    width = bin_width(distance)
    join_key = bin_key().bitwiseXOR(xxhash64(*by)) if by else bin_key()

    def assign_home_bin(df: DataFrame) -> DataFrame:
        return with_bin(df, width).withColumn("bin", join_key).drop(*BIN_COLUMNS)

    def replicate_to_bins(df: DataFrame) -> DataFrame:
        replicated = explode_neighbor_bins(df, width, pad_distance(distance))
        return replicated.withColumn("bin", join_key).drop(*BIN_COLUMNS).hint("merge")

    if sparse == "probes":
        joined = salted_join(
            prefix_columns(assign_home_bin(targets), ["bin"]),
            replicate_to_bins(probes),
            ["bin"],
        )
    else:
        joined = salted_join(
            assign_home_bin(probes),
            prefix_columns(replicate_to_bins(targets), ["bin"]),
            ["bin"],
        )
    is_match = col("d2") <= distance * distance
    for name in by:
        is_match &= col(name).eqNullSafe(col(f"other_{name}"))
    return joined.withColumn("d2", squared_distance()).filter(is_match)


class AffectedRegion:
    """The region around a set of changed positions, used to limit incremental recomputation.

    It includes everything within ``margin`` of a change along both axes, and nothing farther than
    ``3 * margin`` from every change.
    """

    def __init__(
        self,
        changes: DataFrame,
        margin: float,
        axes: tuple[str, str] = LOCATION_COLUMNS,
    ) -> None:
        self._width = 2 * margin
        self._axes = axes
        affected_bins = explode_neighbor_bins(changes, self._width, margin, axes)
        self._bins = SmallLookup(
            affected_bins.select(*BIN_COLUMNS).distinct(), BIN_COLUMNS
        )
        # Pad each range by one bin on both ends so that rounding errors cannot drop rows.
        self._strips = [
            ((first_bin - 1) * self._width, (last_bin + 2) * self._width)
            for first_bin, last_bin in self._bins.ranges("bin_i")
        ]

    def filter(self, df: DataFrame) -> DataFrame:
        """Return the rows inside the region. Input sorted by the first axis allows data skipping."""
        candidates = df.filter(in_ranges(self._axes[0], self._strips))
        return self._bins.join(
            with_bin(candidates, self._width, self._axes), "semi"
        ).drop(*BIN_COLUMNS)

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows outside the region."""
        return self._bins.join(with_bin(df, self._width, self._axes), "anti").drop(
            *BIN_COLUMNS
        )
