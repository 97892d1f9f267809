"""Exact local density of every point, including those in the densest regions."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallygrid.functions.geometry import pad_distance, with_clique_cells, with_bin
from tallygrid.operators.crowds import SUM, DenseRegion, WeightAggregator
from tallygrid.operators.grid import CELL_KEY
from tallygrid.operators.point_tree import PointTree
from tallygrid.operators.proximity import (
    BIN_COLUMNS,
    LOCATION_COLUMNS,
    AffectedRegion,
    bin_width,
    aggregate_by_location,
    join_within_distance,
    select_valid_positions,
)
from tallygrid.parameters import check_distance
from tallygrid.plans.joins import SmallLookup, salted_join
from tallygrid.plans.scratch import materialize, self_contained
from tallygrid.settings import BIN_LOCATIONS

# Every leaf on the boundary of a search circle is scanned, so small leaves limit the rows read.
_LEAF_SIZE = 32


class NeighborIndex:
    """Fixed-radius neighbor search over a materialized table of locations with a ``weight``.

    Sparse bins use a pairwise distance join. That would be quadratic in a dense bin, so dense
    bins are searched patch by patch, and only for nearby probes.
    """

    def __init__(
        self, weighted: DataFrame, distance: float, aggregator: WeightAggregator = SUM
    ) -> None:
        check_distance(distance)
        self._distance = distance
        self._total = aggregator
        self._ordinary = weighted
        binned = with_bin(weighted, bin_width(distance))
        is_dense = col("count") > BIN_LOCATIONS.get(weighted.sparkSession)
        dense_bins = SmallLookup(
            binned.groupBy(*BIN_COLUMNS).count().filter(is_dense), BIN_COLUMNS
        )
        self.has_crowds = dense_bins.n_rows > 0
        if self.has_crowds:
            self._ordinary = dense_bins.join(binned, "anti").drop(*BIN_COLUMNS)
            self._crowded = dense_bins.join(binned, "semi").drop(*BIN_COLUMNS)
            self._near_crowds = AffectedRegion(self._crowded, pad_distance(distance))

    @cached_property
    def _crowd(self) -> DenseRegion:
        return DenseRegion(self._crowded, self._distance, self._total)

    def totals(self, probes: DataFrame, output_column: str) -> DataFrame:
        """Add the aggregated weight in range to distinct probes, dropping those with no match."""
        targets = self._ordinary.select(*LOCATION_COLUMNS, "weight")
        totals = (
            join_within_distance(probes, targets, self._distance, sparse="targets")
            .groupBy("bin", *probes.columns)
            .agg(self._total.of_column("other_weight").alias(output_column))
            .drop("bin")
        )
        if not self.has_crowds:
            return totals
        totals = materialize(totals)
        near_dense = self._near_crowds
        partials = near_dense.filter(totals).union(
            self._crowd.partial_totals(near_dense.filter(probes))
        )
        combined = partials.groupBy(*probes.columns).agg(
            self._total.of_column(output_column)
        )
        return near_dense.exclude(totals).union(combined)

    def pairs(self, probes: DataFrame) -> DataFrame:
        """Pair each probe with its neighbors' ``other_point_id``, ``other_weight`` and ``d2``."""
        pairs = join_within_distance(
            probes, self._ordinary, self._distance, sparse="targets"
        )
        pairs = pairs.select(*probes.columns, "other_point_id", "other_weight", "d2")
        if not self.has_crowds:
            return pairs
        tree = PointTree(self._crowded, _LEAF_SIZE)
        return pairs.union(
            tree.within(self._near_crowds.filter(probes), self._distance)
        )


def neighbor_counts(points: DataFrame, distance: float) -> DataFrame:
    """Add ``n_neighbors``, the number of points within ``distance``, including the point itself."""
    weighted = materialize(aggregate_by_location(points))
    counts = NeighborIndex(weighted, distance).totals(
        weighted.select(*LOCATION_COLUMNS), "n_neighbors"
    )
    return salted_join(points, counts, LOCATION_COLUMNS).select(
        *points.columns, "n_neighbors"
    )


def classify_new_points(
    new_points: DataFrame, weighted: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Flag each new point that would be an outlier if added on its own to the stored locations.

    Returns ``point_id``, ``is_outlier`` and, for outliers only, ``n_neighbors``. Points in a clique
    cell with at least ``max_neighbors`` points skip the count, avoiding it where it costs the most.
    """
    cells = (
        with_clique_cells(weighted, distance)
        .groupBy(*CELL_KEY)
        .agg(F.sum("weight").alias("n"))
    )
    dense_cells = cells.filter(col("n") >= max_neighbors)
    joined = materialize(
        salted_join(
            with_clique_cells(select_valid_positions(new_points), distance),
            dense_cells,
            CELL_KEY,
            "left",
        )
    )
    candidates = select_valid_positions(joined.filter("n IS NULL"))
    counts = NeighborIndex(weighted, distance).totals(candidates, "n")
    is_outlier = col("n_neighbors") <= max_neighbors
    return (
        joined.select("point_id", "n")
        .union(counts.select("point_id", "n"))
        .groupBy("point_id")
        .agg(expr("coalesce(max(n), 0) + 1 AS n_neighbors"))
        .select(
            "point_id",
            is_outlier.alias("is_outlier"),
            when(is_outlier, col("n_neighbors")).alias("n_neighbors"),
        )
    )


def neighbor_pairs(points: DataFrame, distance: float) -> DataFrame:
    """Find all pairs of distinct locations within ``distance``, identified by smallest point id.

    Returns ``id_a < id_b``, the point counts ``n_a`` and ``n_b``, and their ``distance``.
    """
    weighted = materialize(aggregate_by_location(points))
    return (
        NeighborIndex(weighted, distance)
        .pairs(weighted.withColumnsRenamed({"point_id": "id_a", "weight": "n_a"}))
        .selectExpr(
            "id_a",
            "other_point_id AS id_b",
            "n_a",
            "other_weight AS n_b",
            "sqrt(d2) AS distance",
        )
        .filter("id_a < id_b")
    )


@self_contained
def local_density_outliers(
    points: DataFrame, distance: float, contrast: int = 2
) -> DataFrame:
    """Return points whose neighbors' mean neighbor count exceeds ``contrast`` times their own.

    ``neighbor_total`` sums ``n_neighbors`` over the point's neighbors, and ``density_ratio`` is
    the point's own count divided by their mean count.
    """
    weighted = materialize(aggregate_by_location(points))
    counts = materialize(
        NeighborIndex(weighted, distance).totals(
            weighted.withColumnRenamed("weight", "n_points"), "n_neighbors"
        )
    )
    weighted_counts = counts.selectExpr(
        *LOCATION_COLUMNS, "point_id", "n_points * n_neighbors AS weight"
    )
    totals = NeighborIndex(weighted_counts, distance).totals(
        counts.select(*LOCATION_COLUMNS, "n_neighbors"), "neighbor_total"
    )
    squared_count = col("n_neighbors") * col("n_neighbors")
    outliers = totals.filter(squared_count * contrast < col("neighbor_total"))
    ratio = (squared_count / col("neighbor_total")).alias("density_ratio")
    return salted_join(
        points.select("point_id", *LOCATION_COLUMNS), outliers, LOCATION_COLUMNS
    ).select("point_id", "n_neighbors", "neighbor_total", ratio)
