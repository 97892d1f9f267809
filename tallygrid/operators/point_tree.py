"""Spatial queries that a fixed bin size cannot handle: nearest neighbors at any distance, and
radius searches in very dense areas.

Nearest neighbors are found tile by tile; see :mod:`tallygrid.operators.tiles`.

For radius searches, targets are aggregated on nested grids, each 4x4 times finer than the last,
into a table of nodes with a weight and a bounding box. A search runs one join per level, in which
each probe expands the nodes whose bounding box is in range. Levels are broadcast if their row count
allows. For larger levels, the frontier is materialized and the join is salted on hot nodes.
"""

import math
from collections.abc import Iterator, Sequence
from contextvars import copy_context
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
)
from pyspark.sql.types import StructType

from tallygrid.functions.arrays import (
    get_coordinates,
    range_join_indices,
    squared_norms,
)
from tallygrid.functions.geometry import (
    BBOX_COLUMNS,
    MIN_DISTANCE,
    bounding_box_aggs,
    pad_distance,
    squared_distance,
    squared_distances_to_box,
    explode_neighbor_bins,
    with_bin,
)
from tallygrid.functions.halving import SearchCriteria
from tallygrid.functions.sectors import Sector
from tallygrid.operators.proximity import BIN_COLUMNS
from tallygrid.operators.tiles import Tiles
from tallygrid.plans.joins import fits_broadcast, salted_join
from tallygrid.plans.scratch import materialize, materialize_with_metrics
from tallygrid.settings import shuffle_partitions

_LEVEL_BITS = 2
_MAX_LEVEL = 30

# Deepest level at which a node's two bin indices can be packed into one long.
_MAX_PACKED_LEVEL = 15

_CORNER_OFFSET_COLUMNS = ("from_left", "from_bottom")
_FRONTIER_SCHEMA = "bound double, bin_i long, bin_j long"


def _find_candidate_nodes(
    batch: pa.RecordBatch, levels: list[pa.Table]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traverse in-memory levels and return probe indices, last-level node indices and bounds.

    Each level must be sorted by ``parent``, the ``key`` of the parent node.
    """
    x, y = get_coordinates(batch)
    bounds = batch["bound"].to_numpy()
    probe_idx, keys = np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
    for level in levels:
        frontier_idx, node_idx = range_join_indices(
            level["parent"].to_numpy(), keys, keys
        )
        probe_idx = probe_idx[frontier_idx]
        min_dx, max_dx = (
            level[name].to_numpy()[node_idx] - x[probe_idx]
            for name in ("min_x", "max_x")
        )
        min_dy, max_dy = (
            level[name].to_numpy()[node_idx] - y[probe_idx]
            for name in ("min_y", "max_y")
        )
        min_d2 = squared_norms(np.clip(0, min_dx, max_dx), np.clip(0, min_dy, max_dy))
        in_range = min_d2 <= bounds[probe_idx]
        probe_idx, node_idx = probe_idx[in_range], node_idx[in_range]
        keys = level["key"].to_numpy()[node_idx]
    return probe_idx, node_idx, bounds[probe_idx]


def _cumsum_per_list(lists: pa.Array) -> pa.Array:
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    prefix_sums = np.append(0, np.cumsum(lists.flatten().to_numpy()))
    start_sums = np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return pa.ListArray.from_arrays(offsets, prefix_sums[1:] - start_sums)


class _Grids(NamedTuple):
    nodes: DataFrame
    level_rows: list[int]
    leaf_level: int


class PointTree:
    """A spatial index over distinct locations ``x, y`` with a positive ``weight`` and a ``point_id``.

    Each leaf holds at most ``leaf_size`` locations. Probes are distinct rows with ``x`` and ``y``.
    During a search, each *frontier* row holds a probe, a node to expand, and the probe's squared
    search radius ``bound``.
    """

    def __init__(self, targets: DataFrame, leaf_size: int = 512) -> None:
        self.targets, metrics = materialize_with_metrics(
            targets,
            count("*").alias("rows"),
            F.sum("weight").alias("weight"),
            *bounding_box_aggs(),
        )
        self.total_weight: int = metrics["weight"] or 0
        self._n_targets = metrics["rows"]
        min_x, max_x, min_y, max_y = (metrics[name] or 0.0 for name in BBOX_COLUMNS)
        self._corner = dict(
            zip(_CORNER_OFFSET_COLUMNS, (col("x") - min_x, col("y") - min_y))
        )
        self._root_side = pad_distance(max(max_x - min_x, max_y - min_y, MIN_DISTANCE))
        self._leaf_size = leaf_size
        # Lazily built data is materialized in this scratch scope so it lives as long as the tree.
        self._scope = copy_context()

    @cached_property
    def _grids(self) -> _Grids:
        # Estimate the depth for uniformly distributed targets, then deepen until no leaf is oversized.
        depth = math.ceil(math.log(self._n_targets + 1, 4**_LEVEL_BITS))
        valid_leaf_levels: list[int] = []
        while not valid_leaf_levels and depth < _MAX_LEVEL:
            depth = min(depth + 3, _MAX_LEVEL)
            nodes = self._scope.run(materialize, self._summarize(depth))
            level_stats = (
                nodes.groupBy("level").agg(count("*"), F.max("n_locations")).collect()
            )
            oversized_levels = {
                level
                for level, _, max_size in level_stats
                if max_size > self._leaf_size
            }
            valid_leaf_levels = [
                level for level in range(1, depth + 1) if level not in oversized_levels
            ]
        level_rows = [n_nodes for _, n_nodes, _ in sorted(level_stats)] or [0, 0]
        return _Grids(nodes, level_rows, min(valid_leaf_levels, default=depth))

    @cached_property
    def _tiles(self) -> Tiles:
        return self._scope.run(Tiles, self.targets, self._n_targets)

    def side(self, level: float) -> float:
        """Return the node side length at ``level``; level 0 is the root, which covers all targets."""
        return self._root_side / 2 ** (_LEVEL_BITS * level)

    def lonely_weights(self, k: int) -> list[int]:
        """Return the total weight of nodes with weight below ``k`` per level (non-decreasing)."""
        sparse_weights = (
            self._grids.nodes.filter(col("weight") < k).groupBy("level").sum("weight")
        )
        weight_by_level = dict(sparse_weights.collect())
        return [
            weight_by_level.get(level, 0)
            for level in range(len(self._grids.level_rows))
        ]

    def within(self, probes: DataFrame, radius: float | None = None) -> DataFrame:
        """Join probes to all targets in range, adding ``other_point_id``, ``weight`` and ``d2``.

        If ``radius`` is None, each probe's squared radius is read from its ``bound`` column.
        """
        if radius is None:
            frontier, start_level = self._enter_from_top(probes, self._grids.leaf_level)
        else:
            frontier, start_level = self._enter_nearby(probes, radius)
        return self._descend(frontier, start_level, probes)

    def nearest(
        self, probes: DataFrame, k: int, radius: float | None = None
    ) -> DataFrame:
        """Join each probe to its nearest targets, until their cumulative weight reaches ``k``.

        Adds ``other_point_id``, ``d2`` and ``covered``, the cumulative weight including that
        target. Ties are broken by smallest id. Targets beyond ``radius`` are excluded.
        """
        neighbor_lists = self._tiles.nearest(
            probes, k, math.inf if radius is None else radius * radius
        )
        cumulative_weights = arrow_udf(_cumsum_per_list, "array<long>")(
            "nearest.weight"
        )
        return (
            neighbor_lists.withColumn("covered", cumulative_weights)
            .select(*probes.columns, inline(arrays_zip("nearest", "covered")))
            .filter(col("covered") - col("nearest.weight") < k)
            .select(*probes.columns, "nearest.other_point_id", "nearest.d2", "covered")
        )

    def unscreened(self, probes: DataFrame, sectors: Sequence[Sector]) -> DataFrame:
        """Join each probe to a small candidate set containing all unoccluded targets in ``sectors``.

        These are the nearest targets per sector, plus any that are too close to occlude others. Adds
        ``d2``, ``other_point_id``, the probe's ``tile`` and the target's ``other_tile``.
        """
        complete, partial = self._tiles.search(
            probes, [SearchCriteria(sector=sector) for sector in sectors]
        )
        return (
            complete.union(partial)
            .selectExpr(
                "probe.*", "home AS tile", "tile AS other_tile", "inline(found)"
            )
            .drop("weight")
        )

    def _with_node(self, df: DataFrame, level: int) -> DataFrame:
        return with_bin(
            df.withColumns(self._corner), self.side(level), _CORNER_OFFSET_COLUMNS
        )

    def _summarize(self, depth: int) -> DataFrame:
        weight_sum = F.sum("weight").alias("weight")
        leaves = (
            self._with_node(self.targets, depth)
            .groupBy(*BIN_COLUMNS)
            .agg(weight_sum, count("*").alias("n_locations"), *bounding_box_aggs())
        )
        ancestor_bins = {
            name: expr(f"shiftright({name}, {_LEVEL_BITS} * ({depth} - level))")
            for name in BIN_COLUMNS
        }
        return (
            leaves.withColumn("level", expr(f"explode(sequence(0, {depth}))"))
            .withColumns(ancestor_bins)
            .groupBy("level", *BIN_COLUMNS)
            .agg(
                weight_sum,
                F.sum("n_locations").alias("n_locations"),
                *(F.min(name).alias(name) for name in ("min_x", "min_y")),
                *(F.max(name).alias(name) for name in ("max_x", "max_y")),
            )
            .sortWithinPartitions("level")
        )

    def _spread(self, probes: DataFrame) -> DataFrame:
        """Repartition probes across all tasks, sorted so that consecutive rows expand the same nodes."""
        key_columns = probes.drop("bound").columns
        repartitioned = probes.repartition(
            shuffle_partitions(probes.sparkSession), *key_columns
        )
        x_bin = floor(col("x") / self.side(self._grids.leaf_level))
        return repartitioned.sortWithinPartitions(x_bin, "y")

    def _enter_nearby(self, probes: DataFrame, radius: float) -> tuple[DataFrame, int]:
        """Return the initial frontier and its level, the deepest with nodes at least ``radius`` wide."""
        bounded_probes = probes.withColumn("bound", lit(radius * radius))
        padded_radius = pad_distance(radius)
        levels = [
            level
            for level in range(self._grids.leaf_level + 1)
            if self.side(level) >= padded_radius
        ]
        if not levels:
            return self._enter_from_top(bounded_probes, deepest=1)
        shifted = self._spread(bounded_probes).withColumns(self._corner)
        return (
            explode_neighbor_bins(
                shifted, self.side(levels[-1]), padded_radius, _CORNER_OFFSET_COLUMNS
            ),
            levels[-1],
        )

    def _enter_from_top(
        self, bounded_probes: DataFrame, deepest: int
    ) -> tuple[DataFrame, int]:
        """Traverse the top levels that together fit in one task; return the frontier and its level.

        The first level has at most sixteen nodes, so it always fits.
        """
        level_sizes = self._grids.level_rows[1 : min(deepest, _MAX_PACKED_LEVEL) + 1]
        first_end, *other_ends = accumulate(level_sizes)
        end_offsets = [
            first_end,
            *(end for end in other_ends if fits_broadcast(self._grids.nodes, end)),
        ]
        top_nodes = self._grids.nodes.filter(
            f"level BETWEEN 1 AND {len(end_offsets)}"
        ).selectExpr(
            "*",
            "(bin_i << 32) + bin_j AS key",
            f"(bin_i >> {_LEVEL_BITS} << 32) + (bin_j >> {_LEVEL_BITS}) AS parent",
        )
        sorted_nodes = top_nodes.toArrow().sort_by(
            [("level", "ascending"), ("parent", "ascending")]
        )

        def traverse_top_levels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            levels = [
                sorted_nodes[start:end]
                for start, end in zip([0, *end_offsets], end_offsets)
            ]
            for batch in batches:
                probe_idx, node_idx, bounds = _find_candidate_nodes(batch, levels)
                frontier_columns = [
                    bounds,
                    *(levels[-1][name].to_numpy()[node_idx] for name in BIN_COLUMNS),
                ]
                probes = batch.drop_columns("bound").take(probe_idx)
                yield pa.record_batch(
                    [*probes.columns, *frontier_columns], names=schema.names
                )

        schema = StructType(
            [
                *bounded_probes.drop("bound").schema,
                *StructType.fromDDL(_FRONTIER_SCHEMA),
            ]
        )
        return self._spread(bounded_probes).mapInArrow(
            traverse_top_levels, schema
        ), len(end_offsets)

    def _descend(
        self, frontier: DataFrame, start_level: int, probes: DataFrame
    ) -> DataFrame:
        for level in range(start_level + 1, self._grids.leaf_level + 1):
            frontier = self._frontier(self._open_nodes(frontier, level), probes)
        return self._open_leaves(frontier).select(
            *probes.columns, "other_point_id", "weight", "d2"
        )

    @staticmethod
    def _open(frontier: DataFrame, node_entries: DataFrame, n_rows: int) -> DataFrame:
        if fits_broadcast(node_entries, n_rows):
            return frontier.join(broadcast(node_entries), list(BIN_COLUMNS))
        return salted_join(materialize(frontier), node_entries, BIN_COLUMNS)

    def _open_nodes(self, frontier: DataFrame, level: int) -> DataFrame:
        """Expand the frontier to the child nodes whose bounding box is within each probe's bound."""
        children = self._grids.nodes.filter(f"level = {level}").selectExpr(
            *(f"{name} >> {_LEVEL_BITS} AS {name}" for name in BIN_COLUMNS),
            *(f"{name} AS child_{name}" for name in BIN_COLUMNS),
            "weight",
            *BBOX_COLUMNS,
        )
        min_d2, _ = squared_distances_to_box()
        expanded = self._open(frontier, children, self._grids.level_rows[level])
        return expanded.filter(min_d2 <= col("bound"))

    def _open_leaves(self, frontier: DataFrame) -> DataFrame:
        """Return the targets in the frontier's leaves that are within each probe's bound."""
        leaf_targets = self._with_node(self.targets, self._grids.leaf_level).selectExpr(
            *BIN_COLUMNS,
            "weight",
            "x AS other_x",
            "y AS other_y",
            "point_id AS other_point_id",
        )
        return (
            self._open(frontier, leaf_targets, self._n_targets)
            .withColumn("d2", squared_distance())
            .filter("d2 <= bound")
        )

    @staticmethod
    def _frontier(nodes: DataFrame, probes: DataFrame) -> DataFrame:
        passthrough_columns = dict.fromkeys([*probes.columns, "bound"])
        return nodes.selectExpr(
            *passthrough_columns, *(f"child_{name} AS {name}" for name in BIN_COLUMNS)
        )
