"""Exact range aggregation for regions that are too dense for a pairwise distance join.

Probes and targets are split along a Z-order curve into patches with a fixed row count, so patches
cover less area where the data is denser. A target patch that is fully in or out of range of a probe
patch is resolved from their bounding boxes. Only boundary patches, which are partly in range, are
shuffled to the probes' task, which recursively bisects its probes and applies the same pruning.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    conv,
    explode,
    floor,
    monotonically_increasing_id,
    sequence,
)

from tallygrid.functions.arrays import get_coordinates, squared_norms
from tallygrid.functions.geometry import (
    bounding_box_aggs,
    squared_distances_between_boxes,
    with_bin,
)
from tallygrid.operators.proximity import BIN_COLUMNS, LOCATION_COLUMNS, bin_width
from tallygrid.plans.grouping import repartition_and_group
from tallygrid.plans.joins import prefix_columns, salted_join
from tallygrid.plans.scratch import materialize
from tallygrid.settings import BIN_LOCATIONS, TASK_ROWS, shuffle_partitions

_PATCH_KEY = [*BIN_COLUMNS, "stretch"]
_OTHER_PATCH_KEY = [f"other_{name}" for name in _PATCH_KEY]

_CURVE_STEPS = 2**30

# Up to this many pairs, brute force is faster than bisecting the probes again.
_MAX_BRUTE_FORCE_PAIRS = 2**16


@dataclass(frozen=True)
class WeightAggregator:
    """Equivalent Spark and NumPy aggregations over long weights, with 0 as the identity."""

    of_column: Callable[[str], Column]
    of_arrays: np.ufunc


SUM = WeightAggregator(F.sum, np.add)
BIT_OR = WeightAggregator(bit_or, np.bitwise_or)


def _aggregate_in_range(
    x: np.ndarray,
    y: np.ndarray,
    targets: list[np.ndarray],
    max_d2: float,
    combine: np.ufunc,
) -> np.ndarray:
    """For each probe, aggregate the targets ``x, y, weight`` within squared distance ``max_d2``."""
    other_x, other_y, weights = targets
    min_dx = x.min() - other_x
    max_dx = x.max() - other_x
    min_dy = y.min() - other_y
    max_dy = y.max() - other_y
    is_inside = (
        squared_norms(np.maximum(-min_dx, max_dx), np.maximum(-min_dy, max_dy))
        <= max_d2
    )
    is_candidate = (
        squared_norms(np.clip(0, min_dx, max_dx), np.clip(0, min_dy, max_dy)) <= max_d2
    )
    inside_total = combine.reduce(weights * is_inside)
    boundary_indices = np.flatnonzero(is_candidate & ~is_inside)
    other_x, other_y, weights = targets = [
        column[boundary_indices] for column in targets
    ]
    if len(x) * len(boundary_indices) <= _MAX_BRUTE_FORCE_PAIRS:
        in_range = squared_norms(x[:, None] - other_x, y[:, None] - other_y) <= max_d2
        return combine(inside_total, combine.reduce(weights * in_range, axis=1))
    totals = np.empty(len(x), np.int64)
    for half in np.array_split(np.argsort(x if np.ptp(x) > np.ptp(y) else y), 2):
        totals[half] = _aggregate_in_range(x[half], y[half], targets, max_d2, combine)
    return combine(inside_total, totals)


class DenseRegion:
    """Locations with a ``weight``, split into Z-order patches for range aggregation."""

    def __init__(
        self, weighted: DataFrame, distance: float, aggregator: WeightAggregator
    ) -> None:
        self._distance = distance
        self._total = aggregator
        self._patch_rows = BIN_LOCATIONS.get(weighted.sparkSession)
        self._targets = self._in_patches(weighted.select(*LOCATION_COLUMNS, "weight"))

    def _in_patches(self, df: DataFrame) -> DataFrame:
        """Add each row's bin and ``stretch``, its segment id along the Z-order curve."""
        width = bin_width(self._distance)
        # Parsing binary digits as base 4 spreads the bits so the two axes can be interleaved.
        x_bits, y_bits = (
            conv(F.bin(floor((col(axis) / width - col(name)) * _CURVE_STEPS)), 4, 10)
            for axis, name in zip(LOCATION_COLUMNS, BIN_COLUMNS)
        )
        return materialize(
            with_bin(df, width)
            .withColumn("stretch", 2 * x_bits.cast("long") + y_bits.cast("long"))
            .repartitionByRange(
                shuffle_partitions(df.sparkSession), *_PATCH_KEY, *df.columns
            )
            .sortWithinPartitions(*_PATCH_KEY)
            .withColumn(
                "stretch", floor(monotonically_increasing_id() / self._patch_rows)
            )
        )

    def _patch_pairs(self, probes: DataFrame) -> DataFrame:
        """Pair each probe patch with the target patches that are fully or partly in range."""
        probe_boxes = probes.groupBy(*_PATCH_KEY).agg(*bounding_box_aggs())
        weight = self._total.of_column("weight").alias("weight")
        target_boxes = prefix_columns(
            self._targets.groupBy(*_PATCH_KEY).agg(*bounding_box_aggs(), weight)
        )
        for name in BIN_COLUMNS:
            neighbor_bins = sequence(col(f"other_{name}") - 1, col(f"other_{name}") + 1)
            target_boxes = target_boxes.withColumn(name, explode(neighbor_bins))
        closest_d2, farthest_d2 = squared_distances_between_boxes()
        max_d2 = self._distance * self._distance
        return (
            salted_join(probe_boxes, target_boxes, BIN_COLUMNS)
            .filter(closest_d2 <= max_d2)
            .select(
                *_PATCH_KEY,
                *_OTHER_PATCH_KEY,
                "other_weight",
                (farthest_d2 <= max_d2).alias("is_inside"),
            )
        )

    def partial_totals(self, probes: DataFrame) -> DataFrame:
        """Return the probe columns with partial ``weight`` aggregates, to be combined per probe."""
        probe_patches = self._in_patches(probes)
        columns = probes.columns
        max_d2 = self._distance * self._distance
        combine = self._total.of_arrays
        # Process the boundary patches in batches that each fit in one task.
        patches_per_batch = max(
            1, TASK_ROWS.get(probes.sparkSession) // self._patch_rows
        )
        row_number = F.row_number().over(
            Window.partitionBy(*_PATCH_KEY, "is_inside").orderBy(*_OTHER_PATCH_KEY)
        )
        batch_index = floor((row_number - 1) / patches_per_batch)
        pairs = materialize(
            self._patch_pairs(probe_patches).withColumn("load", batch_index)
        )

        def aggregate_boundary(
            probe_table: pa.Table, target_table: pa.Table
        ) -> pa.Table:
            targets = [
                *get_coordinates(target_table),
                target_table["weight"].to_numpy(),
            ]
            totals = _aggregate_in_range(
                *get_coordinates(probe_table), targets, max_d2, combine
            )
            return probe_table.select(columns).append_column("weight", [totals])

        keys = [*_PATCH_KEY, "load"]
        boundary_pairs = pairs.filter("NOT is_inside")
        key_aliases = {name: f"to_{name}" for name in keys}
        boundary_targets = (
            prefix_columns(self._targets, keep=[*LOCATION_COLUMNS, "weight"])
            .join(boundary_pairs.withColumnsRenamed(key_aliases), _OTHER_PATCH_KEY)
            .select(*key_aliases.values(), *LOCATION_COLUMNS, "weight")
        )
        weight = self._total.of_column("other_weight").alias("weight")
        inside_totals = probe_patches.join(
            pairs.filter("is_inside").groupBy(*_PATCH_KEY).agg(weight), _PATCH_KEY
        )
        inside_totals = inside_totals.select(*columns, "weight")
        return (
            repartition_and_group(
                probe_patches.join(boundary_pairs.select(*keys).distinct(), _PATCH_KEY),
                keys,
            )
            .cogroup(
                repartition_and_group(boundary_targets, list(key_aliases.values()))
            )
            .applyInArrow(aggregate_boundary, inside_totals.schema.toNullable())
            .filter("weight != 0")
            .union(inside_totals)
        )
