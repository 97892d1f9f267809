"""Nearest-neighbor joins at any distance, using two shuffles by tile.

Targets are partitioned into tiles with similar row counts, so tiles are smaller in dense regions.
Each probe first searches its home tile, the one containing it. It is sent to other tiles within its
distance bound only if a closer target could lie across the boundary. Candidates are compared inside
the task, so only probes, targets and matches are shuffled or materialized. Tiles with very many
probes are salted to mitigate skew.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from tallygrid.functions.arrays import get_coordinates
from tallygrid.functions.geometry import bounding_box_aggs
from tallygrid.functions.halving import SearchCriteria, LocalKDTree
from tallygrid.plans.scratch import materialize
from tallygrid.settings import TASK_ROWS, partitions_for

_TILE_ROWS = 50_000

# Tile boundaries come from a sample of bounded size. They only affect partitioning.
_MAX_SPLIT_DEPTH = 15
_SAMPLES_PER_TILE = 48

# Inside a task, each tile is indexed by a k-d tree with about 2**3 points per leaf.
_PART_BITS = 3

_PROBE_BATCH_SIZE = 5_000

_TARGET_COLUMNS = ("x", "y", "point_id", "weight")
_IS_TARGET = "weight IS NOT NULL"


def _group_into_lists(
    n_lists: int, list_indices: np.ndarray, values: pa.Array
) -> pa.Array:
    """Group ``values`` by ``list_indices``, preserving input order within each list."""
    offsets = np.append(
        0, np.cumsum(np.bincount(list_indices, minlength=n_lists))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(list_indices, kind="stable"))
    )


class _Tile:
    """A task-local k-d tree index over the targets of one tile."""

    def __init__(self, targets: pa.Table) -> None:
        self._targets = targets.sort_by(
            "point_id", null_placement="at_start"
        ).combine_chunks()
        depth = targets.num_rows.bit_length() - _PART_BITS
        self._halves = LocalKDTree(*get_coordinates(self._targets), depth)

    def found(
        self,
        x: np.ndarray,
        y: np.ndarray,
        bounds: np.ndarray,
        criteria: Sequence[SearchCriteria],
    ) -> pa.Array:
        results = [self._halves.nearest(x, y, *args) for args in zip(bounds, criteria)]
        probes, rows, d2 = map(np.concatenate, zip(*results))
        ids, weights = (
            self._targets[name].take(rows).combine_chunks()
            for name in ("point_id", "weight")
        )
        matches = pa.StructArray.from_arrays(
            [d2, ids, weights], ["d2", "other_point_id", "weight"]
        )
        return _group_into_lists(len(x), probes, matches)


def _find_other_tiles_in_bounds(
    layout: LocalKDTree,
    home_tile: int,
    x: np.ndarray,
    y: np.ndarray,
    bounds: np.ndarray,
    criteria: Sequence[SearchCriteria],
) -> pa.Array:
    """List the other tiles in each probe's bounds. Sampled targets may tighten ``bounds`` first."""
    encoded_pairs = []
    for probe_bounds, criterion in zip(bounds, criteria):
        reachable = layout.parts_in_reach(x, y, probe_bounds, criterion)
        cross_tile = np.concatenate(
            [np.unique(probes[tiles != home_tile]) for probes, tiles in reachable]
        )
        tight_bounds = probe_bounds[cross_tile]
        layout.nearest(x[cross_tile], y[cross_tile], tight_bounds, criterion)
        for probes, tiles in layout.parts_in_reach(
            x[cross_tile], y[cross_tile], tight_bounds, criterion
        ):
            encoded_pairs.append(
                ((cross_tile[probes] << layout.depth) + tiles)[tiles != home_tile]
            )
        probe_bounds[cross_tile] = tight_bounds
    probes, tiles = np.divmod(np.unique(np.concatenate(encoded_pairs)), 2**layout.depth)
    return _group_into_lists(len(x), probes, pa.array(tiles))


class Tiles:
    """A tile partitioning of ``n_rows`` materialized rows with ``x, y, point_id, weight``.

    Rows with a non-null weight are the targets. Probes are either another DataFrame or a filter
    on these rows, which avoids assigning tiles, materializing and counting a second time.
    Tiles with similar IDs tend to be spatially close.
    """

    def __init__(self, df: DataFrame, n_rows: int) -> None:
        self._spark = df.sparkSession
        self._n_rows = n_rows
        self._tile_rows = min(_TILE_ROWS, TASK_ROWS.get(self._spark))
        depth = min((n_rows // self._tile_rows).bit_length(), _MAX_SPLIT_DEPTH)
        rate = min(1.0, (_SAMPLES_PER_TILE << depth) / max(n_rows, 1))
        sample = df.filter(_IS_TARGET).select("x", "y").sample(rate, seed=0).toArrow()
        self._layout = LocalKDTree(*get_coordinates(sample), depth)
        self._rows = self._at_home(df, "row").select("tile", "row.*")
        self._targets = self._rows.filter(_IS_TARGET).select(
            "tile", struct(*_TARGET_COLUMNS).alias("target")
        )
        extents = np.full((4, 2**self._layout.depth), np.nan)
        bounding_boxes = (
            self._targets.select("tile", "target.*")
            .groupBy("tile")
            .agg(*bounding_box_aggs())
        )
        for tile, *box in bounding_boxes.collect():
            extents[:, tile] = box
        self._layout.enclose(extents)

    def nearest(
        self, probes: DataFrame | Column, k: int, bound: float = math.inf
    ) -> DataFrame:
        """Add ``nearest``, an array of the ``k`` nearest targets, to distinct probes.

        Entries are ``d2, other_point_id, weight``, sorted by distance with ties broken by the
        smallest ID. Targets whose ``d2`` exceeds ``bound`` are excluded.
        """
        single_tile, cross_tile = self.search(probes, [SearchCriteria(k)], bound)
        top_k = F.slice(sort_array(flatten(collect_list("found"))), 1, k)
        neighbors = single_tile.select("probe", "found").union(
            cross_tile.groupBy("probe").agg(top_k)
        )
        return neighbors.selectExpr("probe.*", "found AS nearest")

    def search(
        self,
        probes: DataFrame | Column,
        criteria: Sequence[SearchCriteria],
        bound: float = math.inf,
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``home, probe, tile, found`` DataFrames for single-tile and cross-tile probes.

        The first has one row per probe, and the second one per probe and tile searched. ``found``
        lists the ``d2, other_point_id, weight`` of that tile's targets within the squared distance
        ``bound``, ordered by search criterion and then by distance.
        """
        bounds = array(*[lit(float(bound))] * len(criteria))
        if isinstance(probes, Column):
            home_input = self._own_meetings(probes, bounds)
        else:
            tiled_probes = self._at_home(probes, "probe")
            home_input = self._meetings(
                tiled_probes.withColumns({"home": col("tile"), "bounds": bounds})
            )
        first_pass = materialize(self._visit(home_input, criteria))
        single_tile = first_pass.filter("size(onward) = 0")
        cross_tile = first_pass.filter("size(onward) > 0")
        if self._layout.depth:
            # Materialize the cross-tile probes, since they are few and are read several times.
            cross_tile = materialize(cross_tile)
            cross_tile_input = self._meetings(
                cross_tile.withColumn("tile", explode("onward"))
            )
            cross_tile = cross_tile.unionByName(
                materialize(self._visit(cross_tile_input, criteria))
            )
        return single_tile.drop("bounds", "onward"), cross_tile.drop("bounds", "onward")

    def _at_home(self, df: DataFrame, struct_name: str) -> DataFrame:
        """Materialize each row as a struct named ``struct_name``, with its containing ``tile``."""
        layout = self._layout

        @arrow_udf("long")
        def assign_tile(x: pa.Array, y: pa.Array) -> pa.Array:
            return pa.array(layout.homes(np.asarray(x), np.asarray(y)))

        tile = assign_tile("x", "y") if layout.depth else lit(0).cast("long")
        return materialize(
            df.select(tile.alias("tile"), struct("*").alias(struct_name))
        )

    def _meetings(self, probes: DataFrame) -> DataFrame:
        """Co-partition probes and targets by ``tile, salt``, sorting each group's targets first."""
        sizes = probes.groupBy("tile").count().toArrow()
        n_probes = sizes["count"].to_numpy()
        n_salts = -(-n_probes // (2 * self._tile_rows))
        salts = self._spark.createDataFrame(
            pa.table({"tile": sizes["tile"], "n_salts": n_salts})
        )
        salted_probes = probes.join(broadcast(salts), "tile").selectExpr(
            "tile", "pmod(xxhash64(probe), n_salts) AS salt", "home", "probe", "bounds"
        )
        # Spark transfers consecutive empty arrays to Python much faster than null arrays.
        replicated_targets = self._targets.join(broadcast(salts), "tile").selectExpr(
            "tile",
            "explode(sequence(0, n_salts - 1)) AS salt",
            "target",
            "array() AS bounds",
        )
        n_rows = int(n_probes.sum() + n_salts.sum() * self._tile_rows)
        return (
            salted_probes.unionByName(replicated_targets, allowMissingColumns=True)
            .repartition(partitions_for(self._spark, n_rows), "tile", "salt")
            .sortWithinPartitions("tile", "salt", "home")
        )

    def _own_meetings(self, is_probe: Column, bounds: Column) -> DataFrame:
        """Co-partition self-join probes and targets by home tile, in one scan and one shuffle.

        These probes are distributed across tiles like the targets, so one salt value is enough.
        """
        as_probe = col("as_probe")
        probe = struct(*self._rows.drop("tile", "weight").columns)
        return (
            self._rows.selectExpr("*", "0L AS salt")
            .repartition(partitions_for(self._spark, 2 * self._n_rows), "tile", "salt")
            .withColumn("as_probe", explode(lit([False, True])))
            .filter(when(as_probe, is_probe).otherwise(expr(_IS_TARGET)))
            .select(
                "tile",
                "salt",
                when(as_probe, col("tile")).alias("home"),
                when(as_probe, probe).alias("probe"),
                when(as_probe, bounds).otherwise(array()).alias("bounds"),
                when(~as_probe, struct(*_TARGET_COLUMNS)).alias("target"),
            )
            .sortWithinPartitions("tile", "salt", "home")
        )

    def _visit(
        self, copartitioned: DataFrame, criteria: Sequence[SearchCriteria]
    ) -> DataFrame:
        """Add each probe's matches (``found``) and, in its home tile, the next tiles (``onward``)."""
        layout = self._layout
        target_type = self._targets.schema["target"].dataType
        match_type = (
            StructType()
            .add("d2", DoubleType())
            .add("other_point_id", target_type["point_id"].dataType)
            .add("weight", target_type["weight"].dataType)
        )
        schema = (
            StructType([*copartitioned.select("home", "probe", "tile").schema])
            .add("found", ArrayType(match_type))
            .add("onward", ArrayType(LongType()))
            .add("bounds", ArrayType(DoubleType()))
        )

        def search_batch(tile: _Tile, batch: pa.RecordBatch) -> pa.RecordBatch:
            x, y = (np.asarray(batch["probe"].field(axis)) for axis in "xy")
            bounds = batch["bounds"].flatten().to_numpy().reshape(len(x), -1).T.copy()
            matches = tile.found(x, y, bounds, criteria)
            home_tile = batch["home"][0]
            if home_tile == batch["tile"][0]:
                next_tiles = _find_other_tiles_in_bounds(
                    layout, home_tile.as_py(), x, y, bounds, criteria
                )
            else:
                next_tiles = pa.nulls(len(x), pa.list_(pa.int64()))
            cross_tile = np.flatnonzero(np.diff(next_tiles.offsets))
            next_bounds = pa.array(bounds.T[cross_tile].ravel())
            new_columns = [
                matches,
                next_tiles,
                _group_into_lists(
                    len(x), np.repeat(cross_tile, len(criteria)), next_bounds
                ),
            ]
            return pa.record_batch(
                [*batch.select(schema.names[:3]).columns, *new_columns], schema.names
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_key, targets, tile = None, [], None
            for key, rows in chain.from_iterable(map(_iter_tile_groups, batches)):
                if key != current_key:
                    current_key, targets, tile = key, [], None
                n_targets = rows["home"].null_count
                targets.append(rows["target"][:n_targets])
                for start in range(n_targets, rows.num_rows, _PROBE_BATCH_SIZE):
                    tile = tile or _Tile(
                        pa.Table.from_struct_array(pa.concat_arrays(targets))
                    )
                    yield search_batch(tile, rows.slice(start, _PROBE_BATCH_SIZE))

        return copartitioned.mapInArrow(search_partition, schema)


def _iter_tile_groups(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(key, rows)`` for each run of consecutive rows with the same ``tile`` and ``salt``."""
    keys = np.array([batch[name].to_numpy() for name in ("tile", "salt")])
    starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield tuple(keys[:, start]), batch[start:end]
