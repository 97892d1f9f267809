"""Single-linkage clustering via the minimum spanning tree (MST) of all locations.

An MST edge never bypasses a closer location in the same sector, so each location has only about
four candidate edges: one to the nearest neighbor in each sector of its right half-plane. Most
candidates are resolved within their tile. The rest are contracted with Boruvka's algorithm, which
at least halves the number of components in each iteration.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    shiftright,
    sqrt,
    struct,
    when,
)

from tallygrid.functions.arrays import blocks, label_components, with_columns
from tallygrid.functions.sectors import RIGHT_HALF_PLANE
from tallygrid.operators.components import connected_components
from tallygrid.operators.point_tree import PointTree
from tallygrid.operators.proximity import LOCATION_COLUMNS, aggregate_by_location
from tallygrid.plans.joins import Lookup
from tallygrid.plans.scratch import materialize, materialize_with_count, self_contained
from tallygrid.settings import TASK_ROWS, partitions_for, shuffle_partitions

# Edge columns: the global sort key, the cell of one endpoint, and the components it connects.
_EDGE_SORT_COLUMNS = ("d2", "id_a", "id_b")
_CELL_COLUMNS = ("i", "j")
_ENDPOINT_COLUMNS = ("node", "other_node")

_PAIR_COLUMNS = ("tile", "other_tile", "point_id", "other_point_id", "d2")

_TILE_BITS = 4


def _spanning_edge_mask(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return a mask of the edges that do not form a cycle with earlier edges.

    Edges must be sorted, and nodes must be indexed from 0.
    """
    edge_indices = np.arange(endpoints.shape[1])
    in_forest = np.zeros(len(edge_indices), bool)
    while (is_active := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_active]
        edge_indices = edge_indices[is_active]
        min_edges = np.full(n_nodes, len(edge_indices))
        for endpoint in endpoints:
            np.minimum.at(min_edges, endpoint, np.arange(len(edge_indices)))
        selected = min_edges[min_edges < len(edge_indices)]
        in_forest[edge_indices[selected]] = True
        endpoints = label_components(n_nodes, *endpoints[:, selected])[endpoints]
    return in_forest


def _encode_endpoints(edges: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique node ids and each edge's endpoints as indices into them."""
    node_ids, indices = np.unique(
        [edges[endpoint].to_numpy() for endpoint in _ENDPOINT_COLUMNS],
        return_inverse=True,
    )
    return node_ids, indices.reshape(2, -1)


def _build_spanning_forest(edges: pa.Table) -> pa.Table:
    """Return the minimum spanning forest of a block of edges."""
    edges = edges.sort_by([(name, "ascending") for name in _EDGE_SORT_COLUMNS])
    node_ids, endpoints = _encode_endpoints(edges)
    return edges.filter(_spanning_edge_mask(len(node_ids), endpoints))


def _flag_final_edges(forest: pa.Table, boundary_nodes: np.ndarray) -> pa.Table:
    """Flag the edges of a tile's forest that belong to the MST regardless of other tiles.

    Paths leave the tile only through ``boundary_nodes``, so an edge is final if it is still needed
    when those are all connected. Final edges connect each location to at most one boundary node,
    whose id becomes the component id.
    """
    node_ids, endpoints = _encode_endpoints(forest)
    is_boundary = np.isin(node_ids, boundary_nodes)
    is_final = _spanning_edge_mask(
        len(node_ids) + 1, np.where(is_boundary[endpoints], len(node_ids), endpoints)
    )
    components = label_components(len(node_ids), *endpoints[:, is_final])
    node_ids[components[is_boundary]] = node_ids[is_boundary]
    relabeled = dict(zip(_ENDPOINT_COLUMNS, node_ids[components[endpoints]]))
    return with_columns(
        forest.drop_columns(_ENDPOINT_COLUMNS), **relabeled, is_final=is_final
    )


def _resolve_edges_per_tile(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """Return confirmed MST edges (``is_final``) and the unresolved edges between components."""
    spark = pairs.sparkSession
    block_rows = TASK_ROWS.get(spark)

    def resolve_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, boundary_nodes = [], np.zeros(0, np.int64)
        for block in blocks(batches, block_rows):
            tile, other_tile, src, dst, d2 = (
                block[name].to_numpy() for name in _PAIR_COLUMNS
            )
            sort_keys = [d2, np.minimum(src, dst), np.maximum(src, dst)]
            edges = pa.table(
                [*sort_keys, tile, 0 * tile, src, dst],
                [*_EDGE_SORT_COLUMNS, *_CELL_COLUMNS, *_ENDPOINT_COLUMNS],
            )
            cross_tile_edges = edges.filter(tile < other_tile)
            yield from with_columns(
                cross_tile_edges, is_final=np.zeros(len(cross_tile_edges), bool)
            ).to_batches()
            boundary_nodes = np.union1d(boundary_nodes, src[tile != other_tile])
            forest = [
                _build_spanning_forest(
                    pa.concat_tables([*forest, edges.filter(tile == other_tile)])
                )
            ]
        yield from _flag_final_edges(forest[0], boundary_nodes).to_batches()

    swapped_columns = zip(
        ("other_tile", "tile", "other_point_id", "point_id", "d2"), _PAIR_COLUMNS
    )
    forward = struct(*_PAIR_COLUMNS)
    reverse = struct(*(col(a).alias(b) for a, b in swapped_columns))
    directed_pairs = when(expr("tile = other_tile"), array(forward)).otherwise(
        array(forward, reverse)
    )
    long_fields_ddl = ", ".join(
        f"{name} long"
        for name in (*_EDGE_SORT_COLUMNS[1:], *_CELL_COLUMNS, *_ENDPOINT_COLUMNS)
    )
    return (
        pairs.select(inline(directed_pairs))
        .repartition(partitions_for(spark, n_pairs), "tile")
        .groupBy("tile")
        .applyInArrow(resolve_tile, f"d2 double, {long_fields_ddl}, is_final boolean")
    )


def _drop_local_cycle_edges(edges: DataFrame) -> DataFrame:
    block_rows = TASK_ROWS.get(edges.sparkSession)

    def prune_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_rows):
            yield from _build_spanning_forest(block).to_batches()

    return edges.mapInArrow(prune_edges, edges.schema)


def _partition_by_tile(edges: DataFrame) -> DataFrame:
    tile_keys = [shiftright(axis, _TILE_BITS) for axis in _CELL_COLUMNS]
    partitioned = edges.repartition(shuffle_partitions(edges.sparkSession), *tile_keys)
    return partitioned.sortWithinPartitions(*tile_keys, *_CELL_COLUMNS)


@self_contained
def _find_candidate_edges(points: DataFrame) -> DataFrame:
    """Return a superset of the MST edges, with ``is_final`` marking those already confirmed."""
    tree = PointTree(
        aggregate_by_location(points).withColumn(
            "point_id", col("point_id").cast("long")
        )
    )
    pairs = tree.unscreened(
        tree.targets.select("point_id", *LOCATION_COLUMNS), RIGHT_HALF_PLANE
    )
    n_pairs = len(RIGHT_HALF_PLANE) * tree.total_weight
    return _resolve_edges_per_tile(pairs.filter("point_id != other_point_id"), n_pairs)


def _min_edge_per_component(edges: DataFrame) -> DataFrame:
    incident_edges = edges.select(
        explode(array(*_ENDPOINT_COLUMNS)).alias("end"), struct("*").alias("link")
    )
    return (
        incident_edges.groupBy("end")
        .agg(F.min("link").alias("link"))
        .select("link.*")
        .distinct()
    )


def _contract_edges(edges: DataFrame, selected_edges: DataFrame) -> DataFrame:
    """Contract ``selected_edges`` and return the edges between the merged components."""
    components = Lookup(
        connected_components(selected_edges).toDF("end", "merged"), ["end"]
    )
    relabeled = edges
    for endpoint in _ENDPOINT_COLUMNS:
        relabeled = components.join(relabeled.withColumnRenamed(endpoint, "end"))
        relabeled = relabeled.drop("end").withColumnRenamed("merged", endpoint)
    return relabeled.filter("node != other_node").select(edges.columns)


@self_contained
def single_linkage_tree(points: DataFrame) -> DataFrame:
    """Return the minimum spanning tree of the locations as edges ``id_a, id_b, distance``.

    Coincident points form one location, identified by its smallest ``point_id``, and
    ``id_a < id_b``. Distance ties are broken by smallest ids, so the tree is unique. Removing the
    edges longer than a threshold yields exactly the single-linkage clusters at that threshold.
    Returns no rows if there are fewer than two locations.
    """
    candidates = _find_candidate_edges(points)
    final_edges = [candidates.filter("is_final").drop("is_final")]
    edges = candidates.filter("NOT is_final").drop("is_final")
    while True:
        edges, n_edges = materialize_with_count(
            _drop_local_cycle_edges(_partition_by_tile(edges))
        )
        if n_edges <= TASK_ROWS.get(points.sparkSession):
            break
        final_edges.append(materialize(_min_edge_per_component(edges)))
        edges = _contract_edges(edges, final_edges[-1])
    tree = reduce(
        DataFrame.union, final_edges, _drop_local_cycle_edges(edges.repartition(1))
    )
    endpoints = (
        col(endpoint).cast(points.schema["point_id"].dataType)
        for endpoint in ("id_a", "id_b")
    )
    return tree.select(*endpoints, sqrt("d2").alias("distance"))
