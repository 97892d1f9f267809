"""Connected components of graphs whose edges connect nearby grid cells.

Each task computes local components from the edges in its tiles. Only the boundary edges between
local components are passed to the next iteration, which uses much larger tiles. The number of
iterations therefore scales with the logarithm of the spatial extent, not with the graph diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, row_number, shiftright

from tallygrid.functions.arrays import blocks, label_components, with_columns
from tallygrid.plans.scratch import materialize
from tallygrid.settings import TASK_ROWS

_FIRST_TILE_BITS = 8
_MORE_TILE_BITS = 5

# Makes cell indices positive and keeps tile boundaries away from the origin at every tile size.
_CELL_OFFSET = 2**60 // 3

_LOCAL_COMPONENT_SCHEMA = "i long, j long, node long, piece long"


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Return one row per node and edge block, with the smallest connected node in that block."""
    block_rows = TASK_ROWS.get(edges.sparkSession)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_rows):
            endpoints = np.concatenate(
                [block["node"].to_numpy(), block["other_node"].to_numpy()]
            )
            nodes, first_index, inverse = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            labels = nodes[label_components(len(nodes), *np.split(inverse, 2))]
            cells = block.select(["i", "j"]).take(first_index % block.num_rows)
            yield from with_columns(cells, node=nodes, piece=labels).to_batches()

    return edges.mapInArrow(label_partition, _LOCAL_COMPONENT_SCHEMA)


def connected_components(
    edges: DataFrame, tile_bits: int = _FIRST_TILE_BITS
) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, the smallest node connected to it.

    ``edges`` has the long ids ``node`` and ``other_node``, and a cell ``i, j`` near the edge.
    """
    tile_key = [
        shiftright(col(axis) + _CELL_OFFSET, min(tile_bits, 63)) for axis in ("i", "j")
    ]
    edges = edges.select("i", "j", "node", "other_node")
    # Sort by all columns so block boundaries and labels are deterministic across task retries.
    partitioned = edges.repartition(*tile_key).sortWithinPartitions(
        *tile_key, *edges.columns
    )
    node_window = Window.partitionBy("node").orderBy("piece")
    is_boundary = col("piece") != col("first_piece")
    local_components = materialize(
        _find_local_components(partitioned)
        .withColumn("first_piece", first("piece").over(node_window))
        .withColumn("copy", row_number().over(node_window))
    )
    n_boundary_rows = local_components.filter(is_boundary).count()
    labels = local_components.filter("copy = 1").select("node", "piece")
    if not n_boundary_rows:
        return labels.withColumnRenamed("piece", "component")

    boundary_edges = (
        local_components.filter(is_boundary)
        .groupBy(col("piece").alias("node"), col("first_piece").alias("other_node"))
        .agg(F.min("i").alias("i"), F.min("j").alias("j"))
    )
    if n_boundary_rows <= TASK_ROWS.get(edges.sparkSession):
        merged = materialize(
            _find_local_components(boundary_edges.repartition(1)).select(
                "node", "piece"
            )
        )
    else:
        merged = connected_components(boundary_edges, tile_bits + _MORE_TILE_BITS)
    return labels.join(merged.toDF("piece", "merged"), "piece", "left").select(
        "node", coalesce("merged", "piece").alias("component")
    )
