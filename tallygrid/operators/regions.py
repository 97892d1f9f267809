"""Connected regions of inliers: approximate via adjacent dense cells, or exact via DBSCAN."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, lit, struct

from tallygrid.functions.geometry import (
    BBOX_COLUMNS,
    bounding_box_aggs,
    squared_distances_to_box,
    with_clique_cells,
)
from tallygrid.operators.components import connected_components
from tallygrid.operators.crowds import BIT_OR
from tallygrid.operators.density import NeighborIndex
from tallygrid.operators.grid import (
    CELL_KEY,
    INNER_STEPS,
    join_neighbor_cells,
    with_cells,
)
from tallygrid.operators.outliers import find_outlier_locations
from tallygrid.operators.proximity import (
    LOCATION_COLUMNS,
    aggregate_by_location,
    select_valid_positions,
)
from tallygrid.parameters import check_outlier_rule
from tallygrid.plans.joins import SmallLookup, salted_join
from tallygrid.plans.scratch import materialize, self_contained

# Points within the distance of each other are at most this many clique cells apart.
_CLIQUE_STEPS = 2

# In cells with at most this many locations, every location is probed for neighboring cells.
_SMALL_CELL_LOCATIONS = 8


@self_contained
def dense_cell_regions(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return one row per region of adjacent cells whose 3x3 block has over ``max_neighbors`` points.

    A region is identified by ``anchor_i, anchor_j``, its first cell ordered by ``i``, then ``j``.
    Each row also has ``n_cells``, ``n_points`` and the remaining bounds ``max_i, min_j, max_j``.
    """
    check_outlier_rule(distance, max_neighbors)
    cells = (
        with_cells(points, distance)
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("size"), F.min("point_id").alias("node"))
    )
    cells = materialize(cells)
    dense_cells = materialize(
        join_neighbor_cells(cells, cells.drop("node"), INNER_STEPS)
        .groupBy("tile", *cells.columns)
        .agg(F.sum("other_size").alias("n3"))
        .filter(col("n3") > max_neighbors)
        .select(*cells.columns)
    )
    edges = join_neighbor_cells(dense_cells, dense_cells, 1).filter(
        "node <= other_node"
    )
    return (
        dense_cells.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            F.min(struct(*CELL_KEY)).alias("anchor"),
            count("*").alias("n_cells"),
            F.sum("size").alias("n_points"),
            F.max("i").alias("max_i"),
            F.min("j").alias("min_j"),
            F.max("j").alias("max_j"),
        )
        .selectExpr(
            "anchor.i AS anchor_i",
            "anchor.j AS anchor_j",
            "* EXCEPT (component, anchor)",
        )
    )


def _cell_bit(i: str, j: str) -> Column:
    """Map a cell to one of 25 bits, unique among the clique cells in range of any single point."""
    span = 2 * _CLIQUE_STEPS + 1
    return expr(f"shiftleft(1L, int(pmod({i}, {span}) * {span} + pmod({j}, {span})))")


def _reaches_other_cell() -> Column:
    return col("mask").bitwiseAND(_cell_bit("other_i", "other_j")) != 0


def _aggregate_cell_masks(masks: DataFrame) -> DataFrame:
    """Aggregate core locations per cell into a ``node`` id and a ``mask`` of all reachable cells."""
    return masks.groupBy(*CELL_KEY).agg(
        F.min("point_id").alias("node"), bit_or("mask").alias("mask")
    )


def _compute_core_cell_masks(
    cores: DataFrame, index: NeighborIndex, distance: float
) -> DataFrame:
    """Compute :func:`_aggregate_cell_masks` without probing from every location in a dense cell.

    One neighbor pair is enough to link two cells, so a dense cell's boundary locations are probed
    first. Interior locations are probed only if in range of a still unlinked cell's bounding box.
    """
    if not index.has_crowds:
        return _aggregate_cell_masks(index.totals(cores, "mask"))
    bboxes = materialize(
        cores.groupBy(*CELL_KEY).agg(count("*").alias("n_places"), *bounding_box_aggs())
    )
    dense_cells = SmallLookup(
        bboxes.filter(col("n_places") > _SMALL_CELL_LOCATIONS), CELL_KEY
    )
    cores_with_bbox = dense_cells.join(cores, "left")
    is_interior = expr(
        "coalesce(min_x < x AND x < max_x AND min_y < y AND y < max_y, false)"
    )
    interior, probes = (
        cores_with_bbox.filter(cond).select(*cores.columns)
        for cond in (is_interior, ~is_interior)
    )
    initial_masks = materialize(
        _aggregate_cell_masks(
            index.totals(probes, "mask").union(interior.withColumn("mask", lit(0)))
        )
    )
    unlinked_cells = (
        join_neighbor_cells(
            dense_cells.join(initial_masks, "semi"), bboxes, _CLIQUE_STEPS
        )
        .filter(~_reaches_other_cell())
        .selectExpr(*CELL_KEY, *(f"other_{name} AS {name}" for name in BBOX_COLUMNS))
    )
    min_d2, _ = squared_distances_to_box()
    candidates = salted_join(interior, unlinked_cells, CELL_KEY).filter(
        min_d2 <= distance * distance
    )
    interior_masks = index.totals(
        materialize(candidates.select(*cores.columns).distinct()), "mask"
    )
    return _aggregate_cell_masks(
        interior_masks.select(*CELL_KEY, "point_id", "mask").union(initial_masks)
    )


@self_contained
def density_clusters(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Run DBSCAN clustering and return ``point_id, point_role, cluster_id`` for every point.

    Non-outliers are ``core``, and neighboring core points share a cluster, identified by its
    smallest core ``point_id``. An outlier with a core neighbor is ``border`` and is assigned the
    smallest neighboring cluster id. All other points are ``noise``, with a null ``cluster_id``.

    Core points in the same clique cell are always connected, so the graph is built on cells. Each
    location aggregates a bitmask of the cells in which it has a core neighbor; point pairs are
    never materialized.
    """
    weighted = materialize(aggregate_by_location(points))
    outliers = find_outlier_locations(weighted, distance, max_neighbors).drop(
        *LOCATION_COLUMNS, "weight"
    )
    locations = materialize(
        with_clique_cells(weighted.join(outliers, "point_id", "left"), distance).select(
            "point_id",
            *LOCATION_COLUMNS,
            *CELL_KEY,
            col("n_neighbors").isNull().alias("is_core"),
        )
    )
    cores = locations.filter("is_core").drop("is_core")
    targets = cores.select(
        "point_id", *LOCATION_COLUMNS, _cell_bit(*CELL_KEY).alias("weight")
    )
    index = NeighborIndex(targets, distance, BIT_OR)

    cells = materialize(_compute_core_cell_masks(cores, index, distance))
    edges = join_neighbor_cells(cells, cells, _CLIQUE_STEPS).filter(
        _reaches_other_cell()
    )
    components = connected_components(edges.filter("node <= other_node"))
    clusters = materialize(
        cells.join(components, "node").select(*CELL_KEY, "component")
    )

    core_labels = salted_join(
        cores.select(*LOCATION_COLUMNS, *CELL_KEY), clusters, CELL_KEY
    )
    border_labels = (
        join_neighbor_cells(
            index.totals(locations.filter("NOT is_core"), "mask"),
            clusters,
            _CLIQUE_STEPS,
        )
        .filter(_reaches_other_cell())
        .groupBy("tile", *LOCATION_COLUMNS)
        .agg(F.min("other_component").alias("component"))
    )
    labels = core_labels.select(
        *LOCATION_COLUMNS, "component", lit("core").alias("role")
    ).union(border_labels.select(*LOCATION_COLUMNS, "component", lit("border")))
    return salted_join(
        select_valid_positions(points), labels, LOCATION_COLUMNS, "left"
    ).selectExpr(
        "point_id", "coalesce(role, 'noise') AS point_role", "component AS cluster_id"
    )
