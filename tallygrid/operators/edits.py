"""Upserts and deletes on a point set, and their effect on cells and outliers.

An edit has ``edit_id, point_id, edit_kind, set_id, x, y, edited_at``. A ``put`` upserts the whole
point and a ``delete`` removes it. Only the latest edit for each point is applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallygrid.functions.geometry import is_valid_point, pad_distance
from tallygrid.operators import grid
from tallygrid.operators.outliers import find_exact_outliers
from tallygrid.operators.proximity import LOCATION_COLUMNS, AffectedRegion
from tallygrid.parameters import check_outlier_rule
from tallygrid.plans.joins import Lookup
from tallygrid.plans.scratch import materialize

EDIT_KINDS = ("put", "delete")
POINT_VALUE_COLUMNS = ("set_id", "x", "y")

_SNAPSHOTS = ("before", "after")


def is_valid_edit_kind() -> Column:
    return coalesce(col("edit_kind").isin(*EDIT_KINDS), lit(False))


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return each point's latest edit of a valid kind, by ``edited_at`` and then ``edit_id``."""
    edit = struct("edited_at", "edit_id", "edit_kind", *POINT_VALUE_COLUMNS)
    latest = (
        edits.filter(is_valid_edit_kind())
        .groupBy("point_id")
        .agg(F.max(edit).alias("edit"))
    )
    return latest.select("point_id", "edit.*")


def _get_upserted_points(latest: DataFrame) -> DataFrame:
    """Return the valid points upserted by the latest edits."""
    return (
        latest.filter("edit_kind = 'put'")
        .filter(is_valid_point())
        .select("point_id", *POINT_VALUE_COLUMNS)
    )


def apply_edits(points: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the edits and return the valid points with their ``origin``: kept, updated or inserted.

    ``points`` includes invalid points, since an edit that repairs one counts as an update.
    """
    edits = latest.select(
        "point_id", "edit_kind", struct(*POINT_VALUE_COLUMNS).alias("new")
    )
    existing = points.select("point_id", struct(*POINT_VALUE_COLUMNS).alias("old"))
    origin = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        existing.join(edits, "point_id", "full")
        .filter(~col("edit_kind").eqNullSafe("delete"))
        .select(
            "point_id", coalesce("new", "old").alias("point"), origin.alias("origin")
        )
        .select("point_id", "point.*", "origin")
        .filter(is_valid_point())
    )


def point_deltas(edited: DataFrame, latest: DataFrame) -> DataFrame:
    """Return ``x, y, change``: -1 at each ``edited`` point's old location and +1 at each upsert."""
    removals = edited.select(*LOCATION_COLUMNS, lit(-1).alias("change"))
    return removals.union(
        _get_upserted_points(latest).select(*LOCATION_COLUMNS, lit(1))
    )


def cell_changes(
    cells: DataFrame, deltas: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return the cells whose size or class is changed by ``deltas``, with before and after values.

    ``cells`` holds the sizes before the edits. A cell without points has the class ``empty``. Only
    cells in the affected region are shuffled. Blocks at the boundary of that region are
    undercounted, but equally in both snapshots, so they never show up as a change.
    """
    cell_deltas = materialize(
        grid.with_cells(deltas, distance)
        .groupBy(*grid.CELL_KEY)
        .agg(lit(0).alias("size"), F.sum("change").alias("change"))
        .filter("change != 0")
    )
    affected_cells = AffectedRegion(
        cell_deltas, 2 * grid.OUTER_STEPS, grid.CELL_KEY
    ).filter(cells)
    sizes = (
        affected_cells.select(*grid.CELL_KEY, "size", lit(0).alias("change"))
        .unionByName(cell_deltas)
        .groupBy(*grid.CELL_KEY)
        .agg(expr("sum(size) AS size_before"), expr("sum(size + change) AS size_after"))
    )

    def classify_cell(snapshot: str) -> Column:
        size_column = f"size_{snapshot}"
        n3 = grid.block_sum(size_column, grid.INNER_STEPS)
        n7 = grid.block_sum(size_column, grid.OUTER_STEPS)
        cell_class = grid.cell_class(n3, n7, max_neighbors)
        return (
            when(col(size_column) == 0, "empty")
            .otherwise(cell_class)
            .alias(f"class_{snapshot}")
        )

    return (
        grid.join_neighbor_cells(sizes, sizes, grid.OUTER_STEPS)
        .groupBy("tile", *sizes.columns)
        .agg(*(classify_cell(snapshot) for snapshot in _SNAPSHOTS))
        .filter("size_before != size_after OR class_before != class_after")
        .drop("tile")
    )


def _build_before_after_points(
    points: DataFrame, upserted: DataFrame, latest: Lookup
) -> DataFrame:
    """Return ``is_after, point_id, x, y`` for both snapshots; all null where a point is absent.

    ``points`` is read once, and an unedited point is materialized as one row for both snapshots.
    """
    before, after = (
        struct(lit(is_after).alias("is_after"), "point_id", *LOCATION_COLUMNS)
        for is_after in (False, True)
    )
    edited_ids = latest.table.select("point_id", lit(True).alias("is_edited"))
    flagged = points.join(
        broadcast(edited_ids) if latest.is_small else edited_ids, "point_id", "left"
    )
    old = flagged.select(
        before.alias("before"), when(isnull("is_edited"), after).alias("after")
    )
    new = upserted.select(after.alias("after"))
    snapshots = materialize(old.unionByName(new, allowMissingColumns=True))
    return snapshots.select(inline(array("before", "after")))


def outlier_changes(
    points: DataFrame, edits: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return the points that are outliers either before or after the edits, but not both.

    ``status_before`` and ``status_after`` are ``outlier``, ``inlier`` or ``absent``, and
    ``was_edited`` distinguishes edited points from their unedited neighbors. Only points in the
    affected region are classified; those at its boundary get the same status in both snapshots
    and are filtered out.
    """
    check_outlier_rule(distance, max_neighbors)
    points = points.select("point_id", *LOCATION_COLUMNS)
    latest = Lookup(latest_edits(edits), ["point_id"])
    edited = materialize(latest.join(points, "semi"))
    upserted = _get_upserted_points(latest.table)
    region = AffectedRegion(
        point_deltas(edited, latest.table), 2 * pad_distance(distance)
    )
    snapshots = _build_before_after_points(region.filter(points), upserted, latest)
    outliers = find_exact_outliers(snapshots, distance, max_neighbors, by=["is_after"])

    # Unedited points exist in both snapshots, so only edited points need presence markers.
    before_markers = region.filter(edited).select(
        "point_id", lit(False).alias("is_after")
    )
    presence_markers = before_markers.union(upserted.select("point_id", lit(True)))
    is_after = col("is_after")
    was_edited = bool_or(col("n_neighbors").isNull())

    def get_status(in_snapshot: Column) -> Column:
        return (
            when(bool_or(in_snapshot & col("n_neighbors").isNotNull()), "outlier")
            .when(bool_or(in_snapshot) | ~was_edited, "inlier")
            .otherwise("absent")
        )

    return (
        presence_markers.unionByName(outliers, allowMissingColumns=True)
        .groupBy("point_id")
        .agg(
            get_status(~is_after).alias("status_before"),
            get_status(is_after).alias("status_after"),
            (was_edited & col("point_id").isNotNull()).alias("was_edited"),
        )
        .filter("(status_before = 'outlier') != (status_after = 'outlier')")
    )
