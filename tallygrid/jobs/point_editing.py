"""A point table that supports upserts and deletes, with an incrementally updated grid summary."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.geometry import is_valid_point
from tallygrid.operators import grid
from tallygrid.operators.edits import (
    apply_edits,
    cell_changes,
    is_valid_edit_kind,
    latest_edits,
    point_deltas,
)
from tallygrid.parameters import check_outlier_rule
from tallygrid.plans.joins import Lookup
from tallygrid.plans.scratch import materialize
from tallygrid.sources.stores import AppendTable, LogTable, SnapshotTable, UpsertTable
from tallygrid.sources.tables import SCHEMAS


class PointStore:
    """A merge-on-read point table backed by a base snapshot and an edit log.

    Each load appends only edits newer than the stored ones, and reads apply them to the snapshot.
    Deletes are kept as tombstones, so loads are idempotent and may arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = path
        self.base = SnapshotTable(spark, f"{path}/points", SCHEMAS["points"])
        self.edits = LogTable(spark, f"{path}/edits", SCHEMAS["point_edits"])
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", SCHEMAS["point_edits"]
        )

    def initialize(self, raw_points: DataFrame) -> None:
        """Write the base snapshot, including invalid rows, if it does not already exist."""
        if not self.base.numbers():
            self.base.write(raw_points, 0)

    def merge(self, edits: DataFrame) -> None:
        """Merge a batch of edits, routing unknown edit types to :attr:`quarantine`."""
        invalid_edits = edits.filter(~is_valid_edit_kind()).distinct()
        self.quarantine.write(
            invalid_edits.join(self.quarantine.read(), "edit_id", "anti"),
            self.quarantine.next_number(),
        )
        stored_versions = latest_edits(self.edits.read()).selectExpr(
            "point_id", "struct(edited_at, edit_id) AS stored"
        )
        newer_edits = (
            latest_edits(edits)
            .join(stored_versions, "point_id", "left")
            .filter("stored IS NULL OR struct(edited_at, edit_id) > stored")
        )
        self.edits.write(newer_edits, self.edits.next_number())

    def read(self) -> DataFrame:
        """Return the current valid points with their ``origin``: kept, updated or inserted."""
        return apply_edits(self.base.read(), latest_edits(self.edits.read()))


class GridStore:
    """The classified grid cells of a :class:`PointStore`, updated incrementally in :attr:`cells`.

    Part ``n`` of the cell table reflects the first ``n`` batches of edits, so a refresh can cover
    any number of batches and is safe to retry after a crash.
    """

    def __init__(self, points: PointStore, distance: float, max_neighbors: int) -> None:
        check_outlier_rule(distance, max_neighbors)
        self._points = points
        self._distance = distance
        self._max_neighbors = max_neighbors
        self.cells = UpsertTable(
            points.spark,
            f"{points.folder}/cells-{float(distance)}-{max_neighbors}",
            "i long, j long, size long, cell_class string",
            grid.CELL_KEY,
        )

    def refresh(self) -> DataFrame:
        """Apply pending edits to the grid and return the cells whose size or class changed."""
        base = self._points.base
        edits = self._points.edits
        if not self.cells.numbers():
            counts = grid.cell_counts(
                base.read().filter(is_valid_point()), self._distance
            )
            self.cells.write(grid.classify_cells(counts, self._max_neighbors), 0)
        n_applied = self.cells.numbers()[-1]
        n_batches = edits.next_number()

        pending_edits = Lookup(latest_edits(edits.read_from(n_applied)), ["point_id"])
        applied_edits = latest_edits(
            pending_edits.join(edits.read(before=n_applied), "semi")
        )
        previous_points = apply_edits(
            pending_edits.join(base.read(), "semi"), applied_edits
        )
        deltas = point_deltas(previous_points, pending_edits.table)
        changes = materialize(
            cell_changes(self.cells.read(), deltas, self._distance, self._max_neighbors)
        )
        upserts = changes.filter("size_after > 0").selectExpr(
            *grid.CELL_KEY, "size_after AS size", "class_after AS cell_class"
        )
        self.cells.write(upserts, n_batches, outdated=changes.filter("size_after = 0"))
        return changes
