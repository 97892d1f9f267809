"""Outlier detection for growing point sets, applied incrementally by the point-feed jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, unix_micros, when

from tallygrid.functions.clock import period_index
from tallygrid.functions.geometry import with_clique_cells
from tallygrid.operators import grid
from tallygrid.operators.outliers import find_outlier_candidates
from tallygrid.operators.proximity import LOCATION_COLUMNS, join_within_distance
from tallygrid.plans.ordering import top_k_per_group, cumulative_window
from tallygrid.settings import partitions_for

GRID_TOTAL_COLUMNS = ("n_points", "n_cells", "n_sure", "n_uncertain")

_ARRIVAL_ORDER = ("batch_time", "point_id")


def find_window_outliers(
    points: DataFrame, distance: float, max_neighbors: int, window_micros: int
) -> DataFrame:
    """Return the spatiotemporal outliers among the materialized points, with ``n_neighbors``.

    A neighbor's ``seen_at`` is at most ``window_micros`` before or after the point's own. Time is
    binned as a third axis, so the cost stays linear even where a location is dense for a long time.
    """
    binned = points.withColumn("period", period_index("seen_at", window_micros))
    candidates = find_outlier_candidates(binned, distance, max_neighbors, ["period"])
    probes = candidates.withColumn(
        "period", expr("explode(sequence(period - 1, period + 1))")
    )
    return (
        join_within_distance(probes, binned, distance, ["period"], sparse="probes")
        .filter(
            F.abs(unix_micros("seen_at") - unix_micros("other_seen_at"))
            <= window_micros
        )
        .groupBy(*points.columns)
        .agg(count("*").alias("n_neighbors"))
        .filter(col("n_neighbors") <= max_neighbors)
    )


def earliest_per_location(points: DataFrame, max_neighbors: int) -> DataFrame:
    """Keep the first ``max_neighbors + 1`` points per location; later ones cannot affect alerts."""
    return top_k_per_group(
        points, _ARRIVAL_ORDER, max_neighbors + 1, LOCATION_COLUMNS
    ).drop("rank")


def compute_outlier_alerts(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return the materialized points that were outliers as of their own ``batch_time``.

    Adds ``n_at_raise``, the neighbor count at that time, and ``cleared_at``, the time at which the
    count first exceeded ``max_neighbors``, or null. Only the earliest ``max_neighbors`` points of a
    clique cell can be such outliers.
    """
    inlier_threshold = max_neighbors + 1
    probes = top_k_per_group(
        with_clique_cells(points, distance),
        _ARRIVAL_ORDER,
        max_neighbors,
        grid.CELL_KEY,
    )
    pairs = join_within_distance(
        probes.select(*points.columns), points, distance, sparse="probes"
    )
    return (
        top_k_per_group(pairs, ["other_batch_time"], inlier_threshold, ["point_id"])
        .groupBy(*points.columns)
        .agg(
            expr("count_if(other_batch_time <= batch_time) AS n_at_raise"),
            F.max(when(col("rank") == inlier_threshold, col("other_batch_time"))).alias(
                "cleared_at"
            ),
        )
        .filter(col("n_at_raise") <= max_neighbors)
    )


def compute_hourly_grid_deltas(cell_hours: DataFrame, max_neighbors: int) -> DataFrame:
    """Compute hourly deltas of :data:`GRID_TOTAL_COLUMNS` from new point counts per ``i, j, hour``.

    A cell is evaluated only for the hours in which its 7x7 block gains points. Each row of the
    materialized input affects up to 49 blocks, and the partition count accounts for that fan-out.
    """
    cell_keys = ["tile", *grid.CELL_KEY]
    block_radii = {"size": 0, "n3": grid.INNER_STEPS, "n7": grid.OUTER_STEPS}
    running_window = cumulative_window(["hour"], cell_keys)
    max_pairs = cell_hours.count() * (2 * grid.OUTER_STEPS + 1) ** 2
    n_partitions = partitions_for(cell_hours.sparkSession, max_pairs)
    cells = (
        cell_hours.select(*grid.CELL_KEY)
        .repartition(n_partitions, *grid.CELL_KEY)
        .distinct()
    )
    block_counts = (
        grid.join_neighbor_cells(
            cells, cell_hours, grid.OUTER_STEPS, n_partitions=n_partitions
        )
        .groupBy(*cell_keys, col("other_hour").alias("hour"))
        .agg(
            *(
                grid.block_sum("size", steps).alias(name)
                for name, steps in block_radii.items()
            )
        )
        .withColumns(
            {f"{name}_after": F.sum(name).over(running_window) for name in block_radii}
        )
        .withColumns(
            {f"{name}_before": col(f"{name}_after") - col(name) for name in block_radii}
        )
    )

    def compute_contributions(suffix: str) -> list[Column]:
        size, n3, n7 = (col(f"{name}_{suffix}") for name in block_radii)
        cell_class = grid.cell_class(n3, n7, max_neighbors)
        class_counts = (
            when(cell_class == name, size).otherwise(0)
            for name in ("sure", "uncertain")
        )
        return [size, least(size, lit(1)), *class_counts]

    changes = zip(
        GRID_TOTAL_COLUMNS,
        compute_contributions("before"),
        compute_contributions("after"),
    )
    return block_counts.groupBy("hour").agg(
        *(F.sum(after - before).alias(name) for name, before, after in changes)
    )
