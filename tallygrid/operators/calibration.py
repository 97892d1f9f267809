"""Outlier parameter tuning: data profiling, parameter sweeps and grid approximation accuracy."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from tallygrid.functions.draws import draw
from tallygrid.functions.geometry import (
    bounding_box_aggs,
    is_valid_point,
    pad_distance,
    with_clique_cells,
)
from tallygrid.operators import grid
from tallygrid.operators.outliers import count_neighbors, find_exact_outliers
from tallygrid.operators.proximity import (
    LOCATION_COLUMNS,
    AffectedRegion,
    aggregate_by_location,
    select_valid_positions,
)
from tallygrid.parameters import check_count, check_outlier_rule
from tallygrid.plans.joins import SmallLookup, salted_join
from tallygrid.plans.scratch import materialize, self_contained
from tallygrid.sources.tables import literal_table

OUTLIER_COUNTS = ("n_points", "n_outliers", "n_sure", "n_uncertain")

# Distances within this ratio share a neighbor search. Candidate pairs grow quadratically with it.
_SEARCH_BAND_RATIO = 2

# Distances within this ratio share clique cells. Cells per block grow quadratically with it.
_CELL_BAND_RATIO = 128


def profile_point_sets(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return summary statistics for each group.

    Reports the number of rows, valid points and distinct locations, the maximum number of points
    at one location, and the bounding box.
    """
    is_valid = is_valid_point()
    points_per_location = when(col("x").isNotNull(), col("count")).otherwise(0)
    return (
        df.groupBy(
            *by, *(when(is_valid, col(axis)).alias(axis) for axis in LOCATION_COLUMNS)
        )
        .count()
        .groupBy(*by)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(points_per_location).alias("n_points"),
            count("x").alias("n_locations"),
            F.max(points_per_location).alias("largest_pile"),
            *bounding_box_aggs(),
        )
    )


def _count_neighbors_by_pass(pass_locations: DataFrame) -> DataFrame:
    """Return candidate outliers with ``n_neighbors``, computed separately for each pass."""
    pass_key, distance = ["pass_id"], col("param_d")
    cell_key = [*pass_key, *grid.CELL_KEY]
    binned = with_clique_cells(pass_locations, distance)
    sparse_cells = (
        binned.groupBy(*cell_key, "limit")
        .agg(F.sum("weight").alias("n"))
        .filter("n <= limit")
    )
    candidates = salted_join(
        binned, sparse_cells.select(*cell_key), cell_key, "semi"
    ).select(*pass_locations.columns)
    return count_neighbors(candidates, pass_locations, distance, pass_key)


def _split_into_bands(distances: Sequence[float], max_ratio: int) -> list[list[float]]:
    """Split ascending distances into bands whose max-to-min ratio is at most ``max_ratio``."""
    bands: list[list[float]] = []
    for distance in distances:
        if not bands or distance > max_ratio * bands[-1][0]:
            bands.append([])
        bands[-1].append(distance)
    return bands


def _count_neighbors_multi_distance(
    locations: DataFrame, distances: Sequence[float], limit: int
) -> DataFrame:
    """Return ``param_d, weight, n_neighbors`` for candidate outlier locations.

    Candidates are locations that may have at most ``limit`` neighbors. Each is searched once, up to
    the last band of the ascending ``distances`` in which it may be an outlier, which also gives its
    counts at all smaller distances. An n x n block of clique cells is a clique at n times the
    distance, so the finest grid can be reused for all bands.
    """
    bands = _split_into_bands(distances, _SEARCH_BAND_RATIO)
    radius = when(col("n") <= limit, bands[0][-1])
    for band in bands[1:]:
        cells_per_side = band[0] // distances[0]
        block_window = Window.partitionBy(
            *(floor(col(name) / cells_per_side) for name in grid.CELL_KEY)
        )
        radius = when(F.sum("n").over(block_window) <= limit, band[-1]).otherwise(
            radius
        )
    binned = with_clique_cells(locations, distances[0])
    sparse_cells = (
        binned.groupBy(*grid.CELL_KEY)
        .agg(F.sum("weight").alias("n"))
        .select(*grid.CELL_KEY, radius.alias("radius"))
        .filter("radius IS NOT NULL")
    )
    candidates = salted_join(binned, sparse_cells, grid.CELL_KEY).drop(*grid.CELL_KEY)
    targets = locations.withColumn("radius", explode(lit([band[-1] for band in bands])))
    return (
        count_neighbors(
            candidates, targets, col("radius"), ["radius"], also_within=distances
        )
        .select(
            "radius", "weight", posexplode("n_within").alias("index", "n_neighbors")
        )
        .withColumn("param_d", get(lit(distances), "index"))
        .filter("param_d <= radius")
        .select("param_d", "weight", "n_neighbors")
    )


def _count_outliers_by_pass(
    pass_locations: DataFrame, neighbor_counts: DataFrame, params: DataFrame
) -> DataFrame:
    """Add :data:`OUTLIER_COUNTS` to ``params``, which has ``pass_id`` and ``param_m`` columns.

    ``pass_locations`` holds each pass's locations, distance ``param_d`` and maximum threshold
    ``limit``. ``neighbor_counts`` holds ``n_neighbors`` for the candidate outliers. Count
    histograms are built once per pass and reused for all of its thresholds.
    """
    pass_key = ["pass_id"]
    distance = col("param_d")
    limit = col("limit")

    def null_above_limit(name: str) -> Column:
        return when(col(name) <= limit, col(name)).alias(name)

    exact_histogram = neighbor_counts.groupBy(
        *pass_key, null_above_limit("n_neighbors")
    ).agg(F.sum("weight").alias("n_candidates"))
    cells = grid.with_cells(pass_locations, distance).groupBy(
        *pass_key, *grid.CELL_KEY, "limit"
    )
    block_histogram = (
        grid.block_counts(cells.agg(F.sum("weight").alias("size")), pass_key)
        .groupBy(*pass_key, null_above_limit("n3"), null_above_limit("n7"))
        .agg(F.sum("size").alias("size"))
    )
    threshold = col("param_m")
    cell_class = grid.cell_class(col("n3"), col("n7"), threshold)

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    return (
        block_histogram.unionByName(exact_histogram, allowMissingColumns=True)
        .join(params, pass_key, "right")
        .groupBy(*params.columns)
        .agg(
            sum_if("size", col("size") > 0).alias("n_points"),
            sum_if("n_candidates", col("n_neighbors") <= threshold).alias("n_outliers"),
            sum_if("size", cell_class == "sure").alias("n_sure"),
            sum_if("size", cell_class == "uncertain").alias("n_uncertain"),
        )
        .drop(*pass_key)
    )


def outlier_counts(
    points: DataFrame, params: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count points, exact outliers, and sure and uncertain points per ``(*by, param_d, param_m)``.

    Each parameter combination applies to the points with matching ``by`` columns. All combinations
    run in one query plan, and those differing only in ``param_m`` share computation. Points are
    first aggregated by location, so duplicates take one row regardless of ``param_m``.
    """
    passes = SmallLookup(
        params.groupBy(*by, "param_d")
        .agg(F.max("param_m").alias("limit"))
        .withColumn("pass_id", monotonically_increasing_id()),
        by,
    )
    distinct_params = params.select(*by, "param_d", "param_m").distinct()
    pass_locations = passes.join(materialize(aggregate_by_location(points, by))).drop(
        *by
    )
    return _count_outliers_by_pass(
        pass_locations,
        _count_neighbors_by_pass(pass_locations),
        distinct_params.join(passes.table.drop("limit"), [*by, "param_d"]),
    )


def parameter_grid(
    spark: SparkSession, distances: Sequence[float], thresholds: Sequence[int]
) -> DataFrame:
    """Validate and return every distinct ``param_d, param_m`` combination of the given values."""
    combinations = sorted(set(product(distances, thresholds)))
    for combination in combinations:
        check_outlier_rule(*combination)
    return literal_table(spark, "param_d double, param_m int", combinations)


@self_contained
def sweep_outlier_parameters(
    points: DataFrame, distances: Sequence[float], thresholds: Sequence[int]
) -> DataFrame:
    """Compute ``n_outliers, n_sure, n_uncertain`` for every ``param_d, param_m`` combination."""
    params = parameter_grid(points.sparkSession, distances, thresholds)
    distances, limit = sorted(set(map(float, distances))), max(thresholds)
    locations = materialize(aggregate_by_location(points))
    pass_distances = lit(distances)
    pass_locations = locations.select(
        "*",
        posexplode(pass_distances).alias("pass_id", "param_d"),
        lit(limit).alias("limit"),
    )
    pass_id = (array_position(pass_distances, col("param_d")) - 1).alias("pass_id")
    band_counts = (
        _count_neighbors_multi_distance(locations, band, limit)
        for band in _split_into_bands(distances, _CELL_BAND_RATIO)
    )
    neighbor_counts = reduce(DataFrame.union, band_counts).select(
        "*", pass_id, lit(limit).alias("limit")
    )
    return _count_outliers_by_pass(
        pass_locations, neighbor_counts, params.select("*", pass_id)
    ).drop("n_points")


def grid_accuracy(points: DataFrame, distance: float, max_neighbors: int) -> DataFrame:
    """Count the cells, points and exact outliers in each cell class."""
    cells = grid.classify_cells(grid.cell_counts(points, distance), max_neighbors)
    outliers = grid.cell_counts(
        find_exact_outliers(points, distance, max_neighbors), distance
    )
    totals = (
        cells.join(
            outliers.withColumnRenamed("size", "outliers"), list(grid.CELL_KEY), "left"
        )
        .groupBy("cell_class")
        .agg(
            count("*").alias("n_cells"),
            F.sum("size").alias("n_points"),
            F.sum("outliers").alias("n_outliers"),
        )
    )
    classes = literal_table(
        points.sparkSession, "cell_class string", zip(grid.CELL_CLASSES)
    )
    return classes.join(totals, "cell_class", "left").fillna(0)


@self_contained
def estimate_outlier_count(
    points: DataFrame, distance: float, max_neighbors: int, sample_size: int = 20_000
) -> DataFrame:
    """Return the grid counts and ``est_outliers``, based on a uniform sample of uncertain points.

    Sampled points are classified exactly. The standard error is at most
    ``n_uncertain / (2 * sqrt(sample_size))``, and zero if ``n_uncertain <= sample_size``. Only
    points near the sample are shuffled a second time.
    """
    check_count("sample_size", sample_size)
    points = select_valid_positions(points)
    cells = materialize(
        grid.classify_cells(grid.cell_counts(points, distance), max_neighbors)
    )
    summary = grid.summarize_classes(cells).drop("n_cells").first()

    fraction = sample_size / max(summary.n_uncertain, 1)
    sample_candidates = grid.with_cells(
        points.filter(draw("point_id", "estimate") < fraction), distance
    )
    uncertain_cells = cells.filter("cell_class = 'uncertain'").select(*grid.CELL_KEY)
    sample = materialize(
        salted_join(sample_candidates, uncertain_cells, grid.CELL_KEY).select(
            *points.columns
        )
    )
    neighbor_counts = count_neighbors(
        sample, AffectedRegion(sample, pad_distance(distance)).filter(points), distance
    )

    outlier_rate = coalesce(
        avg((col("n_neighbors") <= max_neighbors).cast("double")), lit(0.5)
    )
    estimate = F.round(outlier_rate * summary.n_uncertain).cast("long") + summary.n_sure
    summary_cols = (
        lit(n).cast("long").alias(name) for name, n in summary.asDict().items()
    )
    return neighbor_counts.agg(*summary_cols, estimate.alias("est_outliers"))
