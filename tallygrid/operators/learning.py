"""Supervised anomaly detection from a labeled subset of points.

Each non-null label (``point_id, is_anomaly``) for a known point is one example, including duplicate
and conflicting labels. The train/test split is by point, so no point appears in both sets.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
)

from tallygrid.operators import grid
from tallygrid.operators.calibration import parameter_grid
from tallygrid.operators.point_tree import PointTree
from tallygrid.operators.proximity import (
    LOCATION_COLUMNS,
    aggregate_by_location,
    select_valid_positions,
)
from tallygrid.plans.joins import salted_join
from tallygrid.plans.ordering import running_total
from tallygrid.plans.scratch import materialize
from tallygrid.sources.tables import literal_table

# Points whose id is divisible by this value are held out from training.
HOLDOUT_MODULUS = 5

_FEATURE_EXPRESSIONS = {
    "log_cell": "ln(size)",
    "log_inner": "ln(n3)",
    "log_neighbors": "ln(n5)",
    "own_share": "1 / n5",
    "log_outer": "ln(n7)",
    "log_surroundings": "ln(n_around)",
}
FEATURES = tuple(_FEATURE_EXPRESSIONS)

# The wider neighborhood is counted on a coarse grid with cells 2**_COARSE_GRID_BITS times as wide.
_COARSE_GRID_BITS = 2

# Round scores because further digits depend on floating-point summation order during training.
_SCORE_DIGITS = 6


def build_labeled_examples(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Join points to their non-null labels, adding ``is_anomaly`` and ``is_held_out``."""
    valid_labels = labels.filter(col("is_anomaly").isNotNull())
    is_held_out = (col("point_id") % HOLDOUT_MODULUS == 0).alias("is_held_out")
    labeled = salted_join(valid_labels, points, ["point_id"])
    return labeled.select(*points.columns, "is_anomaly", is_held_out)


def fit_outlier_parameters(
    points: DataFrame,
    labels: DataFrame,
    distances: Sequence[float],
    thresholds: Sequence[int],
) -> DataFrame:
    """Grid-search the outlier rule, returning ``train_f1, test_f1`` per ``(param_d, param_m)``.

    ``is_best`` marks the highest training score, with ties broken by smallest distance, then
    threshold. One nearest-neighbor search per example is reused for all combinations.
    """
    settings = parameter_grid(points.sparkSession, distances, thresholds)
    examples = materialize(
        build_labeled_examples(select_valid_positions(points), labels)
        .groupBy(*LOCATION_COLUMNS, "is_anomaly", "is_held_out")
        .agg(count("*").alias("n_examples"))
    )
    neighbor_limit = max(thresholds) + 1
    counts_by_distance = [
        struct(
            lit(float(d)).alias("param_d"),
            F.max(
                when(col("d2") <= d * d, least("covered", lit(neighbor_limit)))
            ).alias("count"),
        )
        for d in set(distances)
    ]
    histogram = (
        PointTree(aggregate_by_location(points))
        .nearest(examples, neighbor_limit, max(distances))
        .groupBy(*examples.columns)
        .agg(array(*counts_by_distance).alias("counts"))
        .select(*examples.columns, inline("counts"))
        .groupBy("param_d", "count", "is_anomaly", "is_held_out")
        .agg(F.sum("n_examples").alias("n_examples"))
    )
    ranking_window = Window.orderBy(desc("train_f1"), "param_d", "param_m")
    return (
        settings.join(histogram, "param_d", "left")
        .withColumn("is_outlier", col("count") <= col("param_m"))
        .groupBy("param_d", "param_m")
        .agg(
            _f1_score(held_out=False).alias("train_f1"),
            _f1_score(held_out=True).alias("test_f1"),
        )
        .withColumn("is_best", row_number().over(ranking_window) == 1)
    )


def _f1_score(held_out: bool) -> Column:
    def count_examples(condition: str) -> Column:
        return F.expr(
            f"sum(if(is_held_out = {held_out} AND {condition}, n_examples, 0))"
        )

    denominator = count_examples("is_outlier") + count_examples("is_anomaly")
    return coalesce(
        try_divide(2 * count_examples("is_outlier AND is_anomaly"), denominator),
        lit(0.0),
    )


def compute_density_features(points: DataFrame, distance: float) -> DataFrame:
    """Return ``point_id`` and :data:`FEATURES`, which measure local density at several scales.

    All features derive from grid block counts, so dense regions cost no more than sparse ones. The
    5x5 block has almost exactly the area of a disk of radius ``distance``.
    """
    points_with_cells = grid.with_cells(select_valid_positions(points), distance)
    cells = materialize(
        points_with_cells.groupBy(*grid.CELL_KEY).agg(count("*").alias("size"))
    )
    local_counts = (
        grid.join_neighbor_cells(cells, cells, grid.OUTER_STEPS)
        .groupBy("tile", *cells.columns)
        .agg(
            *(
                grid.block_sum("size", steps).alias(f"n{2 * steps + 1}")
                for steps in (1, 2, 3)
            )
        )
    )
    coarse_keys = {
        f"wide_{name}": shiftright(name, _COARSE_GRID_BITS) for name in grid.CELL_KEY
    }
    coarse_cells = cells.groupBy(*coarse_keys.values()).sum("size").toDF(*cells.columns)
    coarse_counts = (
        grid.block_counts(coarse_cells)
        .select(*grid.CELL_KEY, "n7")
        .toDF(*coarse_keys, "n_around")
    )
    features = local_counts.withColumns(coarse_keys).join(
        coarse_counts, list(coarse_keys)
    )
    return salted_join(points_with_cells, features, grid.CELL_KEY).selectExpr(
        "point_id",
        *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items()),
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn("features", array_to_vector(array(*FEATURES)))


def train_classifier(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the training split of the labeled examples."""
    training = examples.filter("NOT is_held_out").select(*FEATURES, "is_anomaly")
    # Add one all-zero example per class so the fit is defined even when a class is missing.
    prior = literal_table(
        examples.sparkSession, "is_anomaly boolean", [(True,), (False,)]
    )
    labeled = (
        training.unionByName(prior.withColumns(dict.fromkeys(FEATURES, lit(0.0))))
        .groupBy(*FEATURES, col("is_anomaly").cast("double").alias("label"))
        .count()
    )
    estimator = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4)
    return estimator.fit(_with_feature_vector(labeled))


def score_points(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Add ``score``, the model's probability that the point is an anomaly."""
    score = F.round(vector_to_array(col("probability"))[1], _SCORE_DIGITS).alias(
        "score"
    )
    return model.transform(_with_feature_vector(features)).select(
        *features.columns, score
    )


def evaluate_on_holdout(
    model: LogisticRegressionModel, examples: DataFrame
) -> DataFrame:
    """Return one row of holdout metrics: ``n_examples``, ``n_anomalies`` and ``auc``.

    ROC AUC is the probability that an anomaly scores higher than a normal example. It is null
    unless both classes are present.
    """
    counts_by_score = materialize(
        score_points(model, examples.filter("is_held_out"))
        .groupBy("score")
        .agg(
            F.expr("count_if(is_anomaly) AS odd"),
            F.expr("count_if(NOT is_anomaly) AS normal"),
        )
    )
    return running_total(counts_by_score, "score", col("normal"), "up_to").selectExpr(
        "coalesce(sum(odd + normal), 0) AS n_examples",
        "coalesce(sum(odd), 0) AS n_anomalies",
        "try_divide(sum(odd * (up_to - normal / 2)), double(sum(odd)) * sum(normal)) AS auc",
    )
