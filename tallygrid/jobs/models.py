"""Jobs that fit and publish models on point data. Results always come from the saved model."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.operators import learning
from tallygrid.operators.centers import Centers
from tallygrid.operators.kcenter import compute_coreset_centers
from tallygrid.operators.kmeans import compute_cluster_sse, fit_kmeans
from tallygrid.plans.scratch import materialize
from tallygrid.sources.stores import VersionedOutput


def run_kcenter(
    points: DataFrame, output: str, k: int, buckets: int | None = None
) -> DataFrame:
    """Publish ``k`` ``centers`` with cluster size and radius, and per-point ``assignments``."""
    spark = points.sparkSession
    centers = compute_coreset_centers(points, k, buckets)
    assignments = centers.assign(points).selectExpr(
        "point_id", "center_rank", "sqrt(d2) AS distance"
    )
    sink = VersionedOutput(spark, output)
    with sink.publish() as path:
        assignments.write.parquet(f"{path}/assignments")
        saved_assignments = spark.read.schema(assignments.schema).parquet(
            f"{path}/assignments"
        )
        clusters = centers.describe(
            saved_assignments, F.max("distance").alias("radius")
        )
        clusters.write.parquet(f"{path}/centers")
    return sink.read("centers")


def load_kmeans(spark: SparkSession, output: str) -> Centers:
    """Load the centers published by :func:`run_kmeans` for cluster assignment."""
    return Centers(VersionedOutput(spark, output).read("centers"), "cluster_no")


def run_kmeans(points: DataFrame, output: str, k: int) -> DataFrame:
    """Publish ``k`` k-means ``centers`` and return them with cluster size and squared error."""
    VersionedOutput(points.sparkSession, output).write(centers=fit_kmeans(points, k))
    return compute_cluster_sse(points, load_kmeans(points.sparkSession, output))


def load_classifier(spark: SparkSession, output: str) -> LogisticRegressionModel:
    """Load the model published by :func:`run_anomaly_classifier`."""
    return LogisticRegressionModel.load(VersionedOutput(spark, output).path("model"))


def run_anomaly_classifier(
    points: DataFrame, labels: DataFrame, output: str, distance: float
) -> DataFrame:
    """Publish a ``model`` and its holdout ``quality`` metrics; return each point's ``score``."""
    features = materialize(learning.compute_density_features(points, distance))
    examples = materialize(learning.build_labeled_examples(features, labels))
    with VersionedOutput(points.sparkSession, output).publish() as path:
        learning.train_classifier(examples).save(f"{path}/model")
        model = LogisticRegressionModel.load(f"{path}/model")
        learning.evaluate_on_holdout(model, examples).write.parquet(f"{path}/quality")
    return learning.score_points(model, features).select("point_id", "score")
