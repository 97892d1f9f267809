"""Materialize intermediate results to keep a long job's disk usage near that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallygrid.plans.scratch import materialize, self_contained, get_session_from_args

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when a query ends instead of at a later garbage collection."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def limit_arrow_batch_bytes(
    spark: SparkSession, n_bytes: int
) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about ``n_bytes`` for jobs run within this context.

    Each task holds several copies of a batch off-heap, where Spark cannot spill them.
    """
    return _override_conf(spark, _ARROW_BATCH_BYTES_CONF, str(n_bytes))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, delete its shuffle files, and read it back."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a transformation to materialize its result and delete its shuffles and scratch tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        with _enable_shuffle_cleanup(get_session_from_args(*args, *kwargs.values())):
            return self_contained(step)(*args, **kwargs)

    return wrapper
