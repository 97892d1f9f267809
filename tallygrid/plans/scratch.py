"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing an intermediate result truncates its lineage, protects it from executor loss, and
lets later plans be chosen by measured sizes. Everything is written to one uniquely named folder
that this process creates and removes on exit.
"""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession

from tallygrid.filesystem import HadoopPath

_process_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tallygrid-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def _remove_at_exit(folder: HadoopPath) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def _process_folder(spark: SparkSession) -> str:
    checkpoint_dir = shared_folder(spark)
    if checkpoint_dir not in _process_folders:
        _process_folders[checkpoint_dir] = (
            f"{checkpoint_dir.rstrip('/')}/tallygrid-{uuid4().hex}"
        )
        atexit.register(
            _remove_at_exit, HadoopPath(spark, _process_folders[checkpoint_dir])
        )
    return _process_folders[checkpoint_dir]


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path, removed when the enclosing :func:`scratch_scope` or process exits."""
    return f"{_scope_folder.get() or _process_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediates written inside the block when it ends.

    DataFrames built inside the block must be written or collected before it ends.
    """
    folder = scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        HadoopPath(spark, folder).remove()


def _written(frame: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to scratch space and read it back in ``spark`` (default: its own session)."""
    spark = spark or frame.sparkSession
    return _written(frame, spark, scratch_folder(spark))


def get_session_from_args(*args: object) -> SparkSession:
    """Return the session of the first DataFrame in ``args``."""
    return next(arg for arg in args if isinstance(arg, DataFrame)).sparkSession


def self_contained(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to materialize its result and clean up its intermediates."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = get_session_from_args(*args, *kwargs.values())
        folder = scratch_folder(spark)
        with scratch_scope(spark):
            return _written(step(*args, **kwargs), spark, folder)

    return wrapper


def materialize_with_metrics(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Row]:
    """Call :func:`materialize` and return the result along with ``aggregates`` computed over it."""
    materialized_df = materialize(frame)
    return materialized_df, materialized_df.agg(*aggregates).first()


def materialize_with_count(
    frame: DataFrame, spark: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Call :func:`materialize` and return the result along with its row count."""
    materialized_df = materialize(frame, spark)
    return materialized_df, materialized_df.count()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Keep ``frame`` cached inside the block. Lost partitions are recomputed from lineage."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
