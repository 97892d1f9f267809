"""Streaming sources: file streams and ordered replays of stored tables."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallygrid.filesystem import HadoopPath
from tallygrid.plans.ordering import estimate_range_bounds, with_range
from tallygrid.settings import BATCH_BYTES_PER_CORE
from tallygrid.sources.stores import VersionedOutput
from tallygrid.sources.tables import SCHEMAS, read_table, table_path

# Columns that sort the lines of a text stream in write order.
FILE_POSITION = ("file_time", "file_name", "file_offset")

# A micro-batch of unordered files can touch all of a job's state. Growing the batch size rather
# than the batch count keeps the cost of processing a backlog linear in its size.
_MAX_BACKLOG_BATCHES = 64

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def _batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism


def _read_file_stream(
    spark: SparkSession,
    reader: DataStreamReader,
    path: str,
    files_per_batch: int | None,
) -> DataFrame:
    source = HadoopPath(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"no such file or folder: {path}")
    if source.is_file():
        # The file source rejects a single file path, but accepts a glob matching only that file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    reader = reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch is not None:
        return reader.load(path, maxFilesPerTrigger=files_per_batch)
    n_bytes = max(_batch_bytes(spark), source.size() // _MAX_BACKLOG_BATCHES)
    return reader.load(path, maxBytesPerTrigger=n_bytes)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path``, oldest first, with an explicit schema."""
    reader = spark.readStream.format("parquet").schema(schema)
    return _read_file_stream(spark, reader, path, files_per_batch)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files under ``path`` recursively, oldest first, with one ``item`` per line."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", True)
    return _read_file_stream(spark, reader, path, files_per_batch).selectExpr(
        "value AS item",
        "_metadata.file_modification_time AS file_time",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS file_offset",
    )


@dataclass(frozen=True)
class Replay:
    """A static DataFrame to replay as a stream of up to ``n_batches`` micro-batches.

    Batches are ordered by the numeric or timestamp column ``order``, if given. No sort or shuffle
    is needed: each task writes its rows partitioned by range, and the partitions are moved one at
    a time into the stream's source directory.
    """

    rows: DataFrame
    order: str | None
    n_batches: int

    def _sliced(self) -> DataFrame:
        if self.order is not None:
            bounds = estimate_range_bounds(self.rows, self.order, self.n_batches)
            return with_range(self.rows, self.order, bounds)
        target_partition = spark_partition_id() + monotonically_increasing_id() % 2
        return self.rows.withColumn("range", target_partition % self.n_batches)

    def open(self, folder: str) -> "Playback":
        """Stage the partitioned rows in ``folder``, or resume from those already staged."""
        playback = Playback(self.rows.sparkSession, folder, self.rows.schema)
        if not playback.is_recorded():
            playback.record(self._sliced())
        playback.release(0)
        return playback


class Playback:
    """Manages the staged partitions of a :class:`Replay` and releases them to the stream."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark, self._schema = spark, schema
        self._slices = VersionedOutput(spark, folder)
        self._is_own = False

    def is_recorded(self) -> bool:
        return self._slices.edition() is not None

    def record(self, partitioned_df: DataFrame) -> None:
        with self._slices.publish() as folder:
            partitioned_df.write.partitionBy("range").parquet(f"{folder}/waiting")
            HadoopPath(self._spark, f"{folder}/released/_WATCHED").write_text("")
        self._is_own = True

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        return reader.parquet(self._slices.path("released"), recursiveFileLookup=True)

    def release(self, batch_id: int) -> None:
        """Release the next pending partition, if any, unless ``batch_id`` already has one."""
        target = f"{self._slices.path('released')}/{batch_id}"
        pending = HadoopPath(self._spark, self._slices.path("waiting")).find("range=*")
        if pending and not HadoopPath(self._spark, target).exists():
            next_partition = min(pending, key=lambda path: int(path.rpartition("=")[2]))
            HadoopPath(self._spark, next_partition).move_to(target)

    def close(self) -> None:
        """Delete the staged partitions after the job finishes, if this instance wrote them."""
        if self._is_own:
            for pattern in ("waiting/range=*", "released/[0-9]*"):
                for path in HadoopPath(self._spark, self._slices.edition()).find(
                    pattern
                ):
                    HadoopPath(self._spark, path).remove()


# Input types accepted by a streaming job.
Feed = DataFrame | Replay


def get_feed_session(feed: Feed) -> SparkSession:
    return (feed.rows if isinstance(feed, Replay) else feed).sparkSession


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a standard table's files in place, for jobs that do not need ordered input."""
    return read_parquet_stream(spark, table_path(folder, name), SCHEMAS[name])


def replay_table(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: list[str],
    order: str | None,
    min_batches: int = 1,
) -> Replay:
    """Replay columns of a standard table, deriving the micro-batch count from its size."""
    n_batches = math.ceil(
        HadoopPath(spark, table_path(folder, name)).size() / _batch_bytes(spark)
    )
    df = read_table(spark, folder, name).select(*columns)
    return Replay(df, order, max(min_batches, n_batches))
