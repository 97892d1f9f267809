"""Base class for streaming jobs, covering storage, checkpointing and the query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygrid.parameters import ParameterError
from tallygrid.plans.scratch import scratch_scope
from tallygrid.settings import shuffle_partitions
from tallygrid.sources.feeds import Feed, Replay
from tallygrid.sources.stores import Progress
from tallygrid.streaming.deliveries import DeliveryLedger

_PARTITIONS = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 0.5

_configuration_lock = Lock()


class OutOfOrderError(ValueError):
    """Raised when a row arrives after later rows were consumed, invalidating the job's result."""


@contextmanager
def _default_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set shuffle partitions, if unset. A query copies the config when it starts."""
    with _configuration_lock:
        is_unset = spark.conf.get(_PARTITIONS, None) is None
        spark.conf.set(_PARTITIONS, shuffle_partitions(spark))
        try:
            yield
        finally:
            if is_unset:
                spark.conf.unset(_PARTITIONS)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one folder.

    Recreating the job with the same folder resumes it. :meth:`result` can be read at any time,
    including from another session. Spark replays interrupted micro-batches, so :meth:`process`
    must be idempotent: it should write parts numbered by batch ID and read prior state with
    ``before=batch_id``.
    """

    # If the prepared stream has this column, rows are deduplicated on it before ``process``.
    delivery_key: str | None = None

    def __init__(self, spark: SparkSession, folder: str, **parameters: Any) -> None:
        """Initialize the job. Stored state depends on ``parameters``, which must match on resume."""
        self.spark = spark
        self.folder = folder
        self._parameters = {"job": type(self).__name__, **parameters}
        self._recorded = Progress(spark, f"{folder}/parameters", **self._parameters)
        if (recorded := self._recorded.read()) != self._parameters:
            raise ParameterError(
                f"{folder} was started with {recorded}, not {self._parameters}"
            )
        self._disorder: OutOfOrderError | None = None
        if self.delivery_key is not None:
            self._deliveries = DeliveryLedger(
                spark, f"{folder}/deliveries", self.delivery_key
            )

    def set_up(self) -> None:
        """Run optional setup before the stream starts, such as pre-aggregating static data."""

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result for all input processed so far from the job's tables."""

    def is_complete(self, before: int | None = None) -> bool:
        """Return whether the job has all the input it needs. Most jobs never complete.

        If ``before`` is given, check the state prior to that batch ID.
        """
        return False

    def overdue(self, prepared: DataFrame, before: int | None = None) -> Column | None:
        """Return a predicate for late rows within the job's cutoff, or ``None`` if not applicable.

        Matching rows must be processed even after the job has completed.
        """
        return None

    def start(self, stream: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start a background query. Unless ``follow`` is set, use the ``availableNow`` trigger."""
        return self._start(stream, follow, self._handle)

    def run(self, feed: Feed, follow: bool = False) -> DataFrame:
        """Run until the feed ends or the job is complete, and return the result.

        A completed job does not wait for new data, but still checks available data for late rows.
        """
        if isinstance(feed, Replay):
            self._play(feed)
            return self.result()
        if follow and not self.is_complete():
            with self._running(self.start(feed, follow)) as query:
                # Wait one extra poll interval after completion so Spark can commit the last batch.
                was_complete = False
                while not query.awaitTermination(_POLL_SECONDS) and not was_complete:
                    was_complete = self.is_complete()
        if not self.is_complete() or self.overdue(self.prepare(feed)) is not None:
            with self._running(self.start(feed)) as query:
                query.awaitTermination()
        return self.result()

    def _play(self, replay: Replay) -> None:
        playback = replay.open(f"{self.folder}/replay")

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            self._handle(batch, batch_id)
            if not self.is_complete():
                playback.release(batch_id + 1)

        with self._running(self._start(playback.stream(), True, handle_batch)) as query:
            query.processAllAvailable()
        playback.close()

    def _start(
        self,
        stream: DataFrame,
        follow: bool,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        self._recorded.write(0, **self._parameters)
        self.set_up()
        writer = self.prepare(stream).writeStream.foreachBatch(batch_handler)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _default_partitions(self.spark):
            return (writer if follow else writer.trigger(availableNow=True)).start()

    @contextmanager
    def _running(self, query: StreamingQuery) -> Iterator[StreamingQuery]:
        try:
            yield query
        except StreamingQueryException:
            if self._disorder is not None:
                raise self._disorder from None
            raise
        finally:
            query.stop()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.is_complete(before=batch_id):
            is_late = self.overdue(batch, before=batch_id)
            if is_late is None or (batch := batch.filter(is_late)).isEmpty():
                return
        try:
            with scratch_scope(self.spark):
                if self.delivery_key in batch.columns:
                    batch = self._deliveries.first_deliveries(batch, batch_id)
                self.process(batch, batch_id)
        except OutOfOrderError as error:
            self._disorder = error
            raise
