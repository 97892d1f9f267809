"""Ingestion jobs for item feeds: exactly-once writes, row numbering and the first ``n`` items."""

from abc import abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallygrid.operators.lines import with_item_values
from tallygrid.parameters import check_count
from tallygrid.plans.ordering import (
    find_threshold_keys,
    number_rows,
    running_total,
    with_scan_order,
)
from tallygrid.plans.scratch import materialize_with_count
from tallygrid.sources.feeds import FILE_POSITION
from tallygrid.sources.stores import AppendTable, Progress
from tallygrid.streaming.job import OutOfOrderError, StreamJob


def select_item_lines(stream: DataFrame, *columns: str) -> DataFrame:
    """Select the ordering columns, ``item`` and ``columns`` from rows with a non-null item."""
    order_cols = ["seq"] if "seq" in stream.columns else _file_position_columns(stream)
    return stream.filter("item IS NOT NULL").select(*order_cols, "item", *columns)


def _file_position_columns(lines: DataFrame) -> list[str]:
    return [name for name in FILE_POSITION if name in lines.columns]


def _add_row_numbers(
    spark: SparkSession, batch: DataFrame, output_col: str, start: int
) -> tuple[DataFrame, int]:
    """Return the micro-batch with rows numbered in scan order, along with its row count."""
    materialized, n_rows = materialize_with_count(with_scan_order(batch), spark)
    return (
        number_rows(materialized, _file_position_columns(batch), output_col, start),
        n_rows,
    )


class LineIngest(StreamJob):
    """Deduplicate and store an at-least-once feed, keeping each item's text and parsed integer."""

    delivery_key = "seq"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._lines = AppendTable(
            spark,
            f"{folder}/lines",
            "seq long, port long, batch_time timestamp, "
            "item string, item_value long, status string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("seq", "port", "batch_time", "item")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._lines.write(with_item_values(batch), batch_id)

    def result(self) -> DataFrame:
        return self._lines.read()


class LineNumbering(StreamJob):
    """Assign a stable, contiguous, zero-based ``position`` to the lines of a feed without offsets.

    ``batch_no`` counts non-empty micro-batches. Duplicates cannot be detected without offsets.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._lines = AppendTable(
            spark, f"{folder}/lines", "position long, batch_no long, item string"
        )
        self._progress = Progress(spark, f"{folder}/progress", n_lines=0, n_batches=0)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*_file_position_columns(stream), "item")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        progress = self._progress.read(before=batch_id)
        numbered, n_rows = _add_row_numbers(
            self.spark, batch, "position", progress["n_lines"]
        )
        self._lines.write(
            numbered.withColumn("batch_no", lit(progress["n_batches"])), batch_id
        )
        self._progress.write(
            batch_id,
            n_lines=progress["n_lines"] + n_rows,
            n_batches=progress["n_batches"] + (n_rows > 0),
        )

    def result(self) -> DataFrame:
        return self._lines.read()


class FirstItemsJob(StreamJob):
    """Base class for jobs that consume exactly the first ``n`` items of a feed and then stop.

    Items are ordered by ``seq``, which defaults to the row position if the column is missing. Rows
    may be in any order within a micro-batch. A non-duplicate row with a lower ``seq`` than one
    consumed by an earlier micro-batch raises :class:`OutOfOrderError`, even if the job is complete.
    """

    delivery_key = "seq"

    def __init__(
        self, spark: SparkSession, folder: str, n: int, **parameters: Any
    ) -> None:
        check_count("n", n, minimum=0)
        super().__init__(spark, folder, n=n, **parameters)
        self.n = n
        self._progress = Progress(spark, f"{folder}/progress", n_items=0, last_seq=None)

    @abstractmethod
    def consume(self, items: DataFrame, n_prior: int, batch_id: int) -> None:
        """Process the next materialized ``seq, item`` rows, which follow ``n_prior`` items."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_item_lines(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        progress = self._progress.read(before=batch_id)
        n_prior = progress["n_items"]
        last_consumed_seq = progress["last_seq"]
        if "seq" in batch.columns:
            items = batch
            n_rows, min_seq, max_seq = batch.agg(
                count("*"), F.min("seq"), F.max("seq")
            ).first()
        else:
            items, n_rows = _add_row_numbers(self.spark, batch, "seq", n_prior)
            min_seq, max_seq = n_prior, n_prior + n_rows - 1
        if not n_rows:
            return
        if last_consumed_seq is not None and min_seq < last_consumed_seq:
            raise OutOfOrderError(
                f"seq {min_seq} first arrived after seq {last_consumed_seq} had been counted; deliver the "
                "lines in order, or replay the stored table"
            )
        n_remaining = self.n - n_prior
        if n_rows > n_remaining:
            (max_seq,) = find_threshold_keys(items, "seq", lit(1), [n_remaining])
            items = items.filter(col("seq") <= max_seq)
        self.consume(items.select("seq", "item"), n_prior, batch_id)
        self._progress.write(
            batch_id, n_items=n_prior + min(n_rows, n_remaining), last_seq=max_seq
        )

    def is_complete(self, before: int | None = None) -> bool:
        return self._progress.read(before)["n_items"] >= self.n

    def overdue(self, prepared: DataFrame, before: int | None = None) -> Column | None:
        last_consumed_seq = self._progress.read(before)["last_seq"]
        if last_consumed_seq is None or "seq" not in prepared.columns:
            return None
        return col("seq") < last_consumed_seq


class StreamPrefix(FirstItemsJob):
    """Store the first ``n`` items, each with its zero-based ``position``."""

    def __init__(self, spark: SparkSession, folder: str, n: int) -> None:
        super().__init__(spark, folder, n)
        self._items = AppendTable(
            spark, f"{folder}/items", "seq long, position long, item string"
        )

    def consume(self, items: DataFrame, n_prior: int, batch_id: int) -> None:
        ranked = running_total(items, "seq", lit(1), "rank")
        self._items.write(
            ranked.withColumn("position", col("rank") + (n_prior - 1)), batch_id
        )

    def result(self) -> DataFrame:
        return self._items.read()
