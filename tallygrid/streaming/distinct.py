"""Streaming jobs that track row counts and distinct integers in an item feed.

In this module, a *batch* is all rows with the same ``batch_time``. It may span micro-batches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    hll_union_agg,
    lit,
    min_by,
    timestamp_micros,
    unix_micros,
    when,
)

from tallygrid.functions.clock import utc_day
from tallygrid.operators.distinct import (
    distinct_sketches,
    distinct_stats,
    estimate_distinct,
)
from tallygrid.operators.lines import filter_integer_lines, with_item_values
from tallygrid.parameters import check_count
from tallygrid.plans.concurrency import run_concurrently
from tallygrid.plans.ordering import (
    find_threshold_keys,
    running_total,
    cumulative_window,
)
from tallygrid.plans.scratch import materialize_with_metrics
from tallygrid.sources.stores import AppendTable, MergeTable, Progress, UpsertTable
from tallygrid.streaming.job import StreamJob


def _batch_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("batch_time").agg(count("*").alias("batch_size"))


def _filter_to_cutoff(df: DataFrame, cutoff: int | None) -> DataFrame:
    return df if cutoff is None else df.filter(col("micros") <= cutoff)


class BatchLedger(StreamJob):
    """Track each batch's size, the running row count, and whether it started below ``threshold``.

    Each micro-batch recomputes the ledger from its earliest ``batch_time`` onward, so the result
    is independent of arrival order.
    """

    delivery_key = "seq"

    def __init__(self, spark: SparkSession, folder: str, threshold: int) -> None:
        check_count("threshold", threshold)
        super().__init__(spark, folder, threshold=threshold)
        self._threshold = threshold
        self._ledger = UpsertTable(
            spark,
            f"{folder}/ledger",
            "batch_time timestamp, batch_size long, running_length long, accepted boolean",
            ["batch_time"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("seq", "batch_time")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_sizes, metrics = materialize_with_metrics(
            _batch_sizes(batch), F.min(unix_micros("batch_time")).alias("since")
        )
        if metrics["since"] is None:
            return
        is_affected = col("batch_time") >= timestamp_micros(lit(metrics["since"]))
        ledger = self._ledger.read(before=batch_id)
        n_prior = ledger.filter(~is_affected).agg(F.sum("batch_size")).first()[0] or 0
        sizes = (
            new_sizes.union(ledger.filter(is_affected).select(*new_sizes.columns))
            .groupBy("batch_time")
            .agg(F.sum("batch_size").alias("batch_size"))
        )
        updates = (
            running_total(sizes, "batch_time", col("batch_size"), "length")
            .withColumn("running_length", col("length") + n_prior)
            .withColumn(
                "accepted", col("running_length") - col("batch_size") < self._threshold
            )
        )
        self._ledger.write(updates, batch_id)

    def result(self) -> DataFrame:
        return self._ledger.read()


class DistinctItems(StreamJob):
    """Track every distinct integer with the ``seq`` and ``batch_time`` of its first occurrence."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._values = MergeTable(
            spark,
            f"{folder}/values",
            "item_value long, first_seq long, first_batch_time timestamp",
            {
                "first_seq": F.min("first_seq"),
                "first_batch_time": min_by("first_batch_time", "first_seq"),
            },
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_integer_lines(stream).selectExpr(
            "item_value", "seq AS first_seq", "batch_time AS first_batch_time"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._values.write(self._values.combine(batch), batch_id)

    def result(self) -> DataFrame:
        return self._values.read()


class DistinctSketches(StreamJob):
    """Estimate the distinct integer count per port and UTC day, per port, per day and overall.

    One HyperLogLog sketch is stored per port and day. Totals are unions of those sketches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.sketches = MergeTable(
            spark,
            f"{folder}/sketches",
            "port long, received_day date, sketch binary, largest_item long",
            {"sketch": hll_union_agg("sketch"), "largest_item": F.max("largest_item")},
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        day = utc_day("batch_time").alias("received_day")
        return filter_integer_lines(stream).select("port", day, "item_value")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.sketches.write(distinct_sketches(batch, self.sketches.keys), batch_id)

    def result(self) -> DataFrame:
        return estimate_distinct(self.sketches.read(), self.sketches.keys)


class DistinctStatistics(StreamJob):
    """Compute ``n_batches, n_items, n_distinct, largest_item`` for a feed in ``batch_time`` order.

    A batch is accepted in full if the preceding batches contain fewer than ``threshold`` integers.
    If ``threshold`` is ``None``, all batches are accepted. Text file feeds are batched by
    ``file_time``. If the feed has neither timestamp column, each micro-batch is one batch.

    The job completes once the threshold is reached and, if the feed has a ``batch_time`` column,
    a later batch has been seen. Out-of-order rows can only move the cutoff earlier, so they are
    merged in and the tables are filtered to the current cutoff on read. The result is therefore
    independent of arrival order and micro-batch boundaries. Non-integer rows are quarantined in
    :attr:`set_aside`.
    """

    delivery_key = "seq"

    def __init__(self, spark: SparkSession, folder: str, threshold: int | None) -> None:
        if threshold is not None:
            check_count("threshold", threshold)
        super().__init__(spark, folder, threshold=threshold)
        self._threshold = threshold
        self.set_aside = AppendTable(
            spark,
            f"{folder}/set_aside",
            "seq long, batch_time timestamp, item string, status string",
        )
        self._sizes = MergeTable(
            spark,
            f"{folder}/sizes",
            "micros long, batch_size long, n_rejected long",
            {"batch_size": F.sum("batch_size"), "n_rejected": F.sum("n_rejected")},
        )
        self._values = MergeTable(
            spark,
            f"{folder}/values",
            "item_value long, micros long",
            {"micros": F.min("micros")},
        )
        self._progress = Progress(
            spark, f"{folder}/progress", n_items=0, cutoff=None, closed=False
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        time_cols = [
            name for name in ("batch_time", "file_time") if name in stream.columns
        ][:1]
        micros = unix_micros(time_cols[0] if time_cols else current_timestamp()).alias(
            "micros"
        )
        lines = stream.select(
            *{"seq"}.intersection(stream.columns), *time_cols, micros, "item"
        )
        return with_item_values(lines).withColumn(
            "item", when(col("item_value").isNull(), col("item"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_integer = col("item_value").isNotNull()
        sizes = batch.groupBy("micros").agg(
            count_if(is_integer).alias("batch_size"),
            count_if(~is_integer).alias("n_rejected"),
        )
        self._sizes.write(sizes, batch_id)
        new_sizes = self._sizes.read_from(batch_id)
        n_new_items, max_micros = new_sizes.agg(
            F.sum("batch_size"), F.max("micros")
        ).first()
        if max_micros is None:
            return
        progress = self._progress.read(before=batch_id)
        n_items = progress["n_items"] + n_new_items
        cutoff = None
        if self._threshold is not None and n_items >= self._threshold:
            sizes = self._sizes.read_unmerged()
            (cutoff,) = find_threshold_keys(
                sizes, "micros", col("batch_size"), [self._threshold]
            )

        lines = _filter_to_cutoff(batch, cutoff).withColumn(
            "batch_time", timestamp_micros("micros")
        )
        run_concurrently(
            self.spark,
            lambda: self.set_aside.write(lines.filter(~is_integer), batch_id),
            lambda: self._values.write(
                self._values.combine(lines.filter(is_integer)), batch_id
            ),
        )
        cutoff_batch_complete = cutoff is not None and (
            max_micros > cutoff or "batch_time" not in batch.columns
        )
        closed = progress["closed"] or cutoff_batch_complete
        self._progress.write(batch_id, n_items=n_items, cutoff=cutoff, closed=closed)

    def is_complete(self, before: int | None = None) -> bool:
        return self._progress.read(before)["closed"]

    def overdue(self, prepared: DataFrame, before: int | None = None) -> Column | None:
        if {"batch_time", "file_time"}.isdisjoint(prepared.columns):
            return None
        return col("micros") <= self._progress.read(before)["cutoff"]

    def _accepted(self, table: MergeTable) -> DataFrame:
        return _filter_to_cutoff(table.read(), self._progress.read()["cutoff"])

    def result(self) -> DataFrame:
        sizes = self._accepted(self._sizes).filter("batch_size > 0")
        return distinct_stats(self._accepted(self._values)).select(
            sizes.agg(count("*")).scalar().alias("n_batches"),
            sizes.agg(coalesce(F.sum("batch_size"), lit(0))).scalar().alias("n_items"),
            "n_distinct",
            "largest_item",
        )

    def batches(self) -> DataFrame:
        """Return each accepted ``batch_time`` with its ``batch_size`` (integers), ``n_rejected``
        (other rows), and cumulative ``n_items``, ``n_distinct`` and ``largest_item``.
        """
        first_seen_stats = distinct_stats(self._accepted(self._values), ["micros"])
        window = cumulative_window(["micros"])
        return (
            self._accepted(self._sizes)
            .join(first_seen_stats, "micros", "left")
            .select(
                timestamp_micros("micros").alias("batch_time"),
                "batch_size",
                "n_rejected",
                F.sum("batch_size").over(window).alias("n_items"),
                coalesce(F.sum("n_distinct").over(window), lit(0)).alias("n_distinct"),
                F.max("largest_item").over(window).alias("largest_item"),
            )
        )
