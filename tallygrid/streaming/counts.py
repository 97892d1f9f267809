"""Streaming jobs for exact item counts, top-k items, frequent items and their change logs.

Results are independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tallygrid.functions.clock import (
    DEFAULT_LATENESS_MINUTES,
    hour_number,
    hour_start,
    event_time_violation,
)
from tallygrid.operators.frequent import (
    frequent_per_group,
    frequent_per_window,
    frequent_set_changes,
    item_counts,
)
from tallygrid.parameters import check_count, check_fraction
from tallygrid.plans.concurrency import run_concurrently
from tallygrid.plans.joins import SmallLookup, in_ranges
from tallygrid.plans.ordering import top_k_per_group
from tallygrid.plans.scratch import materialize
from tallygrid.sources.stores import (
    AppendTable,
    MergeTable,
    Progress,
    SnapshotTable,
    UpsertTable,
)
from tallygrid.streaming.ingest import select_item_lines
from tallygrid.streaming.job import StreamJob

# TopItems tracks up to k times this many candidate items per port.
_CANDIDATES_PER_RANK = 10


def count_table(
    spark: SparkSession, path: str, keys: str, sorted_by: str | None = None
) -> MergeTable:
    """Return a merge table that sums ``freq`` per key across its parts."""
    return MergeTable(
        spark, path, f"{keys}, freq long", {"freq": F.sum("freq")}, sorted_by
    )


class ItemCounts(StreamJob):
    """Maintain a running ``freq`` per item by merging in each micro-batch's counts."""

    delivery_key = "seq"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = count_table(spark, f"{folder}/counts", "item string")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_item_lines(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.write(item_counts(batch), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class TopItems(StreamJob):
    """Track the top ``k`` items per port, with their ``rank``, ``freq`` and ``share``.

    The stored ranking also includes candidates outside the top ``k``. All remaining items are
    aggregated into one row with a null item, where ``at_most`` is an upper bound on any one item's
    count. The full counts table is rescanned only when that bound ranks in the top ``k``.
    """

    delivery_key = "seq"

    def __init__(self, spark: SparkSession, folder: str, k: int) -> None:
        check_count("k", k)
        super().__init__(spark, folder, k=k)
        self._k = k
        self._counts = count_table(spark, f"{folder}/counts", "port long, item string")
        self._top = SnapshotTable(
            spark,
            f"{folder}/top",
            "port long, item string, freq long, at_most long, rank int",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_item_lines(stream, "port")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.write(item_counts(batch, ["port"]), batch_id)
        previous = self._top.read(before=batch_id).drop("rank")
        if self._top.numbers(before=batch_id):
            updated = materialize(
                self._ranked(self._counts.read_from(batch_id), previous, previous)
            )
            if updated.filter(f"item IS NULL AND rank <= {self._k}").isEmpty():
                self._top.write(updated, batch_id)
                return
        counts = self._counts.read()
        candidates = top_k_per_group(
            counts, [desc("freq"), "item"], _CANDIDATES_PER_RANK * self._k, ["port"]
        )
        self._top.write(self._ranked(counts, candidates, previous.limit(0)), batch_id)

    @staticmethod
    def _ranked(
        counts: DataFrame, candidates: DataFrame, previous: DataFrame
    ) -> DataFrame:
        """Merge ``counts`` into the ``previous`` ranking, grouping non-candidates under null."""
        keys = ["port", "item"]
        lookup = SmallLookup(
            candidates.select(*keys, col("item").alias("watched")), keys
        )
        window = Window.partitionBy("port").orderBy(
            desc("at_most"), asc_nulls_first("item")
        )
        return (
            lookup.join(counts, "left")
            .groupBy("port", col("watched").alias("item"))
            .agg(F.sum("freq").alias("freq"), F.max("freq").alias("at_most"))
            .unionByName(previous)
            .groupBy(*keys)
            .agg(F.sum("freq").alias("freq"), F.sum("at_most").alias("at_most"))
            .withColumn("rank", row_number().over(window))
        )

    def result(self) -> DataFrame:
        port_window = Window.partitionBy("port")
        rank = row_number().over(port_window.orderBy(col("item").isNull(), "rank"))
        share = col("freq") / F.sum("freq").over(port_window)
        return (
            self._top.read()
            .select("port", rank.alias("rank"), "item", "freq", share.alias("share"))
            .filter(f"rank <= {self._k}")
        )


class HourlyFrequentItems(StreamJob):
    """Compute the frequent items for each UTC hour of ``sent_at``.

    Late rows and rows without an event time are quarantined in :attr:`set_aside`. Each micro-batch
    recomputes only the range of hours it affects.
    """

    delivery_key = "seq"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        phi: float,
        lateness_minutes: int = DEFAULT_LATENESS_MINUTES,
    ) -> None:
        check_fraction("phi", phi)
        super().__init__(spark, folder, phi=phi, lateness_minutes=lateness_minutes)
        self._phi = phi
        self._lateness_minutes = lateness_minutes
        self.set_aside = AppendTable(
            spark,
            f"{folder}/set_aside",
            "seq long, item string, sent_at timestamp, batch_time timestamp, reason string",
        )
        self._counts = count_table(
            spark, f"{folder}/counts", "hour long, item string", "hour"
        )
        self._frequent = UpsertTable(
            spark,
            f"{folder}/frequent",
            "hour_start timestamp, item string, freq long, n_items long",
            ["hour_start", "item"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_item_lines(stream, "sent_at", "batch_time")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        items = batch.withColumn(
            "reason", event_time_violation("sent_at", self._lateness_minutes)
        )
        self.set_aside.write(items.filter("reason IS NOT NULL"), batch_id)
        valid = items.filter("reason IS NULL")
        self._counts.write(
            item_counts(valid, [hour_number("sent_at").alias("hour")]), batch_id
        )

        min_hour, max_hour = (
            self._counts.read_from(batch_id).agg(F.min("hour"), F.max("hour")).first()
        )
        if min_hour is None:
            return
        counts = self._counts.read().filter(col("hour").between(min_hour, max_hour))
        frequent = frequent_per_group(counts, ["hour"], self._phi)
        previous = self._frequent.read(before=batch_id)
        self._frequent.write(
            frequent.withColumn("hour_start", hour_start(col("hour"))),
            batch_id,
            outdated=previous.filter(
                hour_number("hour_start").between(min_hour, max_hour)
            ),
        )

    def result(self) -> DataFrame:
        return self._frequent.read()


class SlidingFrequentItems(StreamJob):
    """Compute frequent items per port in sliding windows of ``hours``, starting every UTC hour.

    Rows are pre-aggregated by hour of ``batch_time``, and the hourly counts are rolled up into
    windows. Each micro-batch recomputes only the range of windows it affects.
    """

    delivery_key = "seq"

    def __init__(
        self, spark: SparkSession, folder: str, phi: float, hours: int
    ) -> None:
        check_fraction("phi", phi)
        check_count("hours", hours)
        super().__init__(spark, folder, phi=phi, hours=hours)
        self._phi = phi
        self._hours = hours
        self._counts = count_table(
            spark, f"{folder}/counts", "hour long, port long, item string", "hour"
        )
        self._frequent = UpsertTable(
            spark,
            f"{folder}/frequent",
            "port long, window_start timestamp, item string, freq long, n_items long",
            ["port", "window_start", "item"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        with_hour = stream.withColumn("hour", hour_number("batch_time"))
        return select_item_lines(with_hour, "hour", "port")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.write(item_counts(batch, ["hour", "port"]), batch_id)
        min_hour, max_hour = (
            self._counts.read_from(batch_id).agg(F.min("hour"), F.max("hour")).first()
        )
        if min_hour is None:
            return
        overlap = self._hours - 1
        counts = self._counts.read().filter(
            col("hour").between(min_hour - overlap, max_hour + overlap)
        )
        frequent = frequent_per_window(counts, ["port"], self._phi, self._hours)
        is_affected = hour_number("window_start").between(min_hour - overlap, max_hour)
        self._frequent.write(
            frequent.withColumn("window_start", hour_start(col("hour"))).filter(
                is_affected
            ),
            batch_id,
            outdated=self._frequent.read(before=batch_id).filter(is_affected),
        )

    def result(self) -> DataFrame:
        return self._frequent.read()


class FrequentSetLog(StreamJob):
    """Log each ``batch_time`` at which an item enters or leaves the frequent set.

    Each micro-batch recomputes the log from its earliest ``batch_time`` onward, which covers only
    new entries if the feed arrives in order. The initial state is derived from the set's current
    members and the running totals, which are sorted by item hash for efficient point lookups.
    """

    delivery_key = "seq"

    def __init__(self, spark: SparkSession, folder: str, phi: float) -> None:
        check_fraction("phi", phi)
        super().__init__(spark, folder, phi=phi)
        self._phi = phi
        self._counts = count_table(
            spark, f"{folder}/counts", "micros long, item string", "micros"
        )
        self._totals = count_table(
            spark, f"{folder}/totals", "slot long, item string", "slot"
        )
        self._log = UpsertTable(
            spark,
            f"{folder}/changes",
            "micros long, item string, change string, freq long, n_items long",
            ["micros", "item"],
            sorted_by="micros",
        )
        self._members = SnapshotTable(spark, f"{folder}/members", "item string")
        self._progress = Progress(spark, f"{folder}/progress", n_items=0)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_item_lines(
            stream.withColumn("micros", unix_micros("batch_time")), "micros"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        n_rows, min_micros = batch.agg(count("*"), F.min("micros")).first()
        if not n_rows:
            return
        item_hash = xxhash64("item").alias("slot")
        run_concurrently(
            self.spark,
            lambda: self._counts.write(item_counts(batch, ["micros"]), batch_id),
            lambda: self._totals.write(item_counts(batch, [item_hash]), batch_id),
        )
        n_items = self._progress.read(before=batch_id)["n_items"] + n_rows
        is_affected = col("micros") >= min_micros
        counts = self._counts.read().filter(is_affected)
        outdated = self._log.read(before=batch_id).filter(is_affected)
        members = self._members.read(before=batch_id).withColumn("vote", lit(1))
        prior_deltas = members.union(self._votes(outdated, entering=-1))
        n_prior = n_items - counts.agg(F.sum("freq")).first()[0]
        changes = frequent_set_changes(
            counts.select(
                timestamp_micros("micros").alias("batch_time"), "item", "freq"
            ),
            self._phi,
            self._opening(counts, prior_deltas, item_hash) if n_prior else None,
            n_prior,
        )
        changes = changes.withColumn("micros", unix_micros("batch_time"))
        self._log.write(changes, batch_id, outdated)
        deltas = prior_deltas.union(
            self._votes(self._log.read().filter(is_affected), entering=1)
        )
        membership = deltas.groupBy("item").agg(F.sum("vote").alias("tally"))
        self._members.write(membership.filter("tally > 0"), batch_id)
        self._progress.write(batch_id, n_items=n_items)

    @staticmethod
    def _votes(log: DataFrame, entering: int) -> DataFrame:
        """Convert log entries to membership deltas. Pass ``entering=-1`` to reverse them."""
        return log.select(
            "item", when(col("change") == "enter", entering).otherwise(-entering)
        )

    def _opening(
        self, counts: DataFrame, members: DataFrame, item_hash: Column
    ) -> DataFrame:
        """Return the frequency prior to ``counts`` of each item in ``counts`` or ``members``."""
        items = counts.select("item").union(members.select("item")).distinct()
        lookup = SmallLookup(items.select(item_hash, "item"), ["slot", "item"])
        totals = self._totals.read_unmerged().filter(
            in_ranges("slot", lookup.ranges("slot"))
        )
        return (
            lookup.join(totals)
            .select("item", "freq")
            .union(counts.select("item", -col("freq")))
            .groupBy("item")
            .agg(F.sum("freq").alias("freq"))
        )

    def result(self) -> DataFrame:
        batch_time = timestamp_micros("micros").alias("batch_time")
        return self._log.read().select(batch_time, "item", "change", "freq", "n_items")
