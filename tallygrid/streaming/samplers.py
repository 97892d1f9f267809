"""Approximate item stream summaries: reservoir sampling, sticky sampling and count-min sketch."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tallygrid.functions.draws import DEFAULT_SEED, draw
from tallygrid.operators.frequent import item_counts
from tallygrid.operators.sampling import (
    RESERVOIR_RNG_STREAM,
    STICKY_RNG_STREAM,
    FrequencySummaries,
    reservoir,
    reservoirs_per_group,
    compute_sticky_counts,
)
from tallygrid.operators.summaries import CountMinSketch
from tallygrid.parameters import FrequencyGoal, check_count, reservoir_size
from tallygrid.plans.concurrency import run_concurrently
from tallygrid.plans.joins import SmallLookup
from tallygrid.plans.ordering import top_k_per_group
from tallygrid.sources.stores import SnapshotTable
from tallygrid.streaming.counts import count_table
from tallygrid.streaming.ingest import FirstItemsJob, select_item_lines
from tallygrid.streaming.job import StreamJob


class _Reservoir:
    """A persisted reservoir. A duplicate line gets the same draw, so it is never sampled twice."""

    def __init__(
        self, spark: SparkSession, path: str, columns: str, m: int, seed: int
    ) -> None:
        self.table = SnapshotTable(spark, path, f"{columns}, draw double")
        self._m = m
        self._seed = seed

    def add(self, items: DataFrame, batch_id: int, by: Sequence[str] = ()) -> None:
        """Update the reservoir with rows already deduplicated within and across batches."""
        incoming = items.withColumn(
            "draw", draw("seq", RESERVOIR_RNG_STREAM, self._seed)
        )
        candidates = self.table.read(before=batch_id).unionByName(incoming)
        self.table.write(
            top_k_per_group(candidates, ["draw", "seq"], self._m, by), batch_id
        )

    def add_deliveries(self, items: DataFrame, batch_id: int) -> None:
        """Add rows that may be duplicates, shuffling only those that could enter the sample."""
        sample = self.table.read(before=batch_id)
        sample_size, max_draw = sample.agg(count("*"), F.max("draw")).first()
        incoming = items.withColumn(
            "draw", draw("seq", RESERVOIR_RNG_STREAM, self._seed)
        )
        if sample_size == self._m:
            incoming = incoming.filter(col("draw") <= max_draw)
        else:
            incoming = reservoirs_per_group(incoming, self._m)
        self.table.write(
            reservoir(sample.unionByName(incoming).distinct(), self._m), batch_id
        )


class _StickyCounters:
    """Persisted sticky sampling counters for tracked items, grouped by the long columns ``by``."""

    def __init__(
        self, spark: SparkSession, path: str, seed: int, by: Sequence[str] = ()
    ) -> None:
        self.table = SnapshotTable(
            spark, path, f"{_long_columns_ddl(by)}item string, est_freq long"
        )
        self._seed = seed
        self._by = by

    def add(self, items: DataFrame, rate: float | Column, batch_id: int) -> None:
        tracked = self.table.read(before=batch_id)
        incoming = items.withColumn("draw", draw("seq", STICKY_RNG_STREAM, self._seed))
        batch_counts = compute_sticky_counts(incoming, rate, self._by, tracked).drop(
            "freq"
        )
        counters = tracked.union(batch_counts).groupBy(*self._by, "item")
        self.table.write(counters.agg(F.sum("est_freq").alias("est_freq")), batch_id)


class _FrequencyEstimators:
    """Maintain exact counts, a reservoir and sticky sampling counters over the same input."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        goal: FrequencyGoal,
        seed: int,
        by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._goal = goal
        self._by = by
        columns = f"{_long_columns_ddl(by)}item string"
        m = reservoir_size(goal.phi)
        self._counts = count_table(spark, f"{folder}/counts", columns)
        self._sample = _Reservoir(
            spark, f"{folder}/sample", f"seq long, {columns}", m, seed
        )
        self._counters = _StickyCounters(spark, f"{folder}/counters", seed, by)

    def add(self, items: DataFrame, n: int | Column, batch_id: int) -> None:
        run_concurrently(
            self._spark,
            lambda: self._counts.write(item_counts(items, self._by), batch_id),
            lambda: self._sample.add(items, batch_id, self._by),
            lambda: self._counters.add(items, self._goal.sticky_size / n, batch_id),
        )

    def structures(self) -> FrequencySummaries:
        tables = (self._counts, self._sample.table, self._counters.table)
        return FrequencySummaries(
            *(table.read() for table in tables), self._goal, self._by
        )


def _long_columns_ddl(names: Sequence[str]) -> str:
    return "".join(f"{name} long, " for name in names)


class ReservoirSample(StreamJob):
    """Uniformly sample ``m`` rows (``seq, port, item``) from a stream of unknown length.

    The sample is the job's only state, and is independent of arrival order and batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, folder: str, m: int, seed: int = DEFAULT_SEED
    ) -> None:
        check_count("m", m)
        super().__init__(spark, folder, m=m, seed=seed)
        columns = "seq long, port long, item string"
        self._sample = _Reservoir(spark, f"{folder}/sample", columns, m, seed)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_item_lines(stream, "port")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._sample.add_deliveries(batch, batch_id)

    def result(self) -> DataFrame:
        return self._sample.table.read().drop("draw")


class StickySample(FirstItemsJob):
    """Run sticky sampling on the first ``n`` items, giving ``item, est_freq`` per tracked item."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int,
        goal: FrequencyGoal,
        seed: int = DEFAULT_SEED,
    ) -> None:
        check_count("n", n)
        super().__init__(spark, folder, n, seed=seed, **asdict(goal))
        self._counters = _StickyCounters(spark, f"{folder}/counters", seed)
        self._rate = goal.sticky_size / n

    def consume(self, items: DataFrame, n_consumed: int, batch_id: int) -> None:
        self._counters.add(items, self._rate, batch_id)

    def result(self) -> DataFrame:
        return self._counters.table.read()


class FrequentItemsComparison(FirstItemsJob):
    """Compare exact counting, reservoir sampling and sticky sampling on the same ``n`` items."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int,
        goal: FrequencyGoal,
        seed: int = DEFAULT_SEED,
    ) -> None:
        check_count("n", n)
        super().__init__(spark, folder, n, seed=seed, **asdict(goal))
        self._methods = _FrequencyEstimators(spark, folder, goal, seed)

    def consume(self, items: DataFrame, n_consumed: int, batch_id: int) -> None:
        self._methods.add(items, self.n, batch_id)

    def result(self) -> DataFrame:
        return self._methods.structures().graded(self.n)

    def scorecard(self) -> DataFrame:
        """Return one row per method, including methods that report no items."""
        return self._methods.structures().scorecard(self.n)


class FeedScorecard(StreamJob):
    """Evaluate the three frequent-item methods per port; see :meth:`FrequencySummaries.scorecard`.

    ``lengths`` has one ``port, n_items`` row per tracked feed and is persisted on the first run.
    It determines the thresholds and sampling rates. Lines from unlisted ports are ignored.
    """

    delivery_key = "seq"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lengths: DataFrame,
        goal: FrequencyGoal,
        seed: int = DEFAULT_SEED,
    ) -> None:
        super().__init__(spark, folder, seed=seed, **asdict(goal))
        self._given_lengths = lengths
        self._lengths = SnapshotTable(
            spark, f"{folder}/lengths", "port long, n_items long"
        )
        self._methods = _FrequencyEstimators(
            spark, folder, goal, seed, by=["port", "n_items"]
        )

    def set_up(self) -> None:
        self._lengths.write(self._given_lengths, 0)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_item_lines(stream, "port")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        items = SmallLookup(self._lengths.read(), ["port"]).join(batch)
        self._methods.add(items, greatest("n_items", lit(1)), batch_id)

    def result(self) -> DataFrame:
        scorecard = self._methods.structures().scorecard(
            col("n_items"), self._lengths.read()
        )
        return scorecard.select(
            "port", "method", *scorecard.drop("port", "method").columns
        )


class CountSketch(StreamJob):
    """Maintain a count-min sketch of a stream to estimate the frequency of any item."""

    delivery_key = "seq"

    def __init__(self, spark: SparkSession, folder: str, shape: CountMinSketch) -> None:
        super().__init__(spark, folder, **asdict(shape))
        self._shape = shape
        self._sketch = SnapshotTable(
            spark, f"{folder}/sketch", "row int, slot long, total long"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_item_lines(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sketch = self._sketch.read(before=batch_id)
        self._sketch.write(self._shape.add(sketch, item_counts(batch)), batch_id)

    def result(self) -> DataFrame:
        return self._sketch.read()

    def estimate(self, items: DataFrame) -> DataFrame:
        """Add an ``est_freq`` column to distinct items, using only the persisted sketch."""
        return self._shape.estimate(self.result(), items)
