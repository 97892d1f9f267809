"""Persisted rollups of item lines: daily counts and compact, mergeable per-feed summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, lit, timestamp_micros

from tallygrid.functions.clock import DAY_MICROS, utc_day
from tallygrid.functions.draws import DEFAULT_SEED, draw
from tallygrid.operators.frequent import item_counts
from tallygrid.operators.lines import select_delivered_items, deduplicate_item_lines
from tallygrid.operators.sampling import (
    RESERVOIR_RNG_STREAM,
    reservoir,
    reservoirs_per_group,
)
from tallygrid.operators.summaries import merge_heavy_hitters, summarize_heavy_hitters
from tallygrid.parameters import check_count, check_error_bound
from tallygrid.plans.bitmaps import build_key_bitmaps, exclude_known_keys
from tallygrid.plans.scratch import materialize, scratch_scope
from tallygrid.sources.stores import MergeTable, VersionedOutput

_EPOCH = date(1970, 1, 1)


class DailyItemCounts:
    """Item counts by UTC event date, built incrementally from one load per UTC arrival date.

    Late-arriving lines update the date on which they were sent. Each load commits its counts along
    with bitmaps of the ``seq`` values it counted. Loads are therefore idempotent and may overlap or
    run out of order, and a partially loaded day can be completed by reloading it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = MergeTable(
            spark,
            path,
            "sent_day date, item string, freq long, last_load_day date, word long, bits long",
            {
                "freq": F.sum("freq"),
                "last_load_day": F.max("last_load_day"),
                "bits": bit_or("bits"),
            },
        )

    def merge_day(self, lines: DataFrame, day: date) -> None:
        """Merge the lines received on ``day`` that have not been counted yet."""
        epoch_day = (day - _EPOCH).days
        start, end = (
            timestamp_micros(lit(n * DAY_MICROS)) for n in (epoch_day, epoch_day + 1)
        )
        self.merge_all(
            lines.filter((col("batch_time") >= start) & (col("batch_time") < end))
        )

    def merge_all(self, lines: DataFrame) -> None:
        """Merge all uncounted lines in a single scan, with one commit per arrival date."""
        date_columns = {
            "sent_day": utc_day(coalesce("sent_at", "batch_time")),
            "last_load_day": utc_day("batch_time"),
        }
        with scratch_scope(self._spark):
            items = materialize(
                deduplicate_item_lines(lines.withColumns(date_columns), *date_columns)
            )
            if self._table.numbers():
                seen_bitmaps = self._table.read_unmerged().select("word", "bits")
                items = exclude_known_keys(
                    items,
                    "seq",
                    materialize(build_key_bitmaps(items, "seq")),
                    seen_bitmaps,
                )
            updates = item_counts(items, list(date_columns)).unionByName(
                build_key_bitmaps(items, "seq", ["last_load_day"]),
                allowMissingColumns=True,
            )
            updates = materialize(updates.sortWithinPartitions("last_load_day"))
            for (day,) in sorted(updates.select("last_load_day").distinct().collect()):
                daily_updates = updates.filter(col("last_load_day") == day)
                self._table.write(daily_updates, self._table.next_number())

    def read(self) -> DataFrame:
        """Return ``sent_day, item, freq`` and ``last_load_day``, the latest contributing load."""
        return self._table.read().filter("word IS NULL").drop("word", "bits")


def run_merged_frequent_items(
    lines: DataFrame, output: str, phi: float, epsilon: float
) -> DataFrame:
    """Publish bounded-size ``summaries`` per port and merge them to find all frequent items."""
    check_error_bound(phi, epsilon)
    sink = VersionedOutput(lines.sparkSession, output)
    with scratch_scope(lines.sparkSession):
        items = deduplicate_item_lines(lines, "port")
        sink.write(summaries=summarize_heavy_hitters(items, ["port"], epsilon))
    return merge_heavy_hitters(sink.read("summaries"), phi)


def run_merged_reservoir(
    lines: DataFrame, output: str, m: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Publish ``reservoirs`` of ``m`` lines per port and merge them into one sample of size ``m``.

    The stored ``draw`` values implicitly weight feeds by length: longer feeds retain smaller ones.
    """
    check_count("m", m)
    sink = VersionedOutput(lines.sparkSession, output)
    with scratch_scope(lines.sparkSession):
        items = select_delivered_items(lines, "port")
        items_with_draw = items.withColumn(
            "draw", draw("seq", RESERVOIR_RNG_STREAM, seed)
        )
        sink.write(reservoirs=reservoirs_per_group(items_with_draw, m, ["port"]))
    return reservoir(sink.read("reservoirs"), m).select("seq", "port", "item")
