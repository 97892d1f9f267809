"""Mergeable frequency summaries whose size depends on the error tolerance, not the input size."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tallygrid.functions.arrays import blocks, with_columns
from tallygrid.operators.frequent import is_frequent
from tallygrid.parameters import ParameterError, check_fraction
from tallygrid.plans.joins import SmallLookup, broadcast_if_small
from tallygrid.plans.ordering import top_k_per_group
from tallygrid.plans.scratch import materialize
from tallygrid.settings import TASK_ROWS


def _summarize_block(
    block: pa.Table, by: Sequence[str], min_fraction: float
) -> pa.Table:
    """Summarize each group in a block, listing items that exceed ``min_fraction`` of the group."""
    counts = block.group_by([*by, "item"]).aggregate([([], "count_all")])
    freq = counts["count_all"].to_numpy()
    group_ids = (
        counts.select(by)
        .to_pandas()
        .groupby(list(by), dropna=False)
        .ngroup()
        .to_numpy()
    )
    is_listed = freq > min_fraction * np.bincount(group_ids, freq)[group_ids]
    unlisted_freq = np.where(is_listed, 0, freq)
    max_unlisted = np.zeros(group_ids.max() + 1, np.int64)
    np.maximum.at(max_unlisted, group_ids, unlisted_freq)
    item_rows = with_columns(
        counts.select([*by, "item"]), freq=freq, excess=freq - max_unlisted[group_ids]
    )
    residual_rows = with_columns(
        counts.select(by).take(np.unique(group_ids, return_index=True)[1]),
        item=pa.nulls(len(max_unlisted), counts["item"].type),
        freq=np.bincount(group_ids, unlisted_freq).astype(np.int64),
        excess=max_unlisted,
    )
    return pa.concat_tables([item_rows.filter(is_listed), residual_rows])


def _sum_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("freq", "excess"))
    return summaries.groupBy(*by, "item").agg(*sums)


def summarize_heavy_hitters(
    items: DataFrame, by: Sequence[str], epsilon: float
) -> DataFrame:
    """Build a Misra-Gries summary ``item, freq, excess`` of under ``2 / epsilon`` items per group.

    The row with a null item is the residual. Its ``freq`` counts occurrences not covered by other
    rows, and its ``excess`` is an upper bound on any unlisted item's count, at most ``epsilon``
    times the group size. A listed item's count lies between its ``freq`` and that bound plus its
    own ``excess``. Summaries merge by addition, so each block is summarized before the shuffle.
    """
    check_fraction("epsilon", epsilon)
    block_rows = TASK_ROWS.get(items.sparkSession)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_rows):
            yield from _summarize_block(block, by, epsilon / 2).to_batches()

    items = items.select(*by, "item")
    schema = items.schema.toNullable().add("freq", "long").add("excess", "long")
    merged = materialize(
        _sum_summaries(items.mapInArrow(summarize_partition, schema), by)
    )
    error_bound = F.max(when(col("item").isNull(), col("excess"))).alias("hidden")
    totals = SmallLookup(
        merged.groupBy(*by).agg(F.sum("freq").alias("n_items"), error_bound), by
    )

    upper_bound = col("excess") + when(col("item").isNull(), 0).otherwise(col("hidden"))
    listed_item = when(upper_bound > epsilon * col("n_items"), col("item"))
    unlisted_bound = F.min("at_most").over(Window.partitionBy(*by))
    excess = col("at_most") - when(col("item").isNull(), 0).otherwise(unlisted_bound)
    return (
        totals.join(merged)
        .groupBy(*by, listed_item.alias("listed"))
        .agg(F.sum("freq").alias("freq"), F.max(upper_bound).alias("at_most"))
        .withColumnRenamed("listed", "item")
        .select(*by, "item", "freq", excess.alias("excess"))
    )


def merge_heavy_hitters(summaries: DataFrame, phi: float) -> DataFrame:
    """Return ``item, freq_low, freq_high`` for items that may be frequent in all groups combined.

    The bounds always hold, and differ by at most the summaries' ``epsilon`` times the total.
    ``phi`` must exceed that ``epsilon``.
    """
    check_fraction("phi", phi)
    total, error_bound = summaries.agg(
        F.sum("freq"), expr("sum(if(item IS NULL, excess, 0))")
    ).first()
    return (
        _sum_summaries(summaries.where("item IS NOT NULL"), ())
        .selectExpr(
            "item", "freq AS freq_low", f"excess + {error_bound or 0} AS freq_high"
        )
        .where(is_frequent(col("freq_high"), phi, total or 0))
    )


def trim_counters(counters: DataFrame, count_col: str, capacity: int) -> DataFrame:
    """Apply a Misra-Gries reduction: decrement all counts until at most ``capacity`` are positive.

    After any sequence of additions and reductions, an item is undercounted by at most the
    total divided by ``capacity + 1`` (Agarwal et al. 2012).
    """
    keys = [name for name in counters.columns if name != count_col]
    decrement = expr(f"max(if(rank > {capacity}, {count_col}, 0)) OVER ()")
    return (
        top_k_per_group(counters, [desc(count_col), *keys], capacity + 1)
        .select(*keys, (col(count_col) - decrement).alias(count_col))
        .where(col(count_col) > 0)
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan 2005), stored as a table ``row, slot, total``.

    It never underestimates, and overestimates by more than ``epsilon`` times the number of
    items with probability at most ``delta``. Sketches merge by adding their totals.
    """

    epsilon: float
    delta: float

    def __post_init__(self) -> None:
        if not (0 < self.epsilon < 1 and 0 < self.delta < 1):
            raise ParameterError(
                f"epsilon and delta must lie strictly between 0 and 1: {self}"
            )

    @property
    def width(self) -> int:
        return math.ceil(math.e / self.epsilon)

    @property
    def depth(self) -> int:
        return math.ceil(math.log(1 / self.delta))

    def _slot(self, row: int) -> Column:
        return pmod(xxhash64(lit(row), "item"), lit(self.width))

    def add(self, sketch: DataFrame, counts: DataFrame) -> DataFrame:
        """Return ``sketch`` updated with the ``item, freq`` rows in ``counts``."""
        slots = array(*(self._slot(row) for row in range(self.depth)))
        combined = sketch.union(counts.select(posexplode(slots), "freq"))
        return combined.groupBy("row", "slot").agg(F.sum("total").alias("total"))

    def estimate(self, sketch: DataFrame, items: DataFrame) -> DataFrame:
        """Add ``est_freq``, the minimum of the counters that each distinct ``item`` hashes to."""
        estimates = items.withColumn("est_freq", lit(None).cast("long"))
        for row in range(self.depth):
            counters = broadcast_if_small(
                sketch.where(col("row") == row).drop("row"), self.width
            )
            min_count = least("est_freq", coalesce("total", lit(0))).alias("est_freq")
            with_slot = estimates.withColumn("slot", self._slot(row))
            estimates = with_slot.join(counters, "slot", "left").select(
                *items.columns, min_count
            )
        return estimates
