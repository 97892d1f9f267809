"""Approximate percentiles of integer items in a stream, using one mergeable sketch per port."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tallygrid.operators.lines import filter_integer_lines
from tallygrid.parameters import ParameterError
from tallygrid.sources.stores import MergeTable
from tallygrid.streaming.job import StreamJob

# A KLL sketch retains about three times this many values. Its rank error is below 0.05% with 99%
# confidence, and practically never reaches 0.2%.
_SKETCH_SIZE = 8192


class ItemQuantiles(StreamJob):
    """Compute ``port, percentile, item_value, n_items`` per port and overall (null port).

    Uses KLL sketches (Karnin, Lang and Liberty, 2016). Every returned value occurs in its group,
    and percentiles 0 and 100 and ``n_items`` are exact. The sketches are randomized, so the other
    percentiles can vary slightly between runs.
    """

    delivery_key = "seq"

    def __init__(
        self, spark: SparkSession, folder: str, percentiles: Sequence[int]
    ) -> None:
        if not percentiles or not all(percent in range(101) for percent in percentiles):
            raise ParameterError(
                f"percentiles must be whole, from 0 to 100, got {percentiles!r}"
            )
        super().__init__(spark, folder)
        self._percentiles = sorted(set(percentiles))
        self._merge = {
            "sketch": kll_merge_agg_bigint("sketch", _SKETCH_SIZE),
            "n_items": F.sum("n_items"),
            "smallest": F.min("smallest"),
            "largest": F.max("largest"),
        }
        self.sketches = MergeTable(
            spark,
            f"{folder}/sketches",
            "port long, sketch binary, n_items long, smallest long, largest long",
            self._merge,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_integer_lines(stream).select("seq", "port", "item_value")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_sketches = batch.groupBy("port").agg(
            kll_sketch_agg_bigint("item_value", _SKETCH_SIZE).alias("sketch"),
            count("*").alias("n_items"),
            F.min("item_value").alias("smallest"),
            F.max("item_value").alias("largest"),
        )
        self.sketches.write(batch_sketches, batch_id)

    def result(self) -> DataFrame:
        probabilities = lit([percent / 100 for percent in self._percentiles])
        estimates = arrays_zip(
            lit(self._percentiles),
            kll_sketch_get_quantile_bigint("sketch", probabilities),
        )
        return (
            self.sketches.read_unmerged()
            .rollup("port")
            .agg(*(agg_expr.alias(name) for name, agg_expr in self._merge.items()))
            .select("*", inline(estimates).alias("percentile", "estimate"))
            .selectExpr(
                "port",
                "percentile",
                "decode(percentile, 0, smallest, 100, largest, estimate) AS item_value",
                "n_items",
            )
        )
