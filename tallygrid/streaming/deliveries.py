"""Deduplication of at-least-once feeds for exactly-once processing.

Rows with the same key are assumed to be identical.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or

from tallygrid.plans.bitmaps import build_key_bitmaps, exclude_known_keys
from tallygrid.plans.scratch import materialize
from tallygrid.sources.stores import MergeTable


class DeliveryLedger:
    """Track previously seen ``long`` keys in a bitmap table.

    Both duplicates and first deliveries can arrive arbitrarily late, so keys cannot be expired
    with a watermark. Bitmaps retain every key at a fraction of the storage and processing cost of
    one state store entry per row.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self._spark = spark
        self._key = key
        self._seen = MergeTable(
            spark,
            path,
            "word long, bits long",
            {"bits": bit_or("bits")},
            sorted_by="word",
        )

    def first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record a micro-batch's keys and return its distinct rows not seen in earlier batches."""
        distinct_rows = materialize(batch.distinct(), self._spark)
        self._seen.write(build_key_bitmaps(distinct_rows, self._key), batch_id)
        if not self._seen.numbers(before=batch_id):
            return distinct_rows
        batch_bitmaps = self._seen.read_from(batch_id)
        prior_bitmaps = self._seen.read_unmerged(batch_id)
        return exclude_known_keys(
            distinct_rows, self._key, batch_bitmaps, prior_bitmaps
        )
