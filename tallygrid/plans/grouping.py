"""Helpers for passing groups of bounded size to NumPy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from tallygrid.settings import shuffle_partitions

_ROWS_PER_BUCKET = 20_000


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with an explicit partition count so that all cores are used.

    Adaptive query execution would coalesce partitions by byte size and ignore the compute cost.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def group_into_buckets(df: DataFrame, key: str, n_rows: int) -> GroupedData:
    """Group about ``n_rows`` rows into hash buckets, keeping each ``key`` in a single bucket.

    A call into Python costs as much as processing thousands of rows, so small groups are batched.
    """
    n_buckets = max(n_rows // _ROWS_PER_BUCKET, 8 * shuffle_partitions(df.sparkSession))
    return repartition_and_group(
        df.withColumn("bundle", pmod(xxhash64(key), lit(n_buckets))), ["bundle"]
    )
