"""Equi-joins that stay balanced when the join keys are skewed."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from tallygrid.plans.scratch import materialize_with_metrics
from tallygrid.settings import BROADCAST_BYTES, HOT_KEY_ROWS

# Only the most frequent keys are salted. Any other key accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1024
_MAX_SALTS = 4096

# Expected number of sampled rows for a key at the hot-key threshold. Sets the sampling rate.
_HOT_KEY_SAMPLE_HITS = 50

_FIELD_BYTES = 8

# Limits for inlining a table into the query plan. The byte limit applies per row.
_MAX_INLINE_ROWS = 10_000
_MAX_INLINE_TEXT_BYTES = 4_096

_MAX_RANGES = 32


def fits_broadcast(df: DataFrame, n_rows: int, text_bytes: int = 0) -> bool:
    """Return whether ``df`` fits the broadcast threshold, given its row count and total text size."""
    size_bytes = n_rows * _FIELD_BYTES * (len(df.columns) + 1) + text_bytes
    return size_bytes <= BROADCAST_BYTES.get(df.sparkSession)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a numeric DataFrame if ``n_rows`` rows fit the broadcast threshold."""
    return broadcast(df) if fits_broadcast(df, n_rows) else df


def _estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to choose a join strategy. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with their ``n_salts``, or ``None`` if no salting is needed.

    Key counts are estimated from a sample, which only affects partitioning.
    """
    spark = df.sparkSession
    if _estimated_bytes(df) <= BROADCAST_BYTES.get(spark):
        return None
    hot_key_threshold = HOT_KEY_ROWS.get(spark)
    sample_rate = min(1.0, _HOT_KEY_SAMPLE_HITS / hot_key_threshold)
    n_salts = least(
        ceil(col("count") / (sample_rate * hot_key_threshold)), lit(_MAX_SALTS)
    )
    hot_keys = (
        df.sample(sample_rate, seed=0)
        .groupBy(*keys)
        .count()
        .filter(n_salts > 1)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select(*keys, n_salts.alias("n_salts"))
        .toArrow()
    )
    return broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left``, which may have hot keys, to ``right``, which has few rows per key.

    Rows with a hot key are salted by a hash of their content, and the matching rows in ``right``
    are replicated for each salt. Unless ``left`` is small enough for one task, finding the hot keys
    takes an extra pass over it, so it should be a scan or similarly cheap to recompute. ``how`` is
    ``inner``, ``left``, ``semi`` or ``anti``.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(left, keys)
    if hot_keys is None:
        return left.join(right, keys, how)
    n_salts = coalesce("n_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, keys, "left").withColumn("salt", salt).drop("n_salts")

    salted_left = with_salt(left, pmod(xxhash64(*left.columns), n_salts))
    replicated_right = with_salt(right, explode(sequence(lit(0), n_salts - 1)))
    return salted_left.join(replicated_right.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def _text_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]


def _text_bytes(df: DataFrame) -> Column:
    lengths = (coalesce(octet_length(name), lit(0)) for name in _text_columns(df))
    return sum(lengths, lit(0).cast("long"))


class Lookup:
    """A materialized lookup table of known size, with a flat schema and few rows per key.

    Uses a broadcast join if the table is small enough, and a salted shuffle join otherwise.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self.table, self.n_rows, text_bytes = self._measured(table)
        self.is_small = fits_broadcast(table, self.n_rows, text_bytes)

    def _measured(self, table: DataFrame) -> tuple[DataFrame, int, int]:
        materialized_df, metrics = materialize_with_metrics(
            table, count("*"), F.sum(_text_bytes(table))
        )
        return materialized_df, metrics[0], metrics[1] or 0

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df``, as the left side, to the lookup table."""
        if self.is_small:
            return df.join(broadcast(self.table), self._keys, how)
        return salted_join(df, self.table, self._keys, how)

    def ranges(self, col_name: str) -> list[tuple[int, int]]:
        """Return a few ranges covering all values of a long column, for predicate pushdown.

        A small table is split at the widest gaps between values. A large one gives a single
        min-max range.
        """
        if not self.is_small:
            return [tuple(self.table.agg(F.min(col_name), F.max(col_name)).first())]
        values = np.unique(
            [value for (value,) in self.table.select(col_name).collect()]
        )
        split_indices = (
            np.sort(np.argsort(np.diff(values.astype(float)))[1 - _MAX_RANGES :]) + 1
        )
        return [
            (int(chunk[0]), int(chunk[-1]))
            for chunk in np.split(values, split_indices)
            if len(chunk)
        ]


class SmallLookup(Lookup):
    """A :class:`Lookup` that is inlined into the query plan when small, instead of written to files.

    The data collected to the driver is bounded in rows and bytes. A table that exceeds either
    limit is recomputed and materialized like a regular lookup.
    """

    def _measured(self, table: DataFrame) -> tuple[DataFrame, int, int]:
        text_bytes = _text_bytes(table)
        text_cols = _text_columns(table)
        bounded_cols = {
            name: when(text_bytes <= _MAX_INLINE_TEXT_BYTES, col(name))
            for name in text_cols
        }
        collected = (
            table.withColumns({"text_bytes": text_bytes, **bounded_cols})
            .limit(_MAX_INLINE_ROWS + 1)
            .toArrow()
        )
        text_sizes = collected["text_bytes"].to_numpy()
        if (
            len(text_sizes) > _MAX_INLINE_ROWS
            or (text_sizes > _MAX_INLINE_TEXT_BYTES).any()
        ):
            return super()._measured(table)
        local_df = table.sparkSession.createDataFrame(
            collected.drop_columns("text_bytes")
        )
        return local_df, len(text_sizes), int(text_sizes.sum())


def in_ranges(col_name: str, ranges: Iterable[tuple[float, float]]) -> Column:
    """Build a predicate matching any of the closed ranges, suitable for Parquet pushdown."""
    return reduce(
        operator.or_, (col(col_name).between(*bounds) for bounds in ranges), lit(False)
    )


def prefix_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column not in ``keep`` to ``other_<name>``, to disambiguate a self-join."""
    return df.toDF(*(name if name in keep else f"other_{name}" for name in df.columns))
