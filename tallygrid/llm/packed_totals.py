"""Sum counts by key across packed tables, and return the totals for each table's keys.

This is ``SUM(...) OVER (PARTITION BY key)`` for inputs with about one key per word of the corpus,
where one Spark row per key would shuffle several times the size of the text. A table is a sorted
column of 64-bit hashes plus count columns. It is sliced by key range, and each slice is compressed
into one row. Slices of a range are shuffled to one task, which returns only totals, in key order.

When the number of tables exceeds the fan-out, salted groups of tables are merged first and the
results are aggregated recursively. A task therefore holds about one table's worth of keys at any
scale, and a hot key has one entry per table in the group.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tallygrid.llm.arrays import lengths_to_offsets
from tallygrid.llm.settings import FAN_OUT_BITS
from tallygrid.llm.staging import stored
from tallygrid.plans.grouping import repartition_and_group

# Distinct keys in ascending order, and their count columns.
Table = tuple[np.ndarray, list[np.ndarray]]
RowToTable = Callable[[pa.StructScalar], Table]

_SLICE_SCHEMA = "prefix long, member long, columns array<binary>"
_TOTALS_SCHEMA = f"{_SLICE_SCHEMA}, n_first long"
_SALTED_KEY = ["prefix", "team"]


def pack(values: np.ndarray) -> bytes:
    """Downcast non-negative integers, split them into byte planes and compress with Zstandard."""
    downcast = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.copy(), 1)


def unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(byte_planes, axis=1).view(f"u{packed[0]}").ravel()


def _pack_slices(columns: Sequence[np.ndarray], offsets: Sequence[int]) -> pa.Array:
    slices = [
        [pack(column[start:end]) for column in columns]
        for start, end in pairwise(offsets)
    ]
    return pa.array(slices, pa.list_(pa.binary()))


def _unpack_slices(slices: Sequence[Sequence[bytes]]) -> list[np.ndarray]:
    return [
        np.concatenate([unpack(packed) for packed in column]) for column in zip(*slices)
    ]


def unpack_table(columns: pa.ListScalar) -> Table:
    """Decode the table in one output row of :func:`merge_by_key`."""
    key_deltas, *counts = map(unpack, columns.as_py())
    return np.cumsum(key_deltas, dtype=np.uint64), counts


def unpack_totals(parts: pa.ListScalar) -> tuple[np.ndarray, list[np.ndarray]]:
    """Decode the first-occurrence flag and the totals for each key of a table.

    A key is flagged only in the first table where its first count column is positive.
    """
    is_first, *totals = _unpack_slices(parts.as_py())
    return is_first > 0, totals


class _SliceGroup:
    """Slices from multiple tables that cover the same key range."""

    def __init__(self, slices: pa.Table) -> None:
        self._cuts = slices.sort_by("member")
        packed = self._cuts["columns"].to_pylist()
        keys = [np.cumsum(unpack(columns[0]), dtype=np.uint64) for columns in packed]
        counts = _unpack_slices([columns[1:] for columns in packed])
        self._borders = lengths_to_offsets([len(slice_keys) for slice_keys in keys])
        keys, self._slots = np.unique(np.concatenate(keys), return_inverse=True)
        self.merged = keys, [
            np.bincount(self._slots, column).astype(np.int64) for column in counts
        ]
        nonzero_indices = np.flatnonzero(counts[0])
        self._firsts = np.full(len(keys), len(self._slots))
        np.minimum.at(self._firsts, self._slots[nonzero_indices], nonzero_indices)

    def answers(self, parent_totals: pa.Table | None = None) -> pa.Table:
        """Return each slice's totals, from ``parent_totals`` if given, otherwise from this group."""
        is_first = self._firsts[self._slots] == np.arange(len(self._slots))
        totals = self.merged[1]
        if parent_totals is not None:
            is_first_group, totals = unpack_totals(parent_totals["parts"][0])
            is_first &= is_first_group[self._slots]
        columns = [is_first, *(column[self._slots] for column in totals)]
        return pa.table(
            {
                "prefix": self._cuts["prefix"],
                "member": self._cuts["member"],
                "columns": _pack_slices(columns, self._borders),
                "n_first": np.add.reduceat(
                    is_first, self._borders[:-1], dtype=np.int64
                ),
            }
        )


def _split_by_prefix(
    table_id: pa.Scalar, table: Table, prefix_bits: int
) -> pa.RecordBatch:
    """Split a table by the leading bits of its keys, and pack each slice into a row."""
    keys, counts = table
    prefixes = (keys >> (64 - prefix_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
    key_deltas = np.diff(keys, prepend=np.uint64(0))
    key_deltas[starts] = keys[starts]
    return pa.record_batch(
        {
            "prefix": prefixes[starts],
            "member": pa.repeat(table_id, len(starts)),
            "columns": _pack_slices([key_deltas, *counts], [*starts, len(keys)]),
        }
    )


def gather_totals(
    slice_totals: DataFrame, group_cols: Sequence[str] = ("member",)
) -> DataFrame:
    """Collect each table's totals into ``parts``, in key order, for :func:`unpack_totals`."""
    sorted_slices = sort_array(collect_list(struct("prefix", "columns")))
    return repartition_and_group(slice_totals, group_cols).agg(
        sorted_slices["columns"].alias("parts")
    )


def _with_salt(slices: DataFrame, prefix_bits: int, max_bits: int) -> DataFrame:
    return slices.withColumn(
        "team", pmod(xxhash64("member"), lit(2 ** (max_bits - prefix_bits)))
    )


def _merged(salted_slices: DataFrame, prefix_bits: int) -> DataFrame:
    """Merge each salted group into one table and split it by its leading ``prefix_bits`` key bits."""

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _split_by_prefix(group["team"][0], _SliceGroup(group).merged, prefix_bits)
        )

    return repartition_and_group(salted_slices, _SALTED_KEY).applyInArrow(
        merge_group, _SLICE_SCHEMA
    )


def _aggregate_slices(
    slices: DataFrame, prefix_bits: int, finer_bits: Sequence[int]
) -> DataFrame:
    """Compute totals for slices split at ``prefix_bits``, recursing once per ``finer_bits`` entry."""
    slices = _with_salt(slices, prefix_bits, max(finer_bits, default=prefix_bits))
    if not finer_bits:
        return repartition_and_group(slices, _SALTED_KEY).applyInArrow(
            lambda group: _SliceGroup(group).answers(), _TOTALS_SCHEMA
        )

    slices = stored(slices)
    parent_totals = _aggregate_slices(
        _merged(slices, finer_bits[0]), finer_bits[0], finer_bits[1:]
    )
    parent_totals = parent_totals.withColumn(
        "range", shiftright("prefix", finer_bits[0] - prefix_bits)
    )
    parent_totals = stored(
        gather_totals(parent_totals, ["range", "member"]).toDF(*_SALTED_KEY, "parts")
    )
    return (
        repartition_and_group(slices, _SALTED_KEY)
        .cogroup(repartition_and_group(parent_totals, _SALTED_KEY))
        .applyInArrow(
            lambda group, totals: _SliceGroup(group).answers(totals), _TOTALS_SCHEMA
        )
    )


def _build_initial_slices(
    rows: DataFrame, row_to_table: RowToTable, n_tables: int
) -> tuple[DataFrame, int, list[int]]:
    """Return the slices of all tables, their prefix length in bits, and the later prefix lengths."""
    total_bits = max(1, math.ceil(math.log2(n_tables)))
    n_shuffles = math.ceil(total_bits / FAN_OUT_BITS.get(rows.sparkSession))
    prefix_bits, *finer_bits = (
        total_bits * level // n_shuffles for level in range(1, n_shuffles + 1)
    )

    def split_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield _split_by_prefix(row["member"], row_to_table(row), prefix_bits)

    return rows.mapInArrow(split_tables, _SLICE_SCHEMA), prefix_bits, finer_bits


def total_by_key(rows: DataFrame, row_to_table: RowToTable, n_tables: int) -> DataFrame:
    """Convert each row to a table and return per-slice totals for :func:`gather_totals`.

    ``member`` must be unique in ``rows``, and ``n_tables`` is the input size measured in full tables.
    Summing ``n_first`` over the result gives the number of keys with a positive first-column total.
    """
    return _aggregate_slices(*_build_initial_slices(rows, row_to_table, n_tables))


def merge_by_key(rows: DataFrame, row_to_table: RowToTable, n_tables: int) -> DataFrame:
    """Sum counts by key and return one row per key range, with ``prefix`` and packed ``columns``.

    Takes the same arguments as :func:`total_by_key`.
    """
    slices, initial_bits, finer_bits = _build_initial_slices(
        rows, row_to_table, n_tables
    )
    max_bits = max(finer_bits, default=initial_bits)
    for prefix_bits, next_bits in pairwise([initial_bits, *finer_bits, max_bits]):
        slices = _merged(_with_salt(slices, prefix_bits, max_bits), next_bits)
    return slices.drop("member")
