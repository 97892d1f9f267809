"""Helpers for the NumPy steps that run inside tasks, on one bounded block of rows at a time."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def blocks(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Gather a task's Arrow batches into tables of about ``n_rows`` rows."""
    pending: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        pending.append(batch)
        size += batch.num_rows
        if size >= n_rows:
            yield pa.Table.from_batches(pending)
            pending, size = [], 0
    if size:
        yield pa.Table.from_batches(pending)


def get_coordinates(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["x"].to_numpy(), table["y"].to_numpy()


def with_columns(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        [*table.columns, *columns.values()], names=[*table.column_names, *columns]
    )


def squared_norms(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    return dx * dx + dy * dy


def range_join_indices(
    ordered: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a range's number and a row of the sorted array whose value lies in the range."""
    starts = np.searchsorted(ordered, low)
    sizes = np.searchsorted(ordered, high, side="right") - starts
    ranges = np.repeat(np.arange(len(sizes)), sizes)
    return ranges, (starts + sizes - np.cumsum(sizes))[ranges] + np.arange(len(ranges))


def find_nearest_centers(
    x: np.ndarray, y: np.ndarray, centers: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Row number of each point's nearest center, the first on ties, and the squared distance."""
    nearest = np.zeros(len(x), dtype=np.intp)
    least = np.full(len(x), np.inf)
    for number, (center_x, center_y) in enumerate(zip(*get_coordinates(centers))):
        d2 = squared_norms(x - center_x, y - center_y)
        nearest[d2 < least] = number
        np.minimum(least, d2, out=least)
    return nearest, least


def label_components(n_nodes: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For nodes numbered from 0, the smallest node that each is connected to.

    Every pass hangs each edge's larger root under its smaller one, and then flattens the trees.
    """
    roots = np.arange(n_nodes)
    while not np.array_equal(a := roots[first], b := roots[second]):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
    return roots
