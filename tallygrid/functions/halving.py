"""Nearest-neighbor search over a task-local block of points, using a k-d tree."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallygrid.functions.arrays import squared_norms
from tallygrid.functions.sectors import Sector

# Number of (query point, tree node) pairs to process per batch.
_MAX_PAIRS = 32_768

# Nearby points to check, in addition to k, when computing a query's initial distance bound.
_EXTRA_POINTS = 24


class SearchCriteria(NamedTuple):
    """Search for either the ``k`` nearest neighbors or the non-dominated points in a ``sector``."""

    k: int = 1
    sector: Sector | None = None


class LocalKDTree:
    """A k-d tree with ``depth`` median splits on the longer axis and a bounding box per node."""

    def __init__(self, x: np.ndarray, y: np.ndarray, depth: int) -> None:
        self.depth = max(0, min(depth, len(x).bit_length() - 1))
        self._rows, self._cuts = np.arange(len(x)), []
        x_ranks, y_ranks = (np.argsort(np.lexsort(axes)) for axes in ((y, x), (x, y)))
        self._x, self._y = x, y
        for level in range(self.depth):
            min_x, max_x, min_y, max_y = self._extents(level)
            split_on_y = max_y - min_y > max_x - min_x
            nodes = np.repeat(np.arange(2**level), np.diff(self._borders(level)))
            ranks = np.where(
                split_on_y[nodes], y_ranks[self._rows], x_ranks[self._rows]
            )
            self._rows = self._rows[np.argsort(nodes * len(x) + ranks)]
            self._x, self._y = x[self._rows], y[self._rows]
            median_rows = self._borders(level + 1)[1::2]
            self._cuts.append((split_on_y, self._x[median_rows], self._y[median_rows]))
        self.enclose(self._extents(self.depth) if len(x) else np.full((4, 1), np.nan))

    def _borders(self, level: int) -> np.ndarray:
        return np.arange(2**level + 1) * len(self._rows) >> level

    def _extents(self, level: int) -> np.ndarray:
        starts = self._borders(level)[:-1]
        ufuncs = (np.minimum, np.maximum)
        return np.array(
            [fn.reduceat(axis, starts) for axis in (self._x, self._y) for fn in ufuncs]
        )

    def enclose(self, leaf_boxes: np.ndarray) -> None:
        """Set the leaf bounding boxes and propagate them up to the root.

        ``leaf_boxes`` has four rows, ``min_x, max_x, min_y, max_y``, with NaN for empty leaves.
        """
        self._boxes = [leaf_boxes]
        for _ in range(self.depth):
            edges = zip((np.fmin, np.fmax) * 2, self._boxes[0])
            self._boxes.insert(
                0, np.array([fn(edge[::2], edge[1::2]) for fn, edge in edges])
            )

    def homes(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point falls into."""
        nodes = np.zeros(len(x), np.int64)
        for split_on_y, split_x, split_y in self._cuts:
            dx, dy = x - split_x[nodes], y - split_y[nodes]
            compare_y = np.where(split_on_y[nodes], dy != 0, dx == 0)
            nodes = 2 * nodes + (np.where(compare_y, dy, dx) >= 0)
        return nodes

    def parts_in_reach(
        self, x: np.ndarray, y: np.ndarray, bounds: np.ndarray, criteria: SearchCriteria
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, leaf) index pairs within each query's squared distance bound.

        A query is never split across batches. ``bounds`` is tightened in place whenever enough
        closer points are found.
        """
        k, sector = criteria
        stack = [(0, np.arange(len(x)), np.zeros(len(x), np.int64))]
        while stack:
            level, queries, nodes = stack.pop()
            if len(queries) > _MAX_PAIRS and queries[0] != queries[-1]:
                mid = np.searchsorted(
                    queries, (queries[0] + queries[-1]) // 2, side="right"
                )
                stack += [
                    (level, queries[mid:], nodes[mid:]),
                    (level, queries[:mid], nodes[:mid]),
                ]
                continue
            query_x, query_y = x[queries], y[queries]
            left, right = (edge[nodes] - query_x for edge in self._boxes[level][:2])
            bottom, top = (edge[nodes] - query_y for edge in self._boxes[level][2:])
            if sector and len(self._rows):
                median_rows = (2 * nodes + 1) * len(self._rows) >> (level + 1)
                dx = self._x[median_rows] - query_x
                dy = self._y[median_rows] - query_y
                np.minimum.at(bounds, queries, _pruning_distances(dx, dy, sector))
            elif len(self._rows) >> level >= k:
                max_d2 = squared_norms(
                    np.maximum(-left, right), np.maximum(-bottom, top)
                )
                np.fmin.at(bounds, queries, max_d2)
            min_d2 = squared_norms(np.clip(0, left, right), np.clip(0, bottom, top))
            in_range = min_d2 <= bounds[queries]
            if sector:
                in_range &= sector.is_touched_by(left, right, bottom, top)
            queries, nodes = queries.compress(in_range), nodes.compress(in_range)
            if level == self.depth or not len(queries):
                yield queries, nodes
            else:
                children = np.repeat(2 * nodes, 2)
                children[1::2] += 1
                stack.append((level + 1, np.repeat(queries, 2), children))

    def nearest(
        self, x: np.ndarray, y: np.ndarray, bounds: np.ndarray, criteria: SearchCriteria
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, neighbor indices and squared distances, nearest first per query.

        Ties are broken by lowest point index. ``bounds`` is tightened in place to the squared
        distance beyond which points in other blocks can be pruned.
        """
        (k, sector), n = criteria, len(self._rows)
        offsets = self._borders(self.depth)
        width = min(n, k + _EXTRA_POINTS)
        if k <= n:
            median_rows = self._borders(self.depth + 1)[2 * self.homes(x, y) + 1]
            window = np.clip(median_rows - width // 2, 0, n - width)[
                :, None
            ] + np.arange(width)
            dx = self._x[window] - x[:, None]
            dy = self._y[window] - y[:, None]
            np.minimum(
                bounds,
                np.sort(_pruning_distances(dx, dy, sector))[:, k - 1],
                out=bounds,
            )

        results = []
        for queries, nodes in self.parts_in_reach(x, y, bounds, criteria):
            sizes = offsets[nodes + 1] - offsets[nodes]
            queries = np.repeat(queries, sizes)
            rows = np.repeat(offsets[nodes + 1] - np.cumsum(sizes), sizes) + np.arange(
                len(queries)
            )
            dx = self._x[rows] - x[queries]
            dy = self._y[rows] - y[queries]
            if sector:
                np.minimum.at(bounds, queries, _pruning_distances(dx, dy, sector))
            d2 = squared_norms(dx, dy)
            hits = np.flatnonzero(d2 <= bounds[queries])
            if sector:
                dx, dy = dx[hits], dy[hits]
                hits = hits[
                    sector.is_touched_by(dx, dx, dy, dy) & ((dx != 0) | (dy != 0))
                ]
            hits = hits[np.lexsort((self._rows[rows[hits]], d2[hits], queries[hits]))]
            if not sector:
                ranks = np.arange(1, len(hits) + 1) - np.searchsorted(
                    queries[hits], queries[hits]
                )
                kth_hits = hits[ranks == k]
                hits = hits[ranks <= k]
                bounds[queries[kth_hits]] = d2[kth_hits]
            results.append((queries[hits], self._rows[rows[hits]], d2[hits]))
        return tuple(map(np.concatenate, zip(*results)))


def _pruning_distances(
    dx: np.ndarray, dy: np.ndarray, sector: Sector | None
) -> np.ndarray:
    """Return squared distances for points that can prune farther ones, and infinity otherwise."""
    d2 = squared_norms(dx, dy)
    return np.where(sector.is_screened_by(dx, dx, dy, dy), d2, np.inf) if sector else d2
