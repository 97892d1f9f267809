"""Brute-force checks of the invariants and error bounds of sampling, sketch and ML queries.

Each check takes a query's result and the directory containing its input tables.
"""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallygrid.queries import outliers_sql
from tallygrid.queries import shared_sql as sql
from tests.comparison import run_sql

PERCENTILES = [0, 1, 5, 25, 50, 75, 95, 99, 100]


def _table(query: str, folder: str) -> pd.DataFrame:
    return run_sql(f"FROM ({query})", folder).to_pandas()


def _points(query: str, folder: str) -> pd.DataFrame:
    return (
        _table(query, folder).sort_values("point_id").set_index("point_id")[["x", "y"]]
    )


def _item_counts(folder: str) -> pd.Series:
    return pd.Series(Counter(_table(sql.ITEMS, folder)["item"]), dtype="int64")


def _lookup_counts(counts: pd.Series, keys) -> np.ndarray:
    lookup = counts.to_dict()
    return np.array([lookup[key] for key in keys], dtype="int64")


def squared_distances(a, b) -> np.ndarray:
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    return (a[:, None, 0] - b[:, 0]) ** 2 + (a[:, None, 1] - b[:, 1]) ** 2


def farthest_first(points: np.ndarray, k: int) -> list[int]:
    indices = [0]
    while (
        len(indices) < k
        and (min_d2 := squared_distances(points, points[indices]).min(1)).any()
    ):
        indices.append(int(min_d2.argmax()))
    return indices


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(np.asarray(scores)).rank()
    labels = np.asarray(labels, dtype=bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def minimum_spanning_edges(points) -> list[tuple[int, int, float]]:
    """Return the minimum spanning tree edges of the distinct locations (Kruskal's algorithm)."""
    point_ids = {(x, y): point_id for point_id, x, y in sorted(points, reverse=True)}
    locations = sorted(point_ids, key=point_ids.get)
    src, dst = np.triu_indices(len(locations), 1)
    weights = (
        squared_distances(locations, locations)[src, dst] if locations else np.zeros(0)
    )
    order = np.argsort(weights, kind="stable")
    labels, edges = list(range(len(locations))), []
    for a, b, d2 in zip(*(values[order].tolist() for values in (src, dst, weights))):
        if labels[a] != labels[b]:
            labels = [labels[a] if label == labels[b] else label for label in labels]
            edges.append(
                (point_ids[locations[a]], point_ids[locations[b]], math.sqrt(d2))
            )
    return sorted(edges)


def single_linkage_tree(result, folder):
    expected = minimum_spanning_edges(_points(sql.POINTS, folder).itertuples())
    assert (
        sorted(result[["id_a", "id_b", "distance"]].itertuples(index=False)) == expected
    )


def outlier_count_estimate(result, folder):
    (row,) = result.itertuples()
    classes = _table(outliers_sql.GRID_ACCURACY, folder).set_index("cell_class")
    assert row.n_points == classes.n_points.sum()
    assert (row.n_sure, row.n_uncertain) == tuple(
        classes.n_points[["sure", "uncertain"]]
    )
    assert row.n_sure <= row.est_outliers <= row.n_sure + row.n_uncertain
    assert (
        abs(row.est_outliers - classes.n_outliers.sum()) <= 0.02 * row.n_uncertain + 1
    )


def anomaly_classifier(result, folder):
    points = _table(sql.with_neighbor_counts(sql.POINTS, 1), folder)
    scored = points.merge(result, on="point_id", validate="1:1")
    assert len(scored) == len(points) == len(result)
    assert scored.score.between(0, 1).all()
    assert (scored.groupby(["x", "y"]).score.nunique() == 1).all()
    holdout_query = (
        "FROM point_reviews WHERE is_anomaly IS NOT NULL AND point_id % 5 = 0"
    )
    holdout = _table(holdout_query, folder).merge(scored, on="point_id")
    if 30 <= holdout.is_anomaly.sum() <= len(holdout) - 30:
        baseline_auc = area_under_curve(-holdout.n_neighbors, holdout.is_anomaly)
        assert (
            area_under_curve(holdout.score, holdout.is_anomaly) >= baseline_auc - 0.07
        )


def kcenter_with_outliers(result, folder):
    points = _points(sql.POINTS, folder)
    assert result.n_points.sum() + result.n_uncovered.sum() == len(points)
    assert result.n_uncovered.sum() <= 200 and len(result) <= 20
    if len(points):
        assert (
            points.loc[result.point_id].to_numpy() == result[["x", "y"]].to_numpy()
        ).all()

        def trimmed_radius(centers):
            return math.sqrt(np.sort(squared_distances(points, centers).min(1))[-201])

        assert result.radius.max() == trimmed_radius(result[["x", "y"]])
        baseline = points.iloc[farthest_first(points.to_numpy(), 20)]
        assert result.radius.max() <= trimmed_radius(baseline)


def radius_cover(result, folder):
    points = _points(sql.POINTS, folder)
    result = result.sort_values("point_id")
    assert list(result.point_id) == list(points.index)
    if len(points):
        centers = points.loc[np.unique(result.center_point_id)]
        assert (squared_distances(centers, centers) <= 4).sum() == len(centers)
        d2 = squared_distances(points, centers)
        assert d2.min(1).max() <= 4
        assert list(result.center_point_id) == list(centers.index[d2.argmin(1)])
        assert list(result.distance) == list(np.sqrt(d2.min(1)))


def cluster_silhouette(result, folder):
    points = _table(
        sql.assign_nearest_center(sql.POINTS, sql.CENTERS, "center_id"), folder
    )
    clusters = {
        label: members[["x", "y"]] for label, members in points.groupby("center_id")
    }
    assert dict(zip(result.center_id, result.n_points)) == {
        c: len(m) for c, m in clusters.items()
    }
    errors = []
    for row in result.itertuples():
        xy = clusters[row.center_id]
        mean_distances = {
            c: np.sqrt(squared_distances(xy, m)).mean(1) for c, m in clusters.items()
        }
        a = mean_distances.pop(row.center_id) * len(xy) / max(len(xy) - 1, 1)
        b = np.min(list(mean_distances.values()), axis=0)
        errors.append(
            row.silhouette - (((b - a) / np.maximum(a, b)).mean() if len(xy) > 1 else 0)
        )
    if errors:
        assert np.abs(errors).max() <= 0.1
        assert abs(np.average(errors, weights=result.n_points)) <= 0.03


def kmeans_model(result, folder):
    points = _points(sql.POINTS, folder).to_numpy()
    result = result.sort_values(["x", "y"])
    assert list(result.cluster_no) == list(
        range(1, min(20, len(np.unique(points, axis=0))) + 1)
    )
    if len(points):
        d2 = squared_distances(points, result[["x", "y"]])
        assert list(result.n_points) == list(
            np.bincount(d2.argmin(1), minlength=len(result))
        )
        assert list(result.sse) == pytest.approx(
            np.bincount(d2.argmin(1), d2.min(1), len(result))
        )
        baseline = points[farthest_first(points, 20)]
        for _ in range(10):
            labels = squared_distances(points, baseline).argmin(1)
            for label in np.unique(labels):
                baseline[label] = points[labels == label].mean(0)
        assert (
            result.sse.sum()
            <= 1.0001 * squared_distances(points, baseline).min(1).sum()
        )


def stream_kcenter(result, folder):
    points = _points(sql.ARRIVALS, folder)
    centers = result[["x", "y"]]
    assert (
        len(centers.drop_duplicates())
        == len(result)
        == min(20, len(points.drop_duplicates()))
    )
    if len(points):
        assert (points.loc[result.arrival_id].to_numpy() == centers.to_numpy()).all()
        ref = points.iloc[farthest_first(points.to_numpy(), 20)]
        radius, ref_radius = (
            squared_distances(points, c).min(1).max() ** 0.5 for c in (centers, ref)
        )
        assert radius <= 2.41 * ref_radius


def _assert_frequent_within(reported, counts, phi, epsilon, n):
    assert set(counts.index[counts >= phi * n]) <= set(reported)
    assert (_lookup_counts(counts, reported) >= (phi - epsilon) * n).all()


def stream_hot_cells(result, folder):
    sizes = _table(sql.with_cells(sql.ARRIVALS, 10), folder).groupby(["i", "j"]).size()
    cells = list(zip(result.i, result.j))
    _assert_frequent_within(cells, sizes, 0.004, 0.002, sizes.sum())
    assert (
        (_lookup_counts(sizes, cells) - result.est_size)
        .between(0, 0.002 * sizes.sum())
        .all()
    )


def frequent_items_merged(result, folder):
    counts = _item_counts(folder)
    _assert_frequent_within(result["item"], counts, 0.002, 0.001, counts.sum())
    exact_counts = _lookup_counts(counts, result["item"])
    assert (
        (result.freq_low <= exact_counts) & (exact_counts <= result.freq_high)
    ).all()
    assert (result.freq_high - result.freq_low <= 0.001 * counts.sum()).all()


def _assert_uniform_sample(result, folder, m):
    items = _table(sql.ITEMS, folder).sort_values("seq")[["seq", "port", "item"]]
    assert set(result.itertuples(index=False)) <= set(items.itertuples(index=False))
    assert result.seq.nunique() == len(result) == min(m, len(items))
    items["tenth"] = np.arange(len(items)) * 10 // max(len(items), 1)
    items["is_sampled"] = items.seq.isin(result.seq)
    for group_col in ("port", "item", "tenth"):
        groups = items.groupby(group_col).is_sampled.agg(["size", "sum"])
        large_groups = groups[groups["size"] >= 0.05 * len(items)]
        expected = large_groups["size"] * len(result) / max(len(items), 1)
        assert ((large_groups["sum"] - expected).abs() <= 6 * np.sqrt(expected)).all()


def reservoir_sample(result, folder):
    _assert_uniform_sample(result, folder, 2000)


def reservoir_merge(result, folder):
    _assert_uniform_sample(result, folder, 4000)


def _assert_sticky_size(size, counts, r=4606):
    rate = min(1, r / max(counts.sum(), 1))
    assert abs(size - (1 - (1 - rate) ** counts).sum()) <= 6 * math.sqrt(r)


def sticky_sample(result, folder):
    counts = _item_counts(folder)
    max_error = 0.004 * counts.sum() if counts.sum() > 4606 else 0
    assert set(counts.index[counts > max_error]) <= set(result["item"])
    assert (result.est_freq >= 1).all()
    assert (
        (_lookup_counts(counts, result["item"]) - result.est_freq)
        .between(0, max_error)
        .all()
    )
    _assert_sticky_size(len(result), counts)


def _assert_estimate_labels(result, items: pd.DataFrame):
    counts = pd.Series(Counter(items["item"]), dtype="int64")
    n = len(items)
    frequent = set(counts.index[counts >= 0.01 * n])
    assert list(result.sign) == [
        "+" if item in frequent else "-" for item in result["item"]
    ]
    ranks = dict(zip(items["item"], items.numeric_place))
    for _, report in result.groupby("method"):
        assert sorted(report["rank"]) == list(range(1, len(report) + 1))
        assert list(report.sort_values("rank")["item"]) == sorted(
            report["item"], key=ranks.get
        )
    _assert_frequent_within(
        result["item"][result.method == "sticky"], counts, 0.01, 0.004, n
    )
    assert min(n, 1) <= (result.method == "reservoir").sum() <= 100
    return counts, frequent


def _ordered_items(folder: str) -> pd.DataFrame:
    rank_expr = f"dense_rank() OVER (ORDER BY {sql.ITEM_VALUE} NULLS LAST, item) AS numeric_place"
    return _table(
        f"SELECT seq, item, {rank_expr} FROM {sql.ITEMS}", folder
    ).sort_values("seq")


def label_estimates(result, folder):
    _assert_estimate_labels(result, _ordered_items(folder))


def frequent_items_report(result, folder):
    items = _ordered_items(folder)
    counts, frequent = _assert_estimate_labels(result, items[: len(items) * 9 // 10])
    assert set(result["item"][result.method == "exact"]) == frequent
    for method, report in result.groupby("method"):
        assert set(report.n_reported) == {len(report)}
        (size,) = set(report.structure_size)
        if method == "sticky":
            _assert_sticky_size(size, counts)
        else:
            assert size == {"exact": len(counts), "reservoir": 100}[method]


def frequent_items_summary(result, folder):
    counts = _item_counts(folder)
    exact, reservoir, sticky = result.sort_values("method").itertuples()
    n_frequent = (counts >= 0.01 * counts.sum()).sum()
    assert exact.structure_size == len(counts)
    assert (exact.n_reported, exact.n_false) == (n_frequent, 0)
    assert reservoir.n_false <= reservoir.n_reported <= reservoir.structure_size == 100
    assert sticky.n_reported - sticky.n_false == n_frequent


def feed_method_scorecard(result, folder):
    lines = _table(f"SELECT port, item FROM {sql.LINES}", folder)
    ranks = dict(_ordered_items(folder)[["item", "numeric_place"]].to_numpy())
    assert len(result) == 3 * lines.port.nunique()
    for port, port_lines in lines.groupby("port"):
        counts = pd.Series(Counter(port_lines["item"].dropna()), dtype="int64")
        n = counts.sum()
        rows = list(result[result.port == port].sort_values("method").itertuples())
        exact, reservoir, sticky = rows
        assert set(exact.items) == set(counts.index[counts >= 0.1 * n])
        assert (exact.structure_size, reservoir.structure_size) == (len(counts), 10)
        assert min(n, 1) <= reservoir.n_reported <= 10 and set(reservoir.items) <= set(
            counts.index
        )
        _assert_frequent_within(sticky.items, counts, 0.1, 0.02, n)
        _assert_sticky_size(sticky.structure_size, counts, r=806)
        for row in rows:
            assert (row.n_items, row.n_reported) == (n, len(row.items))
            assert list(row.items) == sorted(set(row.items), key=ranks.get)
            assert row.n_false == len(set(row.items) - set(exact.items))


def stream_item_quantiles(result, folder):
    integers = _table(f"SELECT port, item_value FROM {sql.INTEGERS}", folder)
    groups = [(result.port == port, group) for port, group in integers.groupby("port")]
    groups += [(result.port.isna(), integers)] if groups else []
    assert len(result) == len(PERCENTILES) * len(groups)
    for mask, group in groups:
        values, actual = np.sort(group.item_value), result[mask].sort_values(
            "percentile"
        )
        assert list(actual.percentile) == PERCENTILES and set(actual.n_items) == {
            len(values)
        }
        assert (
            actual.item_value.is_monotonic_increasing
            and actual.item_value.isin(values).all()
        )
        assert list(actual.item_value.iloc[[0, -1]]) == list(values[[0, -1]])
        lower, upper = (
            np.searchsorted(values, actual.item_value, s) for s in ("left", "right")
        )
        assert (lower <= (actual.percentile / 100 + 0.005) * len(values)).all()
        assert (upper >= (actual.percentile / 100 - 0.005) * len(values)).all()


def item_count_sketch(result, folder):
    counts = _item_counts(folder)
    assert sorted(result["item"]) == sorted(counts.index)
    overcount = result.est_freq - _lookup_counts(counts, result["item"])
    assert (overcount >= 0).all() and (result.est_freq <= counts.sum()).all()
    assert (overcount > 0.0001 * counts.sum()).sum() <= 0.01 * len(counts)


def item_stream_numbering(result, folder):
    result = result.sort_values("position")
    assert Counter(result["item"]) == Counter(_table("FROM item_lines", folder)["item"])
    assert list(result.position) == list(range(len(result)))
    assert result.batch_no.is_monotonic_increasing
    if len(result):
        assert list(result.batch_no.unique()) == list(
            range(max(2, result.batch_no.nunique()))
        )


def distinct_items_approx(result, folder):
    exact = _table(
        f"""SELECT port, received_day, count(DISTINCT item_value) AS n, max(item_value) AS largest
        FROM (SELECT *, {sql.day("batch_time")} AS received_day FROM {sql.INTEGERS})
        GROUP BY CUBE (port, received_day) HAVING n > 0""",
        folder,
    )
    joined = exact.merge(result, on=["port", "received_day"], validate="1:1")
    assert len(joined) == len(exact) == len(result)
    assert (joined.largest_item == joined.largest).all()
    assert (
        (joined.est_distinct - joined.n).abs() <= np.maximum(0.05 * joined.n, 2)
    ).all()
