"""Score document quality from pairwise preferences using the Bradley-Terry model (1952).

Each document has a strength, and the log-odds that one is preferred to another equal the difference
in strength. Strength is a sum of piecewise linear functions of text statistics, fitted with logistic
loss on the feature differences between winners and losers. Preferences determine only relative
strengths, so the classification threshold is set at a quantile of all strengths.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, floor, greatest, least, lit, when

from tallygrid.llm.corpus import document_id
from tallygrid.llm.staging import stored
from tallygrid.llm.text_statistics import (
    FEATURES,
    bounded_sample,
    collect_features,
    features,
    quality_labels,
    text_counts,
)
from tallygrid.parameters import ParameterError, check_count

# Each feature's function has knots at these training quantiles and is constant outside their range.
_KNOT_QUANTILES = (0, 0.05, 0.5, 0.9, 0.95, 0.99)
_L2_PENALTY = 1e-4
_MAX_NEWTON_STEPS = 50

# These two constants bound the size of the strength histogram used to compute quantiles.
_MAX_STRENGTH = 200.0
_BINS_PER_UNIT = 100


def _ramp_features(examples: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each feature into linear ramps from 0 to 1, one per pair of adjacent knots."""
    offsets = np.clip(examples[:, None, :], knots[:-1], knots[1:]) - knots[:-1]
    widths = np.diff(knots, axis=0)
    return (offsets / np.where(widths > 0, widths, 1)).reshape(len(examples), -1)


def _fit_weights(differences: np.ndarray) -> np.ndarray:
    """Minimize the L2-regularized mean logistic loss using Newton's method."""
    n_pairs, n_weights = differences.shape
    weights = np.zeros(n_weights)
    for _ in range(_MAX_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _L2_PENALTY * weights - differences.T @ error_probs / n_pairs
        hessian = (
            (differences.T * (error_probs * (1 - error_probs))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(n_weights), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


@dataclass(frozen=True)
class Ranker:
    """Piecewise linear model with one column of ``knots`` and per-segment ``gains`` per feature."""

    knots: np.ndarray
    gains: np.ndarray

    def to_json(self) -> str:
        """Serialize each feature's knots and gains so other corpora can be ranked on the same scale."""
        columns = zip(FEATURES, self.knots.T.tolist(), self.gains.T.tolist())
        curves = {
            name: {"knots": knots, "gains": gains} for name, knots, gains in columns
        }
        return json.dumps(curves, indent=2)

    @classmethod
    def from_json(cls, text: str) -> "Ranker":
        curves = json.loads(text)
        knots, gains = (
            [curves[name][field] for name in FEATURES] for field in ("knots", "gains")
        )
        return cls(np.array(knots).T, np.array(gains).T)

    def strength(self, counts: Column) -> Column:
        """Build the strength expression from a struct of text counts."""
        total = lit(0.0)
        for value, knots, gains in zip(
            features(counts).values(), self.knots.T, self.gains.T
        ):
            for low, high, gain in zip(
                knots.tolist(), knots[1:].tolist(), gains.tolist()
            ):
                if low < high:
                    offset = least(greatest(value, lit(low)), lit(high)) - low
                    total += offset * (gain / (high - low))
        return least(greatest(total, lit(-_MAX_STRENGTH)), lit(_MAX_STRENGTH))

    def rank(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``strength`` per row. All features are 0 for null or empty text."""
        doc_counts = docs.select(document_id(), text_counts().alias("counts"))
        return doc_counts.select(
            "doc_id", self.strength(col("counts")).alias("strength")
        )


def build_preference_pairs(labels: DataFrame, max_examples: int = 30_000) -> DataFrame:
    """Build ``winner_id, loser_id`` pairs where the winner has ``quality`` 1 and the loser 0.

    Up to ``max_examples`` labels are sampled by hash and paired randomly, each at least once.
    Returns ``max_examples`` pairs, or none if either class is missing from the sample.
    """
    check_count("max_examples", max_examples)
    sample = bounded_sample(quality_labels(labels), max_examples)
    doc_ids = sample["doc_id"].to_numpy()
    is_good = sample["is_good"].to_numpy()
    n_pairs = max_examples if is_good.any() and not is_good.all() else 0
    winners = np.resize(doc_ids[is_good], n_pairs)
    losers = np.random.default_rng(0).permutation(np.resize(doc_ids[~is_good], n_pairs))
    return labels.sparkSession.createDataFrame(
        pa.table({"winner_id": winners, "loser_id": losers})
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 100_000
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` rows of ``winner_id, loser_id``, sampled by hash.

    Pairs with a null or unknown id are ignored. If no pairs remain, every strength is 0.
    """
    check_count("max_pairs", max_pairs)
    id_cols = [col(name).cast("long") for name in ("winner_id", "loser_id")]
    pairs = bounded_sample(preferences.select(id_cols).dropna(), max_pairs)
    examples = collect_features(
        docs, np.concatenate([column.to_numpy() for column in pairs.columns])
    )
    winners, losers = np.split(examples, 2)
    is_matched = ~np.isnan(winners[:, 0] + losers[:, 0])
    if not is_matched.any():
        return Ranker(np.zeros((1, len(FEATURES))), np.zeros((0, len(FEATURES))))
    winners = winners[is_matched]
    losers = losers[is_matched]
    knots = np.quantile(np.concatenate([winners, losers]), _KNOT_QUANTILES, axis=0)
    weights = _fit_weights(
        _ramp_features(winners, knots) - _ramp_features(losers, knots)
    )
    return Ranker(knots, weights.reshape(-1, len(FEATURES)))


def _strength_histogram(
    ranked: DataFrame, weight: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty strength bins in ascending order, and the total weight of each."""
    binned = ranked.groupBy(floor(col("strength") * _BINS_PER_UNIT).alias("bin"))
    histogram = binned.agg(F.sum(weight).alias("weight")).toArrow().sort_by("bin")
    return histogram["bin"].to_numpy(), histogram["weight"].to_numpy()


def _borders(bins: np.ndarray) -> np.ndarray:
    """Return candidate thresholds below the first bin, midway between bins, and above the last."""
    padded = (
        np.concatenate([bins[:1] - 2, bins, bins[-1:] + 2])
        if len(bins)
        else np.zeros(2)
    )
    return (padded[:-1] + padded[1:] + 1) / (2 * _BINS_PER_UNIT)


def strength_quantile(ranked: DataFrame, fraction: float) -> float:
    """Return the approximate strength quantile at ``fraction``, without splitting tied rows."""
    bins, counts = _strength_histogram(ranked, lit(1))
    cumulative_counts = np.append(0, np.cumsum(counts))
    return float(
        _borders(bins)[
            np.abs(cumulative_counts - fraction * cumulative_counts[-1]).argmin()
        ]
    )


def tune_reject_share(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all rows to reject, lowest strength first, to maximize label accuracy."""
    votes = F.sum(when(col("is_good"), -1).otherwise(1)).alias("votes")
    labeled = ranked.join(quality_labels(labels).groupBy("doc_id").agg(votes), "doc_id")
    bins, net_votes = _strength_histogram(labeled, col("votes"))
    n_rejected_bins = np.append(0, np.cumsum(net_votes)).argmax()
    if not n_rejected_bins:
        return 0.0
    is_rejected = col("strength") < float(_borders(bins)[n_rejected_bins])
    return ranked.agg(avg(is_rejected.cast("int"))).first()[0]


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    passing_score: float = 0.7,
    max_examples: int = 30_000,
) -> DataFrame:
    """Rank all rows with a model fitted on ``labels.quality`` and reject the bottom ``reject_share``.

    The ranker is fitted on up to ``max_examples`` labels and uses only text features. If omitted,
    ``reject_share`` is tuned to maximize accuracy on all labels. Returns one row per input row with
    ``doc_id``, ``strength``, a ``score`` from 0 to 1 that increases with strength and equals
    ``passing_score`` at the threshold, and ``predicted`` (1 at or above the threshold, else 0).

    Identical texts get identical scores, and null or empty text is scored normally. Labels with a
    null value or no matching document are ignored. If there are no labels, every row passes.
    """
    if not 0 < passing_score < 1 or not 0 <= (reject_share or 0) <= 1:
        raise ParameterError("need 0 < passing_score < 1 and 0 <= reject_share <= 1")
    ranker = fit_ranker(
        docs, build_preference_pairs(labels, max_examples), max_examples
    )
    ranked = stored(ranker.rank(docs))
    if reject_share is None:
        reject_share = tune_reject_share(ranked, labels)
    gap_to_threshold = strength_quantile(ranked, reject_share) - col("strength")
    score = passing_score / (
        passing_score + (1 - passing_score) * exp(gap_to_threshold)
    )
    return ranked.withColumns(
        {"score": score, "predicted": (score >= passing_score).cast("int")}
    )
