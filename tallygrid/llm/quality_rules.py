"""Filter documents by quality using a decision list learned from labeled examples.

The list is built by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994;
Cohen, 1995). Each rejection rule is a conjunction of thresholds on text statistics, so every
decision is interpretable and auditable. The list is applied as a single ``CASE`` expression.
"""

import json
import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallygrid.llm.corpus import document_id
from tallygrid.llm.text_statistics import (
    FEATURES,
    bounded_sample,
    collect_features,
    features,
    quality_labels,
    text_counts,
)
from tallygrid.parameters import ParameterError, check_count, check_fraction

# Every third example of each class is held out from rule growing and used for pruning.
_PRUNING_PERIOD = 3
_MAX_CONDITIONS = 4
_MIN_INFO_GAIN = 1e-9

# One false positive (a rejected good document) offsets about this many true positives.
_FALSE_POSITIVE_COST = 8


@dataclass(frozen=True)
class Condition:
    """A predicate: ``feature > threshold`` if ``is_above``, otherwise ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def __post_init__(self) -> None:
        if self.feature not in FEATURES:
            raise ParameterError(
                f"feature must be one of {FEATURES}, got {self.feature!r}"
            )

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules, applied after two fixed rules. Documents matching no rule are kept.

    The fixed rules reject texts with fewer than ``min_words`` words, including null and empty ones,
    and texts with more than ``max_repeat_percent`` percent of their words in repeated trigrams.
    """

    rules: tuple[Rule, ...] = ()
    min_words: int = 50
    max_repeat_percent: int = 50

    def to_json(self) -> str:
        """Serialize the list to JSON for review, editing and version control."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> "DecisionList":
        fields = json.loads(text)
        rules = tuple(
            tuple(Condition(**condition) for condition in rule)
            for rule in fields.pop("rules")
        )
        return cls(rules, **fields)

    def _fixed_rules(self, counts: Column) -> dict[str, Column]:
        return {
            f"n_words < {self.min_words}": counts["n_words"] < self.min_words,
            f"repeated_word_share > {self.max_repeat_percent / 100}": (
                100 * counts["n_repeat_words"]
                > self.max_repeat_percent * counts["n_words"]
            ),
        }

    def rejected_by(self, counts: Column) -> Column:
        """Return the description of the first rule that matches a struct of text counts, or null."""
        feature_cols = features(counts)
        branches = list(self._fixed_rules(counts).items())
        for rule in self.rules:
            predicate = reduce(
                operator.and_,
                (
                    condition.holds(feature_cols[condition.feature])
                    for condition in rule
                ),
            )
            branches.append((" AND ".join(map(str, rule)), predicate))
        return reduce(
            lambda case_expr, branch: case_expr.when(branch[1], branch[0]), branches, F
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``rejected_by`` per row."""
        counts = col("counts")
        return docs.select(document_id(), text_counts().alias("counts")).select(
            "doc_id",
            "counts.*",
            reduce(operator.or_, self._fixed_rules(counts).values()).alias(
                "base_failed"
            ),
            self.rejected_by(counts).isNull().alias("kept"),
            self.rejected_by(counts).alias("rejected_by"),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows that no rule rejects, without a shuffle."""
        docs_with_counts = docs.select(
            struct("*").alias("row"), text_counts().alias("counts")
        )
        return docs_with_counts.filter(self.rejected_by(col("counts")).isNull()).select(
            "row.*"
        )


def _coverage_mask(rule: Sequence[Condition], examples: np.ndarray) -> np.ndarray:
    return np.all(
        [
            condition.holds(examples[:, FEATURES.index(condition.feature)])
            for condition in rule
        ],
        axis=0,
    )


def _find_candidate_conditions(
    examples: np.ndarray, is_bad: np.ndarray
) -> list[Condition]:
    """Find the threshold with the highest information gain, if any, per feature and direction.

    Conditions are sorted by descending gain, with ties broken by the widest margin.
    """
    scores = {}
    for feature, values in zip(FEATURES, examples.T):
        unique_values, value_indices = np.unique(values, return_inverse=True)
        if len(unique_values) < 2 or not is_bad.any():
            continue
        n_bad_below = np.cumsum(np.bincount(value_indices, is_bad))[:-1]
        n_below = np.cumsum(np.bincount(value_indices))[:-1]
        split_counts = (n_bad_below, n_below), (
            is_bad.sum() - n_bad_below,
            len(values) - n_below,
        )
        for is_above, (n_bad, n_covered) in zip((False, True), split_counts):
            gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
            low, high = unique_values[gains.argmax() :][:2]
            if gains.max() > _MIN_INFO_GAIN:
                condition = Condition(feature, is_above, float(low + high) / 2)
                scores[condition] = gains.max(), (high - low) / values.std()
    return sorted(scores, key=scores.get, reverse=True)


def _grow_rule(
    seed_condition: Condition, examples: np.ndarray, is_bad: np.ndarray
) -> Rule:
    """Greedily add conditions until none yields information gain or the size limit is reached."""
    rule = (seed_condition,)
    while len(rule) < _MAX_CONDITIONS:
        covered = _coverage_mask(rule, examples)
        if not (
            candidates := _find_candidate_conditions(examples[covered], is_bad[covered])
        ):
            break
        rule += (candidates[0],)
    return rule


def _prune_rule(rule: Rule, examples: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Drop trailing conditions if doing so reduces errors on held-out examples.

    Ties keep the longer rule, since its conditions were added to avoid false positives.
    """
    prefixes = [rule[:length] for length in range(len(rule), 0, -1)]
    best_prefix = min(
        prefixes,
        key=lambda prefix: np.count_nonzero(_coverage_mask(prefix, examples) != is_bad),
    )
    # Deduplicate by feature and direction, keeping the last bound because it is the tightest.
    return tuple(
        {
            (condition.feature, condition.is_above): condition
            for condition in best_prefix
        }.values()
    )


def _score_rule(rule: Rule, examples: np.ndarray, is_bad: np.ndarray) -> float:
    """Return true positives discounted for false positives. Each condition adds one false positive."""
    covered = _coverage_mask(rule, examples)
    n_true_positives = is_bad[covered].sum()
    return (
        n_true_positives
        * (n_true_positives / (covered.sum() + len(rule))) ** _FALSE_POSITIVE_COST
    )


def cover(
    examples: np.ndarray, is_bad: np.ndarray, min_precision: float, min_support: int
) -> tuple[Rule, ...]:
    """Learn rules by sequential covering, fitting each on the examples not yet covered.

    Each iteration grows and prunes a rule from every candidate seed condition and keeps the best.
    """
    rules = []
    while True:
        prune_mask = np.zeros(len(is_bad), bool)
        for label in (False, True):
            prune_mask[
                np.flatnonzero(is_bad == label)[_PRUNING_PERIOD - 1 :: _PRUNING_PERIOD]
            ] = True
        grow_set, prune_set = (
            (examples[mask], is_bad[mask]) for mask in (~prune_mask, prune_mask)
        )
        candidates = [
            _prune_rule(_grow_rule(condition, *grow_set), *prune_set)
            for condition in _find_candidate_conditions(*grow_set)
        ]
        if not candidates:
            return tuple(rules)
        rule = max(
            candidates, key=lambda candidate: _score_rule(candidate, examples, is_bad)
        )
        covered = _coverage_mask(rule, examples)
        if is_bad[covered].sum() < max(min_support, min_precision * covered.sum()):
            return tuple(rules)
        rules.append(rule)
        examples, is_bad = examples[~covered], is_bad[~covered]


def learn_decision_list(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn a decision list that rejects documents whose ``quality`` in ``labels`` is 0.

    Rules are fitted on up to ``max_examples`` labels, sampled by hash. Training stops at the first
    rule that covers fewer than ``min_support`` bad examples or falls below ``min_precision``. Labels
    with a null value or no matching document are ignored, and multiple labels for one document count
    as separate examples. If either class is missing, only the fixed rules apply.
    """
    check_count("max_examples", max_examples)
    check_count("min_support", min_support)
    check_fraction("min_precision", min_precision)
    sample = bounded_sample(quality_labels(labels), max_examples)
    examples = collect_features(docs, sample["doc_id"].to_numpy())
    is_matched = ~np.isnan(examples[:, 0])
    is_bad = ~sample["is_good"].to_numpy()
    return DecisionList(
        cover(examples[is_matched], is_bad[is_matched], min_precision, min_support)
    )
