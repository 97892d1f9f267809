"""Tests for training decision lists and rankers. All labels and preference pairs are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, desc, expr

from tallygrid.llm.quality_ranking import classify_quality, fit_ranker
from tallygrid.llm.quality_rules import (
    Condition,
    DecisionList,
    cover,
    learn_decision_list,
)
from tallygrid.llm.queries import read_corpus_table
from tallygrid.llm.text_statistics import FEATURES, bounded_sample
from tests.comparison import frame, rows
from tests.llm.corpora import documents, generate_text, shouted, with_symbols


def test_sequential_covering_learns_conjunction_and_threshold_with_label_noise():
    rng = np.random.default_rng(0)
    examples = rng.random((6000, len(FEATURES)))
    is_bad = (examples[:, 1] > 0.6) & (examples[:, 2] <= 0.3) | (examples[:, 5] > 0.8)
    rules = cover(
        examples, is_bad ^ (rng.random(6000) < 0.03), min_precision=0.8, min_support=20
    )
    conditions = [
        {(c.feature, c.is_above, round(c.threshold, 1)) for c in rule} for rule in rules
    ]
    assert len(conditions) == 2
    assert conditions[0] >= {(FEATURES[5], True, 0.8)}
    assert conditions[1] >= {(FEATURES[1], True, 0.6), (FEATURES[2], False, 0.3)}


@pytest.mark.parametrize("bad_share", [0, 0.2, 1])
def test_uninformative_labels_produce_no_rules(bad_share):
    rng = np.random.default_rng(1)
    examples = rng.random((2000, len(FEATURES)))
    is_bad = rng.random(2000) < bad_share
    assert cover(examples, is_bad, min_precision=0.8, min_support=3) == ()


def test_first_matching_rule_sets_rejection_reason(roomy):
    high_caps = Condition("capital_share", is_above=True, threshold=0.3)
    high_symbols = Condition("symbols_per_word", is_above=True, threshold=1)
    texts = [
        generate_text(0, 80),
        with_symbols(0),
        with_symbols(0).upper(),
        "SHORT",
        "again " * 50,
    ]
    verdicts = DecisionList(((high_caps,), (high_symbols,))).judge(
        documents(roomy, texts)
    )
    assert [row.rejected_by for row in verdicts.orderBy("doc_id").collect()] == [
        None,
        "symbols_per_word > 1",
        "capital_share > 0.3",
        "n_words < 50",
        "repeated_word_share > 0.5",
    ]


def test_learned_rules_generalize_to_held_out_labels(roomy, sample_folder):
    docs = read_corpus_table(roomy, sample_folder)
    labels = read_corpus_table(roomy, sample_folder, "labels")
    verdicts = learn_decision_list(docs, labels.filter("doc_id % 3 > 0")).judge(docs)
    held_out = verdicts.filter("NOT base_failed").join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    (_, false_positive_rate), (_, recall) = rows(
        held_out.groupBy("quality").agg(avg(expr("int(kept)")))
    )
    assert false_positive_rate <= 0.15 and recall >= 0.99


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(roomy):
    first, second = (bounded_sample(roomy.range(0, 5000, 1, n), 40) for n in (1, 7))
    assert first == second and first.num_rows == 40


def test_ranker_recovers_order_from_pairwise_preferences(roomy):
    texts = [generate_text(0, 80) + " #" * (4 * level) for level in range(12)]
    pairs = [(level, level + step) for level in range(9) for step in (1, 3)] + [
        (None, 1),
        (0, 99),
    ]
    docs = documents(roomy, texts)
    ranked = fit_ranker(
        docs, frame(roomy, "winner_id long, loser_id long", pairs)
    ).rank(docs)
    assert [row.doc_id for row in ranked.orderBy(desc("strength")).collect()] == list(
        range(12)
    )


def test_quantile_threshold_controls_rejection_count(roomy):
    texts = [
        factory(seed)
        for seed in range(20)
        for factory in (lambda s: generate_text(s, 80), shouted)
    ]
    docs = documents(roomy, texts)
    labels = docs.filter("doc_id < 20").selectExpr(
        "doc_id", "1 - doc_id % 2 AS quality"
    )

    def get_rejected_ids(labels, **options):
        scores = classify_quality(docs, labels, **options)
        return {row.doc_id for row in scores.filter("predicted = 0").collect()}

    assert get_rejected_ids(labels) == set(range(1, 40, 2))
    assert (
        9 <= len(bottom_quartile := get_rejected_ids(labels, reject_share=0.25)) <= 11
    )
    assert all(doc_id % 2 for doc_id in bottom_quartile)
    assert get_rejected_ids(labels.limit(0)) == set()
