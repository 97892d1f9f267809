"""Tests that quality models behave identically after a JSON round trip."""

import pytest

from tallygrid.llm.quality_ranking import Ranker, fit_ranker
from tallygrid.llm.quality_rules import Condition, DecisionList
from tallygrid.parameters import ParameterError
from tests.comparison import frame, rows
from tests.llm.corpora import documents, generate_text, shouted

HIGH_CAPS_SHORT_CONDITIONS = (
    Condition("capital_share", True, 1 / 3),
    Condition("n_words", False, 200.5),
)


@pytest.mark.parametrize(
    "rules", [DecisionList(), DecisionList((HIGH_CAPS_SHORT_CONDITIONS,), min_words=7)]
)
def test_decision_list_json_round_trip(rules):
    assert DecisionList.from_json(rules.to_json()) == rules


def test_from_json_rejects_unknown_feature():
    edited_json = (
        DecisionList((HIGH_CAPS_SHORT_CONDITIONS,))
        .to_json()
        .replace("capital_share", "capitals")
    )
    with pytest.raises(ParameterError, match="capitals"):
        DecisionList.from_json(edited_json)


@pytest.mark.parametrize(
    "pairs", [[(0, 2), (1, 2)], []], ids=["fitted", "without pairs"]
)
def test_ranker_json_round_trip_preserves_strengths(roomy, pairs):
    docs = documents(
        roomy, [generate_text(0, 80), generate_text(1, 120), shouted(100), None]
    )
    ranker = fit_ranker(docs, frame(roomy, "winner_id long, loser_id long", pairs))
    assert rows(Ranker.from_json(ranker.to_json()).rank(docs)) == rows(
        ranker.rank(docs)
    )
