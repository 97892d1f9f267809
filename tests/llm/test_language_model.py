"""Tests for the backoff automaton: parity with the reference n-gram model, and score quality."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tallygrid.llm.language_model import save_model, score_documents, score_with_model
from tests.comparison import rows
from tests.llm.brute_force import NgramModel
from tests.llm.corpora import documents


def generate_markov_texts(n_texts: int) -> list[str]:
    """Generate texts from a Markov chain in which each word has two likely successors."""
    rng, texts = random.Random(0), []
    for _ in range(n_texts):
        words = [rng.randrange(12)]
        for _ in range(rng.randrange(300)):
            words.append((words[-1] + rng.choice([1] * 9 + [2] * 9 + [7])) % 12)
        texts.append(" ".join(f"w{word}" for word in words))
    return texts


def test_probabilities_sum_to_one_for_any_context():
    model = NgramModel(generate_markov_texts(5), order=3)
    tokens = [*(f"w{i}" for i in range(12)), " end", "unknown"]
    for context in [
        (" start", " start"),
        ("w0", "w1"),
        ("w0", "w0"),
        ("w3", "unknown"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "discount"), [(1, 0.75), (2, 1), (5, 0.4)])
def test_automaton_scores_match_recursive_reference(
    tight, side_by_side, order, discount
):
    def check(order, discount):
        texts = [*generate_markov_texts(30), "w1 never w2 w11 seen", None]
        scores = score_documents(
            documents(tight, texts), col("doc_id") < 20, order, discount
        )
        model = NgramModel(texts[:20], order, discount)
        expected = [model.score(text, order) for text in texts]
        assert [
            row.score for row in scores.orderBy("doc_id").collect()
        ] == pytest.approx(expected)

    side_by_side(check)


@pytest.mark.parametrize(("order", "n_training"), [(1, 20), (3, 20), (2, 0)])
def test_saved_model_scores_new_texts(
    tight, side_by_side, tmp_path_factory, order, n_training
):
    root = tmp_path_factory.mktemp("models")

    def check(order, n_training):
        model_dir = str(root / f"order {order}")
        texts = [*generate_markov_texts(30), "w1 never w2 seen", "", None]
        save_model(
            documents(tight, texts).filter(col("doc_id") < n_training), model_dir, order
        )
        scores = score_with_model(documents(tight, texts[15:]), model_dir, discount=0.5)
        model = NgramModel(texts[:n_training], order, 0.5)
        expected = [model.score(text, order) for text in texts[15:]]
        assert [
            row.score for row in scores.orderBy("doc_id").collect()
        ] == pytest.approx(expected)
        assert score_with_model(documents(tight, texts).limit(0), model_dir).isEmpty()

    side_by_side(check)


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(roomy):
    *training, held_out = sorted(generate_markov_texts(21), key=len)
    texts = [held_out, " ".join(reversed(held_out.split())), *training]
    scores = score_documents(documents(roomy, texts), col("doc_id") > 1)
    forward, backward = scores.orderBy("doc_id").take(2)
    assert backward.score < forward.base_score < forward.score
    assert forward.perplexity < 3 < backward.perplexity


def test_all_tokens_are_unknown_without_training_rows(roomy):
    scores = score_documents(documents(roomy, ["a b"]), lit(None).cast("boolean"))
    assert rows(scores) == [(0, True, 3, 0, 0, 0, 0, 1)]
