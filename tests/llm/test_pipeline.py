"""Integration tests that validate each pipeline stage on the previous stage's output."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tallygrid.llm.decontamination import contamination_report
from tallygrid.llm.queries import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpora import generate_text, read_rows, shouted, with_symbols
from tests.llm.expectations import assert_packed, to_tuples


@pytest.fixture(scope="module")
def tables(roomy, odd_folder) -> list:
    """Run the pipeline on the edge-case corpus; return each stage's input and the final output."""
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, folder):
            stage_inputs.append(docs.toArrow())
            return stage(spark, docs, folder)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run(roomy, odd_folder).toArrow()
    return [*stage_inputs, result]


def get_stage_input_output(tables: list, stage: int) -> tuple[list, list]:
    return to_tuples(tables[stage], "doc_id", "text"), to_tuples(
        tables[stage + 1], "doc_id", "text"
    )


def test_filter_stages_preserve_all_columns(tables):
    for table in tables[1:-1]:
        assert table.schema == tables[0].schema
        assert set(to_tuples(table, "source", "row", "cut")) == {("hot", "row", "cut")}
        assert all(
            n_chars == len(text)
            for n_chars, text in to_tuples(table, "n_chars", "text")
        )


def test_quality_filter_drops_low_quality_and_keeps_clean_text(tables):
    retained = {text for _, text in get_stage_input_output(tables, 0)[1]}
    assert retained >= {generate_text(seed, 60 + 9 * seed) for seed in range(30)}
    assert retained.isdisjoint(
        {None, "", "one", "tick tock " * 400, shouted(200), with_symbols(200)}
    )


def test_near_dedup_keeps_one_row_per_group(tables):
    before, after = get_stage_input_output(tables, 1)
    groups = brute_force.near_duplicate_components(
        (brute_force.simhash(text) for _, text in before), 2
    )
    first_by_group = {}
    for doc in sorted(before, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        first_by_group.setdefault(groups[brute_force.simhash(doc[1])], doc)
    assert Counter(after) == Counter(first_by_group.values()) and len(after) < len(
        before
    )


def test_substring_dedup_removes_repeated_spans(tables):
    before, after = get_stage_input_output(tables, 2)
    masks = brute_force.repeated_window_masks(
        [text.encode() for _, text in before], 256
    )
    expected = []
    for (doc_id, text), mask in zip(before, masks):
        segments = (
            text.encode()[slice(*match.span())] for match in re.finditer(b"\0+", mask)
        )
        expected.append(
            (doc_id, "".join(segment.decode(errors="ignore") for segment in segments))
        )
    assert (
        Counter(after) == Counter(doc for doc in expected if doc[1]) != Counter(before)
    )


def test_decontamination_drops_contaminated_documents(tables, odd_folder):
    before, after = get_stage_input_output(tables, 3)
    items = [text for (text,) in read_rows(odd_folder, "benchmark", "text")]
    clean = [
        doc
        for doc in before
        if all(brute_force.containment(i, doc[1]) < 0.8 for i in items)
    ]
    assert Counter(after) == Counter(clean) and len(after) < len(before)


def test_remaining_documents_are_packed(tables):
    assert_packed(tables[-1], to_tuples(tables[-2], "doc_id", "text"))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_null_text_and_empty_input(roomy, odd_folder, side_by_side, name):
    def check(name):
        stage = dict(corpus_pipeline.STAGES)[name]
        docs = read_corpus_table(roomy, odd_folder)
        expected_count = {"quality_rules": 0, "simhash_near_dedup": 1}.get(name, 2)
        assert (
            stage(roomy, docs.filter("text IS NULL"), odd_folder).count()
            == expected_count
        )
        assert stage(roomy, docs.limit(0), odd_folder).count() == 0

    side_by_side(check)


def test_decontamination_runs_no_python_on_executors(roomy, odd_folder, monkeypatch):
    monkeypatch.setattr(roomy.sparkContext, "pythonExec", "no-such-python")
    docs = read_corpus_table(roomy, odd_folder)
    benchmark = read_corpus_table(roomy, odd_folder, "benchmark")
    assert contamination_report(docs, benchmark).filter("contaminated").count() == 3
