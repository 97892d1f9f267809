"""Tests for suffix array construction, path compaction and repeated span removal."""

import random
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, collect_list

from tallygrid.llm import substring_dedup
from tallygrid.llm.difference_cover import suffix_array
from tallygrid.llm.spans import span_removal_report, remove_spans
from tallygrid.llm.suffix_dedup import repeated_byte_spans
from tallygrid.parameters import ParameterError
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.corpora import documents


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80), st.sampled_from([1, 2**29]))
def test_suffix_array_matches_naive_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@pytest.mark.parametrize(
    ("unit", "length"), [("bytes", 2), ("bytes", 13), ("words", 1), ("words", 12)]
)
def test_dedup_matches_brute_force_on_small_alphabet(tight, side_by_side, unit, length):
    def check(unit, length):
        rng = random.Random(length)
        alphabet = "ab" if length > 2 else "abcdefghijklmnopqrstuvwxyz"
        sizes = [rng.randrange(2 * length**2) for _ in range(40)]
        texts = ["".join(rng.choices(alphabet, k=size)) for size in sizes]
        if unit == "bytes":
            docs = documents(tight, texts)
            spans = repeated_byte_spans(docs, length)
        else:
            docs = documents(tight, map(" ".join, texts))
            spans = substring_dedup.repeated_word_spans(docs, length)
        deduped = [
            text.decode()
            for _, text in rows(
                span_removal_report(docs, spans).select("doc_id", "kept")
            )
        ]
        for text, actual, mask in zip(
            texts, deduped, brute_force.repeated_window_masks(texts, length)
        ):
            assert actual.replace(" ", "") == "".join(
                compress(text, (not flag for flag in mask))
            )

    side_by_side(check)


def test_paths_are_maximal_and_split_only_at_branch_points(roomy):
    words = [f"w{i}" for i in range(300)]
    texts = [["first", *words], ["and", "second", *words, "end"], words[200:]]
    paths = substring_dedup.repeated_paths(documents(roomy, map(" ".join, texts)), k=10)
    spans_by_path = paths.groupBy("path").agg(
        collect_list(array("row_id", "start", "end"))
    )
    assert sorted(sorted(spans) for _, spans in spans_by_path.collect()) == [
        [[0, 1, 210], [1, 2, 211]],
        [[0, 201, 301], [1, 202, 302], [2, 0, 100]],
    ]


def test_edge_hash_collisions_are_resolved_by_source_words(roomy, monkeypatch):
    def hash_by_first_word(words, k):
        return words[: len(words) - k + 1]

    monkeypatch.setattr(substring_dedup, "gram_hashes", hash_by_first_word)
    texts = [f"start{n // 2} a b c d e f g {'same' if n < 2 else n}" for n in range(20)]
    spans = substring_dedup.repeated_word_spans(documents(roomy, texts), min_words=9)
    assert rows(spans.select("row_id")) == [(0,), (1,)]


def test_span_removal_respects_utf8_boundaries_and_preserves_other_columns(roomy):
    # The two umlauts share their first UTF-8 byte, so the repeated span ends mid-character.
    texts = ["1:repeatedä!", "2;repeatedö?", "repeated", None, ""]
    docs = documents(roomy, texts).selectExpr("*", "7 AS n_chars", "map(1, 2) AS cut")
    assert rows(remove_spans(docs, repeated_byte_spans(docs, 8))) == [
        (0, "1:!", 3, {1: 2}),
        (1, "2;?", 3, {1: 2}),
        (3, None, 7, {1: 2}),
        (4, "", 7, {1: 2}),
    ]


def test_rejects_window_length_below_minimum(roomy):
    for find_spans, length in [
        (repeated_byte_spans, 1),
        (substring_dedup.repeated_word_spans, 0),
    ]:
        with pytest.raises(ParameterError):
            find_spans(documents(roomy, []), length)
