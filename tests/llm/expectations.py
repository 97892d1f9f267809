"""Brute-force result checks for the text queries, each named after the query it validates."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import compress

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import read_rows


def to_tuples(result: pa.Table, *columns: str) -> list[tuple]:
    return list(
        zip(*(result[name].to_pylist() for name in columns or result.column_names))
    )


def _assert_rows(result: pa.Table, schema: str, expected: Iterable[tuple]) -> None:
    """Assert that the columns in `schema` have the expected types and rows, ignoring row order."""
    types = dict(field.split() for field in schema.split(", "))
    assert {name: str(result[name].type) for name in types} == types
    assert Counter(to_tuples(result, *types)) == Counter(expected)


def _documents(folder: str) -> list[tuple]:
    return read_rows(folder, "documents", "doc_id", "text")


def _labels(folder: str) -> dict[int, int]:
    return dict(
        row
        for row in read_rows(folder, "labels", "doc_id", "quality")
        if None not in row
    )


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _crc32(ids: tuple[int, ...]) -> int:
    return zlib.crc32(brute_force.as_bytes(ids))


def language_model_scores(result: pa.Table, folder: str) -> None:
    docs = [
        (doc_id, brute_force.assign_fold(doc_id, 5) == 1, text)
        for doc_id, text in _documents(folder)
    ]
    model = brute_force.NgramModel(
        (text for _, held_out, text in docs if not held_out), order=3
    )
    counts, scores = [], defaultdict(list)
    for doc_id, held_out, text in docs:
        in_vocab = [ngram[-1:] in model.counts for ngram in model.grams(text)]
        counts.append(
            (doc_id, held_out, len(in_vocab), sum(in_vocab), model.totals[()])
        )
        scores[doc_id].append(
            pytest.approx((model.score(text, 1), model.score(text, 3)), rel=1e-9)
        )
    schema = (
        "doc_id int64, held_out bool, n_tokens int64, n_known int64, train_tokens int64"
    )
    _assert_rows(result, schema, counts)
    for doc_id, base_score, score in to_tuples(result, "doc_id", "base_score", "score"):
        assert (base_score, score) in scores[doc_id]


def repeated_bytes_removed(result: pa.Table, folder: str) -> None:
    docs = [(doc_id, (text or "").encode()) for doc_id, text in _documents(folder)]
    masks = brute_force.repeated_window_masks([text for _, text in docs], 400)
    expected = []
    for (doc_id, text), mask in zip(docs, masks):
        deduped = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        n_spans = len(re.findall(b"\1+", mask))
        expected.append((doc_id, len(text), sum(mask), n_spans, _sha256(deduped)))
    schema = "doc_id int64, n_bytes int64, n_removed int64, n_spans int64, kept_sha256 string"
    _assert_rows(result, schema, expected)


def repeated_words_removed(result: pa.Table, folder: str) -> None:
    docs = [
        (doc_id, tuple(brute_force.words(text))) for doc_id, text in _documents(folder)
    ]
    masks = brute_force.repeated_window_masks([words for _, words in docs], 35)
    expected = []
    for (doc_id, words), mask in zip(docs, masks):
        deduped = " ".join(compress(words, (not is_repeated for is_repeated in mask)))
        expected.append((doc_id, len(words), sum(mask), _sha256(deduped.encode())))
    schema = "doc_id int64, n_words int64, n_removed int64, kept_sha256 string"
    _assert_rows(result, schema, expected)


def quality_verdicts(result: pa.Table, folder: str) -> None:
    expected = []
    for doc_id, text in _documents(folder):
        words = tuple(brute_force.words(text))
        lines = [line for line in (text or "").split("\n") if brute_force.words(line)]
        n_repeats = sum(brute_force.repeated_window_masks([words], 3)[0])
        counts = (
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
        )
        failed = len(words) < 50 or 100 * n_repeats > 50 * len(words)
        expected.append(
            (doc_id, *counts, len(lines) - len(set(lines)), n_repeats, failed)
        )
    schema = (
        "doc_id int64, n_words int64, word_chars int64, n_symbols int64, n_dup_lines int64, "
        "n_repeat_words int64, base_failed bool"
    )
    _assert_rows(result, schema, expected)
    labels = _labels(folder)
    verdicts = to_tuples(result, "doc_id", "base_failed", "kept")
    assert not any(failed and kept for _, failed, kept in verdicts)
    matches = [
        kept == labels[i] for i, failed, kept in verdicts if i in labels and not failed
    ]
    assert sum(matches) >= 0.98 * len(matches)


def quality_scores(result: pa.Table, folder: str) -> None:
    expected = [
        (doc_id, brute_force.assign_fold(doc_id, 4) == 2)
        for doc_id, _ in _documents(folder)
    ]
    _assert_rows(result, "doc_id int64, held_out bool", expected)
    labels = _labels(folder)
    matches_by_label = defaultdict(list)
    for doc_id, held_out, score, predicted in to_tuples(result):
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
        if held_out and doc_id in labels:
            matches_by_label[labels[doc_id]].append(predicted == labels[doc_id])
    assert all(
        sum(matches) >= 0.85 * len(matches) for matches in matches_by_label.values()
    )


def simhash_groups(result: pa.Table, folder: str) -> None:
    docs = [(doc_id, brute_force.simhash(text)) for doc_id, text in _documents(folder)]
    groups = brute_force.near_duplicate_components(
        (fingerprint for _, fingerprint in docs), radius=2
    )
    min_id_by_group = {}
    for doc_id, fingerprint in sorted(doc for doc in docs if doc[0] is not None):
        min_id_by_group.setdefault(groups[fingerprint], doc_id)
    expected = [
        (doc_id, f"{fp:016x}", min_id_by_group.get(groups[fp])) for doc_id, fp in docs
    ]
    _assert_rows(
        result, "doc_id int64, fingerprint string, component_id int64", expected
    )


def benchmark_contamination(result: pa.Table, folder: str) -> None:
    items = read_rows(folder, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in _documents(folder):
        overlaps = [
            (item_id, brute_force.containment(item, text)) for item_id, item in items
        ]
        hits = [overlap for overlap in overlaps if overlap[1] >= 0.8]
        best = min(
            hits,
            key=lambda hit: (-hit[1], hit[0] is None, hit[0]),
            default=(None, None),
        )
        expected.append((doc_id, bool(hits), len(hits), *best))
    schema = "doc_id int64, contaminated bool, n_items int64, item_id int64, containment double"
    _assert_rows(result, schema, expected)


def token_file_contents(result: pa.Table, folder: str) -> None:
    encoded = [
        (doc_id, (*brute_force.token_ids(text), 1))
        for doc_id, text in _documents(folder)
    ]
    expected = [(doc_id, len(ids), _crc32(ids)) for doc_id, ids in encoded]
    _assert_rows(result, "doc_id int64, n_tokens int64, ids_crc32 int64", expected)
    expected_start, prev_id = 0, -math.inf
    for start, doc_id, n_tokens in to_tuples(
        result.sort_by("start"), "start", "doc_id", "n_tokens"
    ):
        doc_id = math.inf if doc_id is None else doc_id
        assert start == expected_start and doc_id >= prev_id
        expected_start, prev_id = start + n_tokens, doc_id


def assert_packed(result: pa.Table, docs: Iterable[tuple]) -> None:
    expected = []
    for doc_id, text in docs:
        ids = (*brute_force.token_ids(text), 0)
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), _crc32(chunk)))
    schema = "doc_id int64, piece int32, start int64, length int64, ids_crc32 int64"
    _assert_rows(result, schema, expected)
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        to_tuples(result, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 2048
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 2048 + 4


def packed_pieces(result: pa.Table, folder: str) -> None:
    assert_packed(result, _documents(folder))


def archived_pages(result: pa.Table, folder: str) -> None:
    source_rows = read_rows(folder, "pages", "page_id", "html")
    pages = [(page_id, (html or "").encode()) for page_id, html in source_rows]
    max_ids = {
        payload: i
        for i, payload in sorted(page for page in pages if page[0] is not None)
    }
    expected = []
    for page_id, payload in pages:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        canonical_id = max_ids.get(payload)
        record_fields = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    schema = (
        "page_id int64, payload_bytes int64, payload_digest string, record_type string, "
        "refers_to int64"
    )
    _assert_rows(result, schema, expected)
