"""Tests for tokenization with a word cache, directly addressable codes, token files and packing."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallygrid.llm.direct_codes import DirectCode, encode
from tallygrid.llm.packing import OpenBins, assemble_sequences, pack_documents
from tallygrid.llm.queries import default_tokenizer
from tallygrid.llm.token_store import TokenStore
from tallygrid.llm.tokenizing import Encoder
from tests.comparison import frame, rows
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x01\x1c\x85\xa0\u0301'sAİΣ.,1🙂",
    "<|endoftext|>",
    "'ll",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    vocabulary = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return Encoder(vocabulary, end_id=7), Tokenizer.from_str(vocabulary)


@settings(deadline=None)
@given(texts=TEXTS)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, lengths = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


@settings(deadline=None)
@given(
    st.integers(1, 1500),
    st.sampled_from([None, [32], [1, 30, 1], [8, 8, 8, 8]]),
    st.data(),
)
def test_direct_code_decodes_any_range(n_values, widths, data):
    rng = np.random.default_rng(n_values)
    values = rng.integers(0, 2**32, n_values) >> rng.integers(0, 33, n_values)
    code = DirectCode(
        pa.BufferReader(b"..." + encode(values, widths)).read_at, offset=3
    )
    start = data.draw(st.integers(0, n_values - 1))
    stop = data.draw(st.integers(start + 1, n_values))
    assert code.values(start, stop).tolist() == values[start:stop].tolist()


def test_direct_code_is_compact_and_point_lookup_reads_few_bytes():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 49_407)
    reader = pa.BufferReader(encode(values))
    read_sizes = []
    code = DirectCode(
        lambda size, offset: read_sizes.append(size) or reader.read_at(size, offset)
    )
    index = np.flatnonzero(values == 49_407)[-1]
    assert code.values(index, index + 1).tolist() == [49_407]
    assert sum(read_sizes) < 500 and reader.size() < len(
        encode(values, [8, 8])
    ) < 2 * len(values)


def test_token_lookup_works_after_store_is_moved(tight, tmp_path):
    texts = [generate_text(seed, 400) for seed in range(12)]
    store = TokenStore(tight, str(tmp_path / "written"))
    store.write(documents(tight, texts), default_tokenizer(), end_id=1)
    with pytest.raises(FileExistsError):
        store.write(documents(tight, texts), default_tokenizer(), end_id=1)
    moved_dir = (tmp_path / "written").rename(tmp_path / "50% moved")
    (moved_dir / "left-by-a-failed-task.dac").write_bytes(b"DAC1")

    ids = [token for text in texts for token in (*brute_force.token_ids(text), 1)]
    valid_positions = [*range(0, len(ids) - 1, 97), len(ids) - 1]
    positions = frame(
        tight, "position long", zip([*valid_positions, 0, -1, None, len(ids)])
    )
    result = TokenStore(tight, str(moved_dir)).tokens_at(positions)
    assert rows(result) == [(position, ids[position]) for position in valid_positions]


@given(st.lists(st.integers(1, 10)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_search(lengths, max_open):
    bins = OpenBins(10, max_open)
    free_by_bin = {}
    n_bins = 0
    for length in lengths:
        candidates = [
            bin_id for bin_id in reversed(free_by_bin) if free_by_bin[bin_id] >= length
        ]
        best_bin = min(candidates, key=free_by_bin.get, default=n_bins)
        free_space = free_by_bin.pop(best_bin, 10)
        n_bins = max(n_bins, best_bin + 1)
        assert bins.place(length) == (best_bin, 10 - free_space)
        if free_space > length:
            if len(free_by_bin) == max_open:
                del free_by_bin[min(reversed(free_by_bin), key=free_by_bin.get)]
            free_by_bin[best_bin] = free_space - length


def test_packing_preserves_documents_and_is_independent_of_partitioning(roomy):
    texts = [generate_text(seed, 1 + seed % 9) for seed in range(60)]
    docs = documents(roomy, texts)
    first, second = (
        rows(
            assemble_sequences(
                pack_documents(df, default_tokenizer(), 0, 64, max_open=4)
            )
        )
        for df in (docs, docs.repartition(3, "text"))
    )
    assert first == second
    assert sorted(doc_id for _, _, doc_ids, _ in first for doc_id in doc_ids) == list(
        range(60)
    )
    for _, ids, doc_ids, lengths in first:
        expected = [
            token for i in doc_ids for token in (*brute_force.token_ids(texts[i]), 0)
        ]
        assert (
            ids == brute_force.as_bytes(expected)
            and len(expected) == sum(lengths) <= 64
        )
