"""Tests for the memory usage of tokenization tasks. All texts are synthetic."""

import os
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow as pa
import pytest

from tallygrid.llm import token_store, tokenizing
from tallygrid.llm.arrays import text_blocks
from tallygrid.llm.queries import default_tokenizer
from tallygrid.llm.settings import BLOCK_BYTES
from tallygrid.llm.tokenizing import Encoder, broadcast_tokenizer
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text

MEMORY_BYTES = 20_000


@pytest.fixture
def encoder(monkeypatch) -> Encoder:
    monkeypatch.setitem(vars(tokenizing), "_MOST_REMEMBERED_BYTES", MEMORY_BYTES)
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    return Encoder(vocabulary, end_id=1)


def make_long_word(seed: int) -> str:
    return "".join(generate_text(seed, 100).split())


def assert_encodes(encoder: Encoder, text: str) -> None:
    ids, lengths = encoder.encode(pa.array([text.encode()]))
    assert ids.tolist() == [*brute_force.token_ids(text), 1] and lengths.tolist() == [
        len(ids)
    ]


def test_cache_stays_within_memory_limit_with_long_words(encoder):
    baseline_bytes = pa.total_allocated_bytes()
    for seed in range(200):
        assert_encodes(encoder, make_long_word(seed))
        assert_encodes(encoder, "")
    assert pa.total_allocated_bytes() - baseline_bytes < MEMORY_BYTES


def test_cache_retains_frequent_word_and_evicts_rare_words(encoder):
    with patch.object(encoder, "_together", wraps=encoder._together) as encode_spy:
        for seed in [*range(40), 0]:
            assert_encodes(encoder, f"{make_long_word(seed)} frequent")
    encoded = [word for call in encode_spy.call_args_list for word in call.args[0]]
    assert (
        encoded.count(b"frequent") == 1
        and encoded.count(make_long_word(0).encode()) == 2
    )


def test_tasks_on_same_worker_share_one_tokenizer(spark):
    vocabulary = broadcast_tokenizer(spark, default_tokenizer())

    def get_pid_and_tokenizer_id(_):
        tokenizer = Encoder(vocabulary.value, end_id=1)._tokenizer
        return os.getpid(), vars(tokenizer).setdefault("mark", uuid4().hex)

    n_tasks = 3 * spark.sparkContext.defaultParallelism
    pairs = (
        spark.sparkContext.range(n_tasks, numSlices=n_tasks)
        .map(get_pid_and_tokenizer_id)
        .collect()
    )
    assert len(set(pairs)) == len({pid for pid, _ in pairs})


def test_token_writer_receives_block_sized_batches(spark, tmp_path, monkeypatch):
    def checked_text_blocks(batches, n_bytes):
        batches = list(batches)
        assert all(batch.nbytes < 2 * n_bytes for batch in batches)
        return text_blocks(batches, n_bytes)

    monkeypatch.setattr(token_store, "text_blocks", checked_text_blocks)
    monkeypatch.setattr(token_store, "tokenizer_tasks", lambda docs, task_bytes: 2)
    session = spark.newSession()
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(BLOCK_BYTES.key, 4_000)
    session.conf.set(batch_bytes_key, "32m")
    texts = [generate_text(seed, 100) for seed in range(60)]
    store = token_store.TokenStore(session, str(tmp_path / "tokens"))
    store.write(documents(session, texts), default_tokenizer(), end_id=1)

    expected = [
        brute_force.as_bytes([*brute_force.token_ids(text), 1]) for text in texts
    ]
    assert rows(store.documents().select("doc_id", "ids")) == list(enumerate(expected))
    assert session.conf.get(batch_bytes_key) == "32m"
