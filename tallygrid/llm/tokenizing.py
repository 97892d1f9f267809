"""Executor-side tokenization using a Hugging Face ``tokenizers`` file."""

import math
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tallygrid.filesystem import HadoopPath
from tallygrid.llm.arrays import lengths_to_offsets, split_words
from tallygrid.llm.corpus import total_text_bytes
from tallygrid.llm.settings import BLOCK_BYTES
from tallygrid.settings import Setting

# A tokenizer is assumed to ignore whitespace if this encodes the same whole and word by word.
_PROBE = " It's  a\ttest,\r\n\n12 Über\x0b-\x0cof the New York kind. "

# Uncached words are joined with this separator and encoded in batches, which is faster.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 256

# Limit the cache by bytes, not entries: in scripts without spaces, a word can be a whole paragraph.
_MOST_REMEMBERED_BYTES = 48 * 2**20


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast the tokenizer in a file so that each Python worker loads it once per stage.

    A discarded tokenizer leaks a few megabytes of cache, so loading one per task would add up.
    """
    tokenizer_json = HadoopPath(spark, tokenizer_file).read_text()
    return spark.sparkContext.broadcast(Tokenizer.from_str(tokenizer_json))


def tokenizer_tasks(docs: DataFrame, task_bytes: Setting) -> int:
    """Return the task count, favoring large tasks but using every core if there is enough text."""
    spark = docs.sparkSession
    n_bytes = total_text_bytes(docs)
    min_tasks = min(
        spark.sparkContext.defaultParallelism, n_bytes // BLOCK_BYTES.get(spark)
    )
    return max(1, min_tasks, math.ceil(n_bytes / task_bytes.get(spark)))


def _flatten_with_lengths(
    id_lists: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, lengths.sum()), lengths


class Encoder:
    """Encodes full texts without padding or added special tokens, appending ``end_id`` to each.

    If the tokenizer ignores whitespace, each distinct word is encoded once and cached, which
    produces the same ids several times faster. Otherwise, each text is encoded as a whole.
    When the cache is full, words with no cache hit since the previous eviction are evicted.
    """

    def __init__(self, tokenizer: str | Tokenizer, end_id: int) -> None:
        """Accept tokenizer JSON or a tokenizer, disabling its padding and truncation in place."""
        is_loaded = isinstance(tokenizer, Tokenizer)
        self._tokenizer = tokenizer if is_loaded else Tokenizer.from_str(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._separator = self._ids(_SEPARATOR)
        per_word_ids = [token for word in _PROBE.split() for token in self._ids(word)]
        self._goes_by_words = per_word_ids == self._ids(_PROBE)
        self._known = self._with_ids(pa.array([], pa.binary()))
        self._came_again = np.zeros(0, bool)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _one_by_one(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_with_lengths(
            [self._ids(text.decode(errors="replace")) for text in texts]
        )

    def _together(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call, or individually if the separator id cannot delimit them."""
        text = f" {_SEPARATOR} ".encode().join([*words, b""]).decode(errors="replace")
        ids = np.array(self._ids(text), np.uint32)
        word_ends = (
            np.flatnonzero(ids == self._separator[0])
            if len(self._separator) == 1
            else []
        )
        if len(word_ends) != len(words):
            return self._one_by_one(words)
        return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1

    def _with_ids(self, words: pa.Array) -> pa.Table:
        """Encode words in batches and return a table with ``word`` and ``ids`` columns."""
        encoded = [_flatten_with_lengths([])] + [
            self._together(
                words[start : start + _WORDS_PER_CALL].to_numpy(zero_copy_only=False)
            )
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded))
        return pa.table(
            {
                "word": words,
                "ids": pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids),
            }
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return ids for distinct words, appending misses as a chunk to avoid copying the cache."""
        while self._known.nbytes > _MOST_REMEMBERED_BYTES:
            self._known = self._known.filter(self._came_again)
            self._came_again = np.zeros(len(self._known), bool)
        matches = pc.index_in(self._known["word"], value_set=words)
        is_hit = matches.is_valid()
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = self._with_ids(words.take(miss_indices))
        ids = pa.concat_arrays(
            self._known["ids"].filter(is_hit).chunks + new_entries["ids"].chunks
        )
        positions = np.empty(len(words), np.int64)
        positions[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))

        if len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])
        self._came_again = np.pad(
            self._came_again | is_hit.to_numpy(), (0, len(new_entries))
        )
        return ids.take(positions)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into a flat id array and per-text lengths, including the end id."""
        if self._goes_by_words:
            words, word_counts = split_words(texts)
            per_word_ids = self._look_up(words.dictionary).take(words.indices)
            ids = per_word_ids.flatten().to_numpy()
            lengths = np.diff(
                per_word_ids.offsets.to_numpy()[lengths_to_offsets(word_counts)]
            ).astype(np.int64)
        else:
            ids, lengths = self._one_by_one(texts.to_pylist())
        return (
            np.insert(ids, lengths_to_offsets(lengths)[1:], self._end_id),
            lengths + 1,
        )
