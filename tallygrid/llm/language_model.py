"""Score documents with an n-gram model, either trained on a subset of them or loaded from storage.

The model is unpruned and grows with the corpus, so it is never loaded onto a single machine.
Documents are encoded in blocks. One exchange per n-gram length gives each block the corpus-wide
statistics for its own n-grams, from which it builds and traverses the part of the backoff automaton
that its documents can reach. Words and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from tallygrid.llm.arrays import (
    hash_words,
    lengths_to_offsets,
    expand_spans,
    split_words,
    text_blocks,
)
from tallygrid.llm.automaton import END, START, iter_ngrams, build_smoothed_automaton
from tallygrid.llm.corpus import document_id, text_bytes
from tallygrid.llm.packed_totals import (
    Table,
    RowToTable,
    gather_totals,
    merge_by_key,
    pack,
    total_by_key,
    unpack,
    unpack_totals,
    unpack_table,
)
from tallygrid.llm.settings import BLOCK_BYTES
from tallygrid.llm.staging import stored, stored_step
from tallygrid.parameters import check_count, check_fraction
from tallygrid.plans.scratch import scratch_scope
from tallygrid.settings import shuffle_partitions
from tallygrid.sources.tables import literal_table

_BLOCK_SCHEMA = (
    "doc_ids array<long>, is_training array<boolean>, hash_gaps binary, rarities binary, "
    "tokens binary, n_bytes long, train_tokens long"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
_SUMMARY_SCHEMA = "ngram_order int, n_tokens long, n_words long, n_tables long"

# Additive smoothing for the unigram model, applied to every word and to one unknown-word entry.
_PSEUDO_COUNT = 0.5


def _encode_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a block of documents as one row containing its vocabulary and token ids.

    Frequent words are stored with smaller ids, which improves compression.
    """
    words, word_counts = split_words(
        pc.ascii_lower(texts["text"].cast(pa.binary()).view(pa.string()))
    )
    hashes = np.append(hash_words(words.dictionary), np.array([START, END], np.uint64))
    vocabulary, word_ids = np.unique(hashes, return_inverse=True)
    offsets = lengths_to_offsets(word_counts + 2)
    tokens = np.full(offsets[-1], END, np.int32)
    tokens[offsets[:-1]] = START
    tokens[expand_spans(offsets[:-1] + 1, word_counts)] = word_ids[
        words.indices.to_numpy()
    ]
    rarities = np.log2(len(tokens) / np.bincount(tokens)).astype(np.uint8)
    stored_ids = np.argsort(np.argsort(rarities, kind="stable"))
    is_training = texts["is_training"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(texts)], texts["doc_id"]),
            "is_training": [is_training],
            "hash_gaps": [pack(np.diff(vocabulary, prepend=np.uint64(0)))],
            "rarities": [pack(rarities)],
            "tokens": [pack(stored_ids[tokens])],
            "n_bytes": [texts.nbytes],
            "train_tokens": [int((word_counts + 1)[is_training].sum())],
        }
    )


class _EncodedBlock:
    """Executor-side view of one encoded block."""

    def __init__(self, row: pa.StructScalar) -> None:
        self._row = row
        self.word_hashes = np.cumsum(unpack(row["hash_gaps"].as_py()), dtype=np.uint64)
        ids_by_rarity = np.argsort(
            unpack(row["rarities"].as_py()), kind="stable"
        ).astype(np.int32)
        self.tokens = ids_by_rarity[unpack(row["tokens"].as_py())]
        self.starts = np.flatnonzero(self.tokens == START)
        self.sizes = np.diff(self.starts, append=len(self.tokens))
        self.is_training = row["is_training"].values.to_numpy(zero_copy_only=False)

    def _answer(self, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
        return unpack_totals(self._row[f"totals_{length}"])

    def statistics(self, length: int, order: int) -> Table:
        """Return the block's n-grams of the given length, with partial counts and surpluses.

        The surplus is the count minus the number of distinct successors, and is usually 0. To avoid
        double counting, only the first block to count a longer n-gram records it as a successor.
        """
        levels = iter_ngrams(self.word_hashes, self.tokens, min(length + 1, order))
        ngrams, *higher_order = list(levels)[length - 1 :]
        train_ngram_ids = ngrams.at[np.repeat(self.is_training, self.sizes)]
        columns = [np.bincount(train_ngram_ids, minlength=len(ngrams.hashes))]
        if higher_order:
            is_first, _ = self._answer(length + 1)
            positions = higher_order[0].places()[is_first]
            context_ids = ngrams.at[positions[self.tokens[positions] != START] - 1]
            columns.append(
                columns[0] - np.bincount(context_ids, minlength=len(ngrams.hashes))
            )
        return ngrams.hashes, columns

    def _per_document(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.where(self.tokens == START, 0, token_values), self.starts
        )

    def scores(
        self, order: int, discount: float, n_tokens: int, vocab_size: int
    ) -> pa.RecordBatch:
        totals = [self._answer(length)[1] for length in range(1, order + 1)]
        counts = [level[0] for level in totals]
        successor_counts = [level[0] - level[1] for level in totals[:-1]]
        unigram_probs = (counts[0] + _PSEUDO_COUNT) / (
            n_tokens + _PSEUDO_COUNT * (vocab_size + 1)
        )
        levels = iter_ngrams(self.word_hashes, self.tokens, order)
        automaton = build_smoothed_automaton(
            levels, counts, successor_counts, unigram_probs, discount
        )
        return pa.record_batch(
            {
                "doc_id": self._row["doc_ids"].values,
                "held_out": ~self.is_training,
                "n_tokens": self.sizes - 1,
                "n_known": self._per_document(counts[0][self.tokens] > 0),
                "train_tokens": np.full(len(self.sizes), n_tokens),
                "base_score": self._per_document(np.log10(unigram_probs)[self.tokens]),
                "score": self._per_document(automaton.traverse(self.tokens)),
            }
        )


class _EncodedCorpus:
    """Materialized document blocks, with their corpus-wide totals by n-gram length in ``answers``."""

    def __init__(self, docs: DataFrame, is_training: Column) -> None:
        self._n_partitions = shuffle_partitions(docs.sparkSession)
        block_bytes = BLOCK_BYTES.get(docs.sparkSession)
        is_training = coalesce(is_training, lit(False)).alias("is_training")
        self.blocks = stored(
            docs.select(document_id(), is_training, text_bytes().alias("text"))
            .mapInArrow(
                lambda batches: map(_encode_block, text_blocks(batches, block_bytes)),
                _BLOCK_SCHEMA,
            )
            .withColumn("member", monotonically_increasing_id())
        )
        n_bytes, n_tokens = self.blocks.agg(
            F.sum("n_bytes"), F.sum("train_tokens")
        ).first()
        self.n_tokens = n_tokens or 0
        self.n_tables = max(math.ceil((n_bytes or 0) / block_bytes), self._n_partitions)
        self.answers: dict[int, DataFrame] = {}

    def _with_totals(self, lengths: Sequence[int]) -> DataFrame:
        blocks = self.blocks.repartition(self._n_partitions, "member")
        for length in lengths:
            totals = gather_totals(self.answers[length]).withColumnRenamed(
                "parts", f"totals_{length}"
            )
            blocks = blocks.join(totals, "member")
        return blocks

    def statistics(self, length: int, order: int) -> tuple[DataFrame, RowToTable, int]:
        """Return the aggregation inputs for ``length``. Any longer n-grams must be aggregated first."""
        rows = self.blocks if length == order else self._with_totals([length + 1])
        return (
            rows,
            lambda row: _EncodedBlock(row).statistics(length, order),
            self.n_tables,
        )

    def learn(self, order: int) -> int:
        """Aggregate the training rows' n-grams of every length and return the vocabulary size."""
        for length in range(order, 0, -1):
            self.answers[length] = stored(total_by_key(*self.statistics(length, order)))
        # Exclude the start token, which is counted like a word but never predicted.
        return (self.answers[1].agg(F.sum("n_first")).first()[0] or 1) - 1

    def scores(
        self, order: int, discount: float, n_tokens: int, vocab_size: int
    ) -> DataFrame:
        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield _EncodedBlock(row).scores(
                        order, float(discount), n_tokens, vocab_size
                    )

        scores = self._with_totals(list(self.answers)).mapInArrow(
            score_blocks, _SCORE_SCHEMA
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


@stored_step
def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, discount: float = 0.75
) -> DataFrame:
    """Train an n-gram model on the rows where ``is_training`` is true, and score every row.

    To reuse a model, see :func:`save_model`. A document is tokenized into its ASCII-lowercased
    words plus one end token; null or empty text yields only the end token. Training rows are not
    deduplicated. Returns one row per input row with:

    - ``doc_id``, and ``held_out``, which is true if the row was not used for training;
    - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` training tokens;
    - ``score``, the text's base-10 log probability, and its per-token ``perplexity``;
    - ``base_score``, the log probability under the add-half unigram model at the automaton's root.

    If there are no training rows, every token is out of vocabulary and both scores are 0.
    """
    check_count("order", order)
    check_fraction("discount", discount)
    corpus = _EncodedCorpus(docs, is_training)
    vocab_size = corpus.learn(order)
    return corpus.scores(order, discount, corpus.n_tokens, vocab_size)


def save_model(docs: DataFrame, folder: str, order: int = 3) -> None:
    """Train the :func:`score_documents` model on all rows and write it to a new folder.

    The folder contains the statistics for each n-gram length as packed hash ranges, and no text.
    The summary is written last, so a partially written model cannot be loaded.
    """
    check_count("order", order)
    with scratch_scope(docs.sparkSession):
        corpus = _EncodedCorpus(docs, lit(True))
        summary = (order, corpus.n_tokens, corpus.learn(order), corpus.n_tables)
        for length in range(1, order + 1):
            merge_by_key(*corpus.statistics(length, order)).write.parquet(
                f"{folder}/{length}grams"
            )
        literal_table(docs.sparkSession, _SUMMARY_SCHEMA, [summary]).write.parquet(
            f"{folder}/summary"
        )


def _to_model_or_lookup_table(row: pa.StructScalar, length: int, order: int) -> Table:
    """Unpack a saved model's hash range, or return a block's n-grams with zero counts for lookup."""
    if row["columns"].is_valid:
        return unpack_table(row["columns"])
    hashes, (zeros,) = _EncodedBlock(row).statistics(length, order=length)
    return hashes, [zeros] if length == order else [zeros, zeros]


@stored_step
def score_with_model(docs: DataFrame, folder: str, discount: float = 0.75) -> DataFrame:
    """Score every row with the model that :func:`save_model` wrote to ``folder``.

    The output matches :func:`score_documents` for held-out rows, including edge cases.
    """
    check_fraction("discount", discount)
    spark = docs.sparkSession
    order, n_tokens, vocab_size, n_tables = spark.read.parquet(
        f"{folder}/summary"
    ).first()
    corpus = _EncodedCorpus(docs, lit(False))
    for length in range(1, order + 1):
        model_ranges = spark.read.parquet(f"{folder}/{length}grams")
        rows = corpus.blocks.unionByName(
            model_ranges.selectExpr("-1 - prefix AS member", "columns"),
            allowMissingColumns=True,
        )
        row_to_table = partial(_to_model_or_lookup_table, length=length, order=order)
        totals = total_by_key(rows, row_to_table, corpus.n_tables + n_tables)
        corpus.answers[length] = stored(totals.filter("member >= 0"))
    return corpus.scores(order, discount, n_tokens, vocab_size)
