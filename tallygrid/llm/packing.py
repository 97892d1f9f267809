"""Pack tokenized documents into training sequences using bounded-space online best fit.

Following Csirik and Johnson (2001), each chunk goes to the open sequence where it leaves the least
free space. If opening a new sequence would exceed the limit, the fullest one is closed. Each task
tokenizes and packs its partition in a single pass, so token ids are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    concat,
    lit,
    reduce,
    sort_array,
    struct,
    xxhash64,
)

from tallygrid.llm.arrays import to_binary_array, expand_spans, text_blocks
from tallygrid.llm.corpus import document_id, text_bytes
from tallygrid.llm.settings import BLOCK_BYTES, PACKING_TASK_BYTES
from tallygrid.llm.tokenizing import Encoder, broadcast_tokenizer, tokenizer_tasks
from tallygrid.parameters import check_count

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"

# A sequence id is the partition id followed by a per-partition counter of this many bits.
_SEQUENCE_BITS = 36


class OpenBins:
    """Tracks up to ``max_open`` bins. Bit ``n`` of a bitset marks a bin with exactly ``n`` free slots."""

    def __init__(self, capacity: int, max_open: int, first_bin_id: int = 0) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._next_bin = first_bin_id
        self._rooms = 0
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._n_open = 0

    def _take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length``, if any. Ties go to the most recently used bin."""
        candidate_mask = self._rooms >> length
        if not candidate_mask:
            return None
        free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._by_room[free_space].pop()
        if not self._by_room[free_space]:
            self._rooms ^= 1 << free_space
        self._n_open -= 1
        return bin_id, free_space

    def place(self, length: int) -> tuple[int, int]:
        """Assign the next chunk to a bin and return the bin id and the offset within it."""
        bin_id, free_space = self._take_tightest(length) or (
            self._next_bin,
            self._capacity,
        )
        self._next_bin += bin_id == self._next_bin
        if free_space > length:
            if self._n_open == self._max_open:
                self._take_tightest(0)
            self._by_room[free_space - length].append(bin_id)
            self._rooms |= 1 << free_space - length
            self._n_open += 1
        return bin_id, self._capacity - free_space


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_open: int = 2048,
) -> DataFrame:
    """Tokenize every row, append ``end_id``, and pack it into sequences of ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full chunks and a remainder. Within each
    text block, chunks are assigned to the ``max_open`` open sequences longest first, which wastes
    far less space. Returns one row per chunk: ``doc_id``, the chunk index ``piece``, its ``start``
    in the document, ``length``, ``ids`` as little-endian unsigned 32-bit integers, ``sequence_id``,
    and its ``offset`` in that sequence. Offsets are contiguous; sequence ids are not.

    Null or empty text yields a chunk with only the end id, and rows are not deduplicated. Rows are
    partitioned and sorted by a hash of id and text, which also breaks ties, so packing is
    deterministic across task retries and independent of the input's partitioning and order.
    """
    check_count("end_id", end_id, minimum=0)
    check_count("capacity", capacity)
    check_count("max_open", max_open)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    block_bytes = BLOCK_BYTES.get(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value, end_id)
        bins = OpenBins(
            capacity, max_open, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        for block in text_blocks(batches, block_bytes):
            token_ids, doc_lengths = encoder.encode(block["text"])
            n_chunks = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            chunk_indices = expand_spans(0, n_chunks)
            chunk_lengths = np.minimum(
                doc_lengths[row_indices] - chunk_indices * capacity, capacity
            )
            longest_first = np.argsort(-chunk_lengths, kind="stable")
            placements = np.empty((2, len(chunk_lengths)), np.int64)
            placements.T[longest_first] = list(
                map(bins.place, chunk_lengths[longest_first].tolist())
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": chunk_lengths,
                    "ids": to_binary_array(token_ids, chunk_lengths),
                    "sequence_id": placements[0],
                    "offset": placements[1],
                }
            )

    return (
        docs.select(document_id(), text_bytes().alias("text"))
        .withColumn("draw", xxhash64("doc_id", "text"))
        .repartition(tokenizer_tasks(docs, PACKING_TASK_BYTES), "draw")
        .sortWithinPartitions("draw", "doc_id")
        .mapInArrow(pack_partition, _CHUNK_SCHEMA)
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Group chunks by ``sequence_id`` into ``ids``, ``doc_ids`` and ``lengths``, in offset order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return chunks.groupBy("sequence_id").agg(
        reduce(sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["length"].alias("lengths"),
    )
