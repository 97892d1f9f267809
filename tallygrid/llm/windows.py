"""Co-locate identical text windows in small shards without generating a row per window.

A window is a fixed number of consecutive bytes or words. Its anchor is the minimum hash of its
shorter n-grams, so identical windows have the same anchor and adjacent windows usually share
one. Adjacent windows with the same anchor form a segment, which is the unit that is shuffled:

1. Drop segments whose anchor occurs only once, since they cannot contain a repeated window.
2. Deduplicate and count identical segments, fetching the text of one representative.
3. Partition the distinct segments into shards by anchor, so all occurrences of a window are
   represented in the same shard, and run the caller's matcher on each shard.
4. For skewed anchors with too much data for one shard, repeat these steps on their segments with
   longer anchors, until the anchor covers the whole window.

No step drops a repeated window. Segments are considered identical if their anchors and 64-bit
content hashes match. The anchors are the minimizers of Schleimer, Wilkerson and Aiken (2003).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, pmod, struct, xxhash64

from tallygrid.llm.arrays import (
    WHITE_SPACE,
    gram_hashes,
    hash_words,
    lengths_to_offsets,
    find_segment_indices,
    rolling_reduce,
    split_words,
    text_blocks,
    find_true_runs,
)
from tallygrid.llm.corpus import ROW_KEY, row_key, text_bytes
from tallygrid.llm.settings import ANCHOR_BYTES, BLOCK_BYTES
from tallygrid.llm.staging import stored, stored_step
from tallygrid.plans.grouping import repartition_and_group
from tallygrid.plans.joins import Lookup, salted_join

_SEGMENT_KEY = ["anchor", "content"]
_SEGMENT_SCHEMA = (
    "row_id long, text_hash long, copies long, "
    "first int, n_windows int, sightings int, anchor long, content long"
)

# Hashing batches and shards are sized to fit the CPU cache.
_STRIP_WINDOWS = 2**15
_SHARD_BYTES = 2**17

# In periodic text, consecutive repeats of an anchor merge into segments of up to this many windows.
_PERIODIC_WINDOWS = 256

# Each recursive split of skewed anchors divides the anchor candidates per window by this factor.
_NARROWING_FACTOR = 16

_POSITION_MASK = np.uint64(2**32 - 1)
_IS_WORD_BYTE = np.array([byte not in WHITE_SPACE for byte in range(256)])


class ByteUnit:
    """Windows measured in bytes."""

    @staticmethod
    def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of all texts and the symbol count of each text."""
        joined = b"".join(texts.to_numpy(zero_copy_only=False))
        return np.frombuffer(joined, np.uint8), pc.binary_length(texts).to_numpy()

    @staticmethod
    def locate(
        text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert span boundaries from symbol offsets to byte offsets."""
        return starts, ends


class WordUnit:
    """Windows measured in words, each represented by its 64-bit hash."""

    @staticmethod
    def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_counts = split_words(texts)
        return hash_words(words.dictionary)[words.indices.to_numpy()], word_counts

    @staticmethod
    def locate(
        text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_starts, word_ends = find_true_runs(
            _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
        )
        return word_starts[starts], word_ends[ends - 1]


@dataclass(frozen=True)
class WindowRuns:
    """Window runs in a shard, each with a segment row, bounds in that segment and optional name."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray | None = None


# Takes the texts of a shard's distinct segments and their occurrence counts in the corpus.
ShardMatcher = Callable[[pa.Array, np.ndarray], WindowRuns]


@dataclass(frozen=True)
class _AnchorScheme:
    """Minimizer scheme for windows of ``length`` symbols with ``n_choices`` candidate n-grams."""

    unit: type[ByteUnit] | type[WordUnit]
    length: int
    n_choices: int

    def _moves(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices where the anchor position changes, and their anchors."""
        windows, anchors = [], []
        for batch_start in range(0, len(symbols) - self.length + 1, _STRIP_WINDOWS):
            first_window = max(batch_start - 1, 0)
            hashes = gram_hashes(
                symbols[first_window : batch_start + _STRIP_WINDOWS + self.length - 1],
                self.length - self.n_choices + 1,
            )
            indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            minima = rolling_reduce(np.minimum, indexed_hashes, self.n_choices)
            change_points = np.flatnonzero(
                np.append(batch_start == 0, minima[1:] != minima[:-1])
            )
            windows.append(first_window + change_points)
            anchors.append(hashes[minima[change_points] & _POSITION_MASK])
        return np.concatenate(windows), np.concatenate(anchors)

    def segments(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Split the texts in a block into segments."""
        symbols, text_lengths = self.unit.symbols(block["text"])
        if text_lengths.max() < self.length:
            return
        offsets = lengths_to_offsets(text_lengths)
        start_limits = offsets[1:] - self.length + 1
        change_points, anchors = self._moves(symbols)
        starts = np.union1d(change_points, offsets[:-1][text_lengths >= self.length])
        starts = starts[starts < start_limits[find_segment_indices(offsets, starts)]]
        rows, anchors = find_segment_indices(offsets, starts), anchors[
            find_segment_indices(change_points, starts)
        ].view(np.int64)

        buckets = (starts - offsets[rows]) // _PERIODIC_WINDOWS
        group_starts = np.flatnonzero(
            np.diff([rows, anchors, buckets], prepend=-1).any(axis=0)
        )
        anchor_counts = np.diff(group_starts, append=len(starts))
        starts, rows, anchors = (
            starts[group_starts],
            rows[group_starts],
            anchors[group_starts],
        )
        ends = np.minimum(np.append(starts[1:], len(symbols)), start_limits[rows])

        view = memoryview(symbols)
        bounds = zip(starts.tolist(), (ends + self.length - 1).tolist())
        content_hashes = np.array(
            [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in bounds], np.uint64
        )
        yield pa.record_batch(
            {name: block[name].take(rows) for name in (*ROW_KEY, "copies")}
            | {
                "first": (starts - offsets[rows]).astype(np.int32),
                "n_windows": (ends - starts).astype(np.int32),
                "sightings": anchor_counts.astype(np.int32),
                "anchor": anchors,
                "content": content_hashes.view(np.int64),
            }
        )


def extract_spans(
    requests: DataFrame, unit: type[ByteUnit] | type[WordUnit]
) -> DataFrame:
    """Extract spans from texts, reading each text once regardless of its number of spans.

    ``requests`` has a binary ``text`` column and a ``spans`` array of structs with ``start`` and
    ``end`` symbol offsets. Each struct becomes a row with the span's ``text`` and ``byte_start``.
    """
    block_bytes = BLOCK_BYTES.get(requests.sparkSession) // 16

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes):
            spans = pa.RecordBatch.from_struct_array(block["spans"].flatten())
            starts = spans["start"].to_numpy()
            ends = spans["end"].to_numpy()
            offsets = lengths_to_offsets(block["spans"].value_lengths().to_numpy())
            all_byte_starts, span_texts = [], []
            for text, lo, hi in zip(block["text"].to_pylist(), offsets, offsets[1:]):
                byte_starts, byte_ends = unit.locate(text, starts[lo:hi], ends[lo:hi])
                all_byte_starts += byte_starts.tolist()
                span_texts += [
                    text[start:end]
                    for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
                ]
            spans = spans.append_column(
                "byte_start", pa.array(all_byte_starts, pa.int32())
            )
            yield spans.append_column("text", pa.array(span_texts, block["text"].type))

    span_schema = requests.select(inline("spans")).schema.toNullable()
    output_schema = span_schema.add("byte_start", "integer").add("text", "binary")
    return requests.select("text", "spans").mapInArrow(slice_texts, output_schema)


@stored_step
def _find_shared_segments(texts: DataFrame, anchoring: _AnchorScheme) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once."""
    block_bytes = BLOCK_BYTES.get(texts.sparkSession)

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes):
            yield from anchoring.segments(block)

    segments = stored(texts.mapInArrow(segment_partition, _SEGMENT_SCHEMA))
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum(col("sightings") * col("copies")).alias("sightings"))
        .filter("sightings > 1")
    )
    return salted_join(
        segments.drop("sightings"), shared_anchors.select("anchor"), ["anchor"], "semi"
    )


@stored_step
def _deduplicate_segments(
    segments: DataFrame, texts: DataFrame, anchoring: _AnchorScheme
) -> DataFrame:
    """Return each distinct segment with its ``text``, byte ``size`` and number of ``copies``."""
    source = F.min(struct(*ROW_KEY, "first", "n_windows")).alias("source")
    end = col("first") + col("n_windows") + (anchoring.length - 1)
    span = struct(
        *_SEGMENT_KEY, "copies", col("first").alias("start"), end.alias("end")
    )
    spans_by_row = (
        segments.groupBy(*_SEGMENT_KEY)
        .agg(F.sum("copies").alias("copies"), source)
        .select(*_SEGMENT_KEY, "copies", "source.*")
        .groupBy(*ROW_KEY)
        .agg(collect_list(span).alias("spans"))
    )
    requests = (
        texts.select(*ROW_KEY, "text")
        .join(spans_by_row, ROW_KEY)
        .dropDuplicates(ROW_KEY)
    )
    return extract_spans(requests, anchoring.unit).select(
        *_SEGMENT_KEY, "copies", "text", F.length("text").alias("size")
    )


def _match_shards(distinct_segments: DataFrame, examine: ShardMatcher) -> DataFrame:
    def match_shard(shard: pa.Table) -> pa.Table:
        runs = examine(shard["text"].combine_chunks(), shard["copies"].to_numpy())
        return pa.table(
            {name: shard[name].take(runs.rows) for name in _SEGMENT_KEY}
            | {
                "start": runs.starts.astype(np.int32),
                "end": runs.ends.astype(np.int32),
                "name": (
                    pa.nulls(len(runs.rows), pa.int64())
                    if runs.names is None
                    else runs.names
                ),
            }
        )

    n_shards = math.ceil(
        (distinct_segments.agg(F.sum("size")).first()[0] or 1) / _SHARD_BYTES
    )
    sharded = distinct_segments.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(n_shards))
    )
    return repartition_and_group(sharded, ["shard"]).applyInArrow(
        match_shard, "anchor long, content long, start int, end int, name long"
    )


@stored_step
def _search_by_anchor(
    texts: DataFrame, anchoring: _AnchorScheme, examine: ShardMatcher
) -> DataFrame:
    segments = _find_shared_segments(texts, anchoring)
    distinct_segments = _deduplicate_segments(segments, texts, anchoring)
    is_skewed = lit(anchoring.n_choices > 1) & (
        col("size") > ANCHOR_BYTES.get(texts.sparkSession)
    )
    anchor_sizes = distinct_segments.groupBy("anchor").agg(F.sum("size").alias("size"))
    skewed_anchors = Lookup(anchor_sizes.filter(is_skewed).select("anchor"), ["anchor"])
    if skewed_anchors.n_rows:
        refined_scheme = replace(
            anchoring, n_choices=max(1, anchoring.n_choices // _NARROWING_FACTOR)
        )
        skewed_segments = skewed_anchors.join(distinct_segments, "semi").select(
            *_SEGMENT_KEY, "copies", "text"
        )
        skewed_matches = _search_by_anchor(
            skewed_segments.toDF(*ROW_KEY, "copies", "text"), refined_scheme, examine
        )
        matches = _match_shards(
            skewed_anchors.join(distinct_segments, "anti"), examine
        ).union(skewed_matches)
    else:
        matches = _match_shards(distinct_segments, examine)
    locations = segments.select(*_SEGMENT_KEY, *ROW_KEY, "first")
    bounds = [(col("first") + col(name)).alias(name) for name in ("start", "end")]
    return salted_join(locations, matches, _SEGMENT_KEY).select(
        *ROW_KEY, *bounds, "name"
    )


def search_windows(
    docs: DataFrame,
    unit: type[ByteUnit] | type[WordUnit],
    length: int,
    examine: ShardMatcher,
) -> DataFrame:
    """Run ``examine`` on each shard and map its matches back to every occurrence in the documents.

    Returns the row key, ``start``, ``end`` and ``name`` of each run, where ``start`` and ``end``
    bound the start positions of the run's windows.
    """
    initial_copies = lit(1).cast("long").alias("copies")
    texts = docs.select(*row_key(), initial_copies, text_bytes().alias("text"))
    return _search_by_anchor(
        texts, _AnchorScheme(unit, length, n_choices=(length + 1) // 2), examine
    )
