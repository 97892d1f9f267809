"""Find repeated word sequences by compacting the de Bruijn graph of a corpus.

Each word k-gram is an edge from its first ``k - 1`` words to its last ``k - 1``, and each document
is a walk. Two edges belong to the same unitig (nonbranching path) if the first is always followed
by the second and the second is always preceded by the first; the end of a walk counts as a branch.
A unitig therefore always occurs in full and can be identified by its first edge.

Following Chikhi, Limasset and Medvedev (2016), repeated edges are first chained into short unitigs
within the shards of :mod:`tallygrid.llm.windows`, then compacted into maximal unitigs with joins.
Edges are hashes and may collide, so every match is verified against the source text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lag,
    lead,
    length,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from tallygrid.llm.arrays import (
    gram_hashes,
    lengths_to_offsets,
    find_segment_indices,
    expand_spans,
)
from tallygrid.llm.corpus import ROW_KEY, row_key, text_bytes, extract_words
from tallygrid.llm.staging import stored, stored_step
from tallygrid.llm.windows import WindowRuns, WordUnit, extract_spans, search_windows
from tallygrid.parameters import check_count
from tallygrid.plans.joins import salted_join

_NO_EDGE = -1


def _has_unique_neighbor(edges: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
    """Return, for each step, whether all occurrences of its edge have the same neighbor."""
    sample_neighbor = np.empty(edges.max() + 1, edges.dtype)
    sample_neighbor[edges] = neighbors
    n_branches = np.bincount(
        edges, (neighbors != sample_neighbor[edges]) | (neighbors == _NO_EDGE)
    )
    return n_branches[edges] == 0


def _find_repeated_unitigs(
    segments: pa.Array, copies: np.ndarray, k: int
) -> WindowRuns:
    """Find the unitigs of repeated edges in a shard, treating each segment as a walk."""
    words, lengths = WordUnit.symbols(segments)
    n_steps = lengths - k + 1
    offsets = lengths_to_offsets(n_steps)
    hashes = gram_hashes(words, k)[
        expand_spans(lengths_to_offsets(lengths)[:-1], n_steps)
    ]
    edges = np.unique(hashes, return_inverse=True)[1]
    is_repeated = np.bincount(edges, np.repeat(copies, n_steps))[edges] > 1

    prev_edges = np.roll(edges, 1)
    next_edges = np.roll(edges, -1)
    prev_edges[offsets[:-1]] = next_edges[offsets[1:] - 1] = _NO_EDGE
    extends_path = _has_unique_neighbor(edges, prev_edges) & np.roll(
        _has_unique_neighbor(edges, next_edges), 1
    )
    starts = np.flatnonzero(is_repeated & ~extends_path)
    ends = np.flatnonzero(is_repeated & ~np.roll(extends_path, -1)) + 1
    rows = find_segment_indices(offsets, starts)
    return WindowRuns(
        rows,
        starts - offsets[rows],
        ends - offsets[rows],
        hashes[starts].view(np.int64),
    )


def _is_constant(name: str) -> Column:
    return (count(name) == count("*")) & (F.min(name) == F.max(name))


@stored_step
def repeated_paths(docs: DataFrame, k: int) -> DataFrame:
    """Find every occurrence of a maximal unitig of repeated edges, without verifying the text.

    Returns the row key, the ``path`` id, and the ``start`` and ``end`` word offsets.
    """
    check_count("k", k)
    unitigs = search_windows(docs, WordUnit, k, partial(_find_repeated_unitigs, k=k))
    window = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_id = when(lag("end").over(window) == col("start"), lag("name").over(window))
    next_id = when(lead("start").over(window) == col("end"), lead("name").over(window))
    steps = stored(
        unitigs.repartition(*ROW_KEY)
        .distinct()
        .withColumns({"before": prev_id, "after": next_id})
    )
    degrees = steps.groupBy("name").agg(
        _is_constant("before").alias("one_way_in"),
        _is_constant("after").alias("one_way_out"),
    )
    extends_path = col("one_way_in") & lag("one_way_out", default=False).over(window)
    return (
        salted_join(steps.drop("before", "after"), degrees, ["name"])
        .withColumn("path_start", F.max(when(~extends_path, col("start"))).over(window))
        .groupBy(*ROW_KEY, "path_start")
        .agg(
            min_by("name", "start").alias("path"), (F.max("end") + (k - 1)).alias("end")
        )
        .withColumnRenamed("path_start", "start")
    )


@stored_step
def repeated_word_spans(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Return byte spans covering every sequence of ``min_words`` words that occurs more than once.

    Words are compared exactly, ignoring the whitespace between them. Occurrences may be in the same
    document and may overlap. All occurrences are covered, including the first, so duplicate rows
    lose all their words. Null or empty texts and texts with fewer than ``min_words`` words produce
    no spans. Pass the result to :func:`tallygrid.llm.spans.span_removal_report` or
    :func:`tallygrid.llm.spans.remove_spans`.
    """
    check_count("min_words", min_words)
    span_list = collect_list(struct(*ROW_KEY, "path", "start", "end")).alias("spans")
    doc_spans = repeated_paths(docs, min_words).groupBy(*ROW_KEY).agg(span_list)
    docs_with_spans = docs.select(*row_key(), text_bytes().alias("text")).join(
        doc_spans, ROW_KEY
    )
    normalized_text = array_join(extract_words(col("text").cast("string")), " ")
    candidates = stored(
        extract_spans(docs_with_spans, WordUnit).select(
            *ROW_KEY,
            "path",
            unhex(sha2(normalized_text, 256)).alias("wording"),
            col("byte_start").alias("start"),
            (col("byte_start") + length("text")).alias("end"),
        )
    )
    verified = (
        candidates.groupBy("path", "wording").count().filter("count > 1").drop("count")
    )
    return salted_join(candidates, verified, verified.columns, "semi").select(
        *ROW_KEY, "start", "end"
    )
