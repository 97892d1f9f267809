"""Find repeated byte strings with a partitioned difference-cover suffix array.

Only the first ``min_bytes`` bytes of a suffix matter, so no global sort is needed. Spark partitions
the suffixes so that those with the same prefix share a shard; see :mod:`tallygrid.llm.windows`.
Each shard's suffix array is built by sorting the sampled triples, recursing on their ranks and
merging in the remaining suffixes. A string is repeated if and only if it is a common prefix of two
adjacent suffixes in that array.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallygrid.llm.arrays import (
    lengths_to_offsets,
    find_segment_indices,
    expand_spans,
    find_true_runs,
)
from tallygrid.llm.corpus import ROW_KEY
from tallygrid.llm.difference_cover import equals_next, suffix_array
from tallygrid.llm.windows import ByteUnit, WindowRuns, search_windows
from tallygrid.parameters import check_count


def _find_repeated_windows(
    segments: pa.Array, copies: np.ndarray, length: int
) -> WindowRuns:
    """Find a shard's repeated windows. Duplicated segments are added to the suffix array twice."""
    text, sizes = ByteUnit.symbols(
        pa.concat_arrays([segments, segments.filter(copies > 1)])
    )
    offsets = lengths_to_offsets(sizes)
    is_window_start = np.zeros(len(text), bool)
    is_window_start[expand_spans(offsets[:-1], sizes - length + 1)] = True

    suffixes = suffix_array(text.astype(np.int16) + 1)
    suffixes = suffixes.compress(is_window_start[suffixes])
    matches = np.flatnonzero(equals_next(text, suffixes, length))
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = True

    starts, ends = find_true_runs(is_repeated[: offsets[len(segments)]])
    rows = find_segment_indices(offsets, starts)
    return WindowRuns(rows, starts - offsets[rows], ends - offsets[rows])


def repeated_byte_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return spans covering every string of ``min_bytes`` UTF-8 bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries.
    All occurrences are covered, including the first, so duplicate rows are covered entirely. Null
    or empty texts and texts shorter than ``min_bytes`` produce no spans. Pass the result to
    :func:`tallygrid.llm.spans.span_removal_report` or :func:`tallygrid.llm.spans.remove_spans`.
    """
    check_count("min_bytes", min_bytes, minimum=2)
    runs = search_windows(
        docs, ByteUnit, min_bytes, partial(_find_repeated_windows, length=min_bytes)
    )
    return runs.select(*ROW_KEY, "start", (col("end") + (min_bytes - 1)).alias("end"))
