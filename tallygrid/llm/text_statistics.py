"""Count and ratio features for text quality, and helpers for building labeled samples."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallygrid.llm.arrays import WHITE_SPACE
from tallygrid.llm.corpus import document_id, text_bytes

# Maps each character count to the UTF-8 leading bytes of the characters it includes.
_LEADING_BYTES = {
    "word_chars": bytes({*range(0x80), *range(0xC0, 0x100)} - {*WHITE_SPACE}),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": b".,;:!?",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in leading for byte in range(256)] for leading in _LEADING_BYTES.values()]
)

_COUNTS_TYPE = pa.struct(
    (name, pa.int64())
    for name in ("n_words", "n_repeat_words", "n_lines", "n_dup_lines", *_LEADING_BYTES)
)

# Ratio features used to assess quality, as (numerator, denominator) pairs.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("n_words", *_RATIOS)


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    char_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        _count_repeated_trigram_words(words),
        len(lines),
        n_dup_lines,
        *char_counts,
    )


def text_counts() -> Column:
    """Return a struct of counts over the full ``text``. All counts are 0 for null or empty text.

    ``n_repeat_words`` counts words in trigrams that occur more than once in the text, ``n_lines``
    non-blank lines, ``n_dup_lines`` duplicates of an earlier non-blank line, and ``word_chars``
    code points in words. Select the struct once and derive other columns from it.
    """

    @arrow_udf(from_arrow_type(_COUNTS_TYPE))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_counts(text.as_py()) for text in texts], _COUNTS_TYPE
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return compute_counts.asNondeterministic()(text_bytes())


def features(counts: Column) -> dict[str, Column]:
    """Return the ``FEATURES`` as double columns. A ratio with a zero denominator is 0."""
    return {"n_words": counts["n_words"].cast("double")} | {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }


def bounded_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most ``max_rows`` rows, sampled and ordered by a hash of their content."""
    sample_key = pmod(xxhash64(*df.columns), lit(2**53)) / 2**53
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(sample_key < fraction)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
        .toArrow()
    )


def quality_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``is_good`` for rows with a non-null id and a ``quality`` of 0 or 1."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    return valid_labels.select(document_id(), (col("quality") == 1).alias("is_good"))


def collect_features(docs: DataFrame, doc_ids: np.ndarray) -> np.ndarray:
    """Collect one row of ``FEATURES`` per id. ``doc_ids`` must be small enough to broadcast.

    Features are averaged over documents that share an id. Ids with no matching document get NaN.
    """
    ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": np.unique(doc_ids)}))
    features_df = (
        docs.select(document_id(), "text")
        .join(broadcast(ids_df), "doc_id", "semi")
        .select("doc_id", text_counts().alias("counts"))
        .groupBy("doc_id")
        .agg(
            *(avg(value).alias(name) for name, value in features(col("counts")).items())
        )
    )
    return (
        features_df.toArrow()
        .to_pandas()
        .set_index("doc_id")
        .reindex(doc_ids)
        .to_numpy(float)
    )
