"""Remove byte spans from documents.

Spans are rows with the row key and the UTF-8 byte offsets ``start`` and ``end``. They may overlap.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallygrid.llm.corpus import ROW_KEY, text_bytes, wrap_with_row_key

_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_REMOVAL_TYPE = pa.struct([("removed", pa.list_(_SPAN_TYPE)), ("kept", pa.binary())])


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _find_char_boundary(text: bytes, offset: int, step: int) -> int:
    """Return the nearest UTF-8 character boundary in the direction of ``step``."""
    while 0 < offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset += step
    return offset


def _with_span_removal(
    docs: DataFrame, spans: DataFrame, whole_characters: bool
) -> DataFrame:
    """Return each document as ``row`` and its removal result as ``cut`` (null without spans)."""

    def remove_from_text(
        text: bytes, starts: list[int], ends: list[int]
    ) -> tuple[list, bytes]:
        if whole_characters:
            starts = [_find_char_boundary(text, start, -1) for start in starts]
            ends = [_find_char_boundary(text, end, 1) for end in ends]
        removed = _merge_spans(zip(starts, ends))
        bounds = [0, *(offset for span in removed for offset in span), len(text)]
        return removed, b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    @arrow_udf(from_arrow_type(_REMOVAL_TYPE))
    def remove_from_batch(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [remove_from_text(*row) if row[1] else None for row in rows], _REMOVAL_TYPE
        )

    doc_spans = spans.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    affected_text = when(col("spans").isNotNull(), text_bytes("row.text"))
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    removal_udf = remove_from_batch.asNondeterministic()
    return (
        wrap_with_row_key(docs)
        .join(doc_spans, ROW_KEY, "left")
        .select(
            "row",
            removal_udf(affected_text, col("spans.start"), col("spans.end")).alias(
                "cut"
            ),
        )
    )


def span_removal_report(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` as bytes, ``removed`` spans and ``kept`` bytes.

    The removed spans are merged and sorted. Offsets are used as is, even if they split a character.
    """
    text = text_bytes("row.text")
    return _with_span_removal(docs, spans, whole_characters=False).select(
        col("row.doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        coalesce("cut.removed", array()).alias("removed"),
        coalesce("cut.kept", text).alias("kept"),
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans from ``text`` after expanding them to character boundaries.

    Documents whose text is removed entirely are dropped. Documents without spans are unchanged,
    even if their text is null or empty. If present, ``n_chars`` is recomputed for modified rows.
    """
    kept_text = col("cut.kept").cast("string")
    updated = col("row").withField("text", kept_text)
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length(kept_text).cast(docs.schema["n_chars"].dataType)
        )
    return (
        _with_span_removal(docs, spans, whole_characters=True)
        .where("cut IS NULL OR length(cut.kept) > 0")
        .select(when(col("cut").isNull(), col("row")).otherwise(updated).alias("row"))
        .select("row.*")
    )
