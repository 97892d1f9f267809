"""Column expressions for documents, including a row key that handles null and duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows with the same key have the same text, so a result computed for one applies to all of them.
ROW_KEY = ["row_id", "text_hash"]


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def text_bytes(col_name: str = "text") -> Column:
    return text_or_empty(col_name).cast("binary")


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> list[Column]:
    """Derive the ``ROW_KEY`` columns from ``doc_id`` and ``text``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("row_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
