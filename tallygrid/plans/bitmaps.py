"""Sets of long keys stored as bitmaps, with 64 keys per ``word, bits`` row.

Offsets and ids are mostly consecutive, so a bitmap takes little more than one bit per key, and
building it shuffles a small fraction of what a ``distinct`` would.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
)

from tallygrid.plans.joins import SmallLookup, broadcast_if_small


def _word_index(key: str) -> Column:
    return shiftright(key, 6).alias("word")


def _bit_mask(key: str) -> Column:
    return expr(f"shiftleft(1L, int({key} & 63))")


def build_key_bitmaps(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Build a bitmap of the keys in each group, as ``*by, word, bits``."""
    return df.groupBy(*by, _word_index(key)).agg(bit_or(_bit_mask(key)).alias("bits"))


def count_distinct_keys(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact count of distinct non-null keys in each group, as ``*by, n_keys``."""
    n_keys = coalesce(F.sum(bit_count("bits")), lit(0))
    return build_key_bitmaps(df, key, by).groupBy(*by).agg(n_keys.alias("n_keys"))


def exclude_known_keys(
    df: DataFrame, key: str, input_bitmap: DataFrame, known_bitmap: DataFrame
) -> DataFrame:
    """Return the rows of the materialized ``df`` whose key is not in ``known_bitmap``.

    ``input_bitmap`` is the materialized bitmap of the keys in ``df``. Only its range of words is
    read from ``known_bitmap``, which may have several rows per word.
    """
    n_words, min_word, max_word = input_bitmap.agg(
        count("*"), F.min("word"), F.max("word")
    ).first()
    overlap = SmallLookup(
        known_bitmap.filter(col("word").between(min_word, max_word))
        .join(
            broadcast_if_small(
                input_bitmap.select("word", col("bits").alias("own")), n_words
            ),
            "word",
        )
        .filter("bits & own != 0")
        .groupBy("word")
        .agg(bit_or("bits").alias("bits")),
        ["word"],
    )
    if not overlap.n_rows:
        return df
    is_new = col("bits").isNull() | (col("bits").bitwiseAND(_bit_mask(key)) == 0)
    return (
        overlap.join(df.select("*", _word_index(key)), "left")
        .filter(is_new)
        .select(*df.columns)
    )
