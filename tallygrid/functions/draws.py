"""Uniform draws from [0, 1) that depend only on a row's key.

A retried task, a repeated delivery or a different partitioning sees the same draw, which
``rand()`` cannot promise. ``purpose`` keeps the draws of different samplers independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42


def draw(key: str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """The fast draw: the top 53 bits of a 64-bit hash."""
    bits = xxhash64(lit(f"{purpose}:{seed}"), key)
    return shiftrightunsigned(bits, 11) / float(2**53)


def deterministic_uniform(key: str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """A draw that any tool can recompute: 13 hex digits of the MD5 of ``purpose:seed:key``."""
    digest = md5(concat(lit(f"{purpose}:{seed}:"), col(key).cast("string")))
    return conv(substring(digest, 1, 13), 16, 10).cast("long") / float(2**52)
