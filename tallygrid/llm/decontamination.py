"""Benchmark decontamination using size-partitioned MinHash containment search.

Containment is the fraction of an item's distinct word shingles that occur in a document. A short
item has near-zero Jaccard similarity with a long document, so fixed-length signatures would not
work. Following Zhu, Nargesian, Pu and Miller (2016), items are partitioned by size, and each
partition has its own parameters:

- An item's signature is its ``k`` smallest shingle hashes, where ``k`` slightly exceeds the number
  of missing shingles allowed for the partition's largest possible item.
- A document is probed only if it is long enough to contain the partition's smallest item, and only
  with hashes up to the maximum hash in the partition's signatures.

A document missing more signature hashes than allowed cannot contain the item, so the search has no
false negatives. Candidate pairs are then verified against the actual shingles. The implementation
uses only built-in DataFrame functions; no Python runs on the executors.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    md5,
    regexp_extract_all,
    row_number,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallygrid.llm.corpus import (
    ROW_KEY,
    document_id,
    row_key,
    text_or_empty,
    wrap_with_row_key,
)
from tallygrid.llm.staging import stored, stored_step
from tallygrid.parameters import check_count, check_fraction
from tallygrid.plans.joins import Lookup, broadcast_if_small

# Extra signature hashes beyond the allowed misses, so one common phrase cannot create a candidate.
_GUARANTEED_HITS = 3

# Shingles shared by more items than this (e.g. boilerplate questions) rank last for signatures.
_COMMON_SHINGLE_ITEMS = 8


def _normalized_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_starts(width: Column | int) -> Column:
    """Return the 0-based shingle offsets in ``words``, or ``[0]`` if shorter than one shingle."""
    return sequence(lit(0), greatest(F.size("words") - width, lit(0)))


def _shingles(width: Column | int) -> Column:
    return transform(
        _shingle_starts(width),
        lambda start: array_join(F.slice("words", start + 1, width), " "),
    )


def _build_item_shingles(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each unique item text's distinct shingles, their count and the matches ``needed``."""
    width = least(F.size("words"), lit(shingle_words))
    size = F.size("shingles")
    rounded_up = ceil(size * threshold)
    min_matches = when((rounded_up - 1) / size >= threshold, rounded_up - 1).otherwise(
        rounded_up
    )
    return (
        items.select("wording", "words")
        .dropDuplicates(["wording"])
        .withColumns({"width": width, "shingles": array_distinct(_shingles(width))})
        .withColumns({"size": size, "needed": min_matches})
        .select(
            "wording", "width", "size", "needed", explode("shingles").alias("shingle")
        )
    )


def _build_signatures(shingles: DataFrame) -> DataFrame:
    """Return each signature's hashes and the minimum ``hits`` a matching document must have."""
    hashed_shingles = shingles.withColumn("hash", xxhash64(split("shingle", " ")))
    common_hashes = (
        hashed_shingles.groupBy("hash")
        .count()
        .filter(col("count") > _COMMON_SHINGLE_ITEMS)
    )
    partition = ceil(log2("size"))
    max_missing = col("size") - col("needed")
    k = least(
        ceil(F.pow(2, partition) * max_missing / col("size")) + _GUARANTEED_HITS,
        col("size"),
    )
    rank = row_number().over(Window.partitionBy("wording").orderBy("count", "hash"))
    return (
        Lookup(common_hashes, ["hash"])
        .join(hashed_shingles, "left")
        .withColumns({"partition": partition, "rank": rank, "hits": k - max_missing})
        .filter(col("rank") <= k)
        .select("hash", "wording", "width", "partition", "needed", "hits")
    )


def _build_probe_hashes(
    docs: DataFrame, partitions: Sequence[Row], width: int
) -> DataFrame:
    """Return each document's shingle hashes that could match a partition of the given width."""
    words = [get("words", col("start") + offset) for offset in range(width)]
    partition_filters = [
        (col("n_words") - width + 1 >= partition.needed)
        & (col("hash") <= partition.cutoff)
        for partition in partitions
        if partition.width == width
    ]
    return (
        docs.select(*row_key(), _normalized_words().alias("words"))
        .select("*", explode(_shingle_starts(width)).alias("start"))
        .select(
            *ROW_KEY, F.size("words").alias("n_words"), xxhash64(*words).alias("hash")
        )
        .filter(reduce(operator.or_, partition_filters, lit(False)))
        .drop("n_words")
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the candidate pairs that share enough shingles, with their exact ``containment``."""
    candidate_shingles = Lookup(shingles.drop("width"), ["wording"]).join(candidates)
    candidate_keys = broadcast_if_small(candidates.select(*ROW_KEY), candidates.count())
    intersection = array_intersect(concat(*map(_shingles, widths)), "sought")
    matched_shingles = (
        docs.select(*row_key(), "text")
        .join(candidate_keys, ROW_KEY, "semi")
        .dropDuplicates(ROW_KEY)
        .join(
            candidate_shingles.groupBy(*ROW_KEY).agg(
                collect_set("shingle").alias("sought")
            ),
            ROW_KEY,
        )
        .select(*ROW_KEY, "sought", _normalized_words().alias("words"))
        .select(*ROW_KEY, explode(intersection).alias("shingle"))
    )
    return (
        candidate_shingles.join(matched_shingles, [*ROW_KEY, "shingle"])
        .groupBy(*ROW_KEY, "wording", "size", "needed")
        .count()
        .filter("count >= needed")
        .select(*ROW_KEY, "wording", (col("count") / col("size")).alias("containment"))
    )


@stored_step
def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the row key, ``item_id`` and ``containment`` of matches at or above ``threshold``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words here are lowercased runs of letters
    and digits, so matching ignores punctuation and formatting. An item shorter than one shingle is
    matched as a whole, and an item with null text or no words never matches. Items with identical
    words are searched once but reported separately. Duplicate rows in either input count once.
    """
    check_count("shingle_words", shingle_words)
    check_fraction("threshold", threshold)
    items = benchmark.select("item_id", _normalized_words().alias("words")).filter(
        F.size("words") > 0
    )
    items = items.withColumn("wording", unhex(md5(array_join("words", " "))))
    shingles = stored(_build_item_shingles(items, shingle_words, threshold))
    signature_lookup = Lookup(_build_signatures(shingles), ["hash"])
    partitions = (
        signature_lookup.table.groupBy("width", "partition")
        .agg(F.min("needed").alias("needed"), F.max("hash").alias("cutoff"))
        .collect()
    )
    widths = sorted({partition.width for partition in partitions}) or [shingle_words]
    probes = reduce(
        DataFrame.union,
        (_build_probe_hashes(docs, partitions, width) for width in widths),
    )
    candidates = stored(
        signature_lookup.join(probes)
        .groupBy(*ROW_KEY, "wording", "hits")
        .count()
        .filter("count >= hits")
        .select(*ROW_KEY, "wording")
    )
    matches = stored(_verify_candidates(docs, candidates, shingles, widths))
    item_id_lookup = Lookup(items.select("wording", "item_id").distinct(), ["wording"])
    return item_id_lookup.join(matches).select(*ROW_KEY, "item_id", "containment")


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matched item count (``n_items``).

    ``item_id`` and ``containment`` describe the item with the highest containment, with ties broken
    by smallest id, and are null for clean rows. Rows with null or empty text are clean.
    """
    best_match = F.min(struct(-col("containment"), col("item_id").isNull(), "item_id"))
    match_summary = (
        contained_items(docs, benchmark, shingle_words, threshold)
        .groupBy(*ROW_KEY)
        .agg(
            count("*").alias("n_items"),
            best_match.alias("best"),
            F.max("containment").alias("most"),
        )
    )
    return (
        docs.select(*row_key(), document_id())
        .join(match_summary, ROW_KEY, "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            col("most").alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a ``benchmark`` item; see :func:`contained_items`."""
    matched_keys = contained_items(docs, benchmark, shingle_words, threshold).select(
        *ROW_KEY
    )
    clean_docs = wrap_with_row_key(docs).join(
        broadcast_if_small(matched_keys, matched_keys.count()), ROW_KEY, "anti"
    )
    return clean_docs.select("row.*")
