"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact tiled Hamming search.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. They are grouped
into tiles by popcount, and pairs of tiles are compared with vectorized XOR and bit counts. Pairs
whose popcounts differ by more than the radius are skipped. To avoid quadratic cost in the corpus
size, tiles are built within buckets: fingerprints within the radius match in at least two of
``radius + 2`` bit blocks (Manku, Jain and Das Sarma, 2007). The search has no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallygrid.functions.arrays import label_components
from tallygrid.llm.components import connected_components
from tallygrid.llm.corpus import (
    ROW_KEY,
    document_id,
    row_key,
    text_bytes,
    wrap_with_row_key,
)
from tallygrid.llm.settings import TILE_FINGERPRINTS
from tallygrid.llm.staging import stored, stored_step
from tallygrid.parameters import check_count
from tallygrid.plans.joins import Lookup, salted_join
from tallygrid.settings import shuffle_partitions

_SEED = 42
_BUCKET_KEY = ["mask", "masked"]
_TILE_PAIR_KEY = [*_BUCKET_KEY, "right_ones", "left_slice", "right_slice"]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    shingle_bytes = map(b" ".join, shingles)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingle_bytes, repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of ``text`` as a long: the bitwise majority of its XXH64 shingle hashes.

    Shingles are ASCII-lowercased word n-grams, weighted by frequency. A text with fewer than
    ``shingle_words`` words is a single shingle. Tied bits are 0, and a text without words yields 0.
    """
    check_count("shingle_words", shingle_words)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text_bytes()).alias("fingerprint")


def _build_bucket_masks(radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius match under at least one."""
    blocks = [
        sum(1 << bit for bit in range(start, 64, radius + 2))
        for start in range(radius + 2)
    ]
    unsigned_masks = sorted(
        {first | second for first, second in combinations(blocks, 2)}
    )
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _tiles(distinct: DataFrame, radius: int) -> DataFrame:
    """Group fingerprints by bucket, popcount (``ones``) and ``slice``. Skip singleton buckets."""
    masks = array(*(lit(mask).cast("long") for mask in _build_bucket_masks(radius)))
    bucketed = distinct.select("fingerprint", explode(masks).alias("mask")).withColumn(
        "masked", col("fingerprint").bitwiseAND(col("mask"))
    )
    n_slices = ceil(col("count") / TILE_FINGERPRINTS.get(distinct.sparkSession))
    candidate_buckets = bucketed.groupBy(*_BUCKET_KEY).count().filter("count > 1")
    return (
        Lookup(
            candidate_buckets.select(*_BUCKET_KEY, n_slices.alias("n_slices")),
            _BUCKET_KEY,
        )
        .join(bucketed)
        .groupBy(
            *_BUCKET_KEY,
            "n_slices",
            bit_count("fingerprint").alias("ones"),
            pmod(xxhash64("fingerprint"), "n_slices").alias("slice"),
        )
        .agg(collect_list("fingerprint").alias("tile"))
    )


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return at most one edge per fingerprint, connecting all cross-tile pairs within the radius."""
    left_idx, right_idx = np.nonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
    if len(left_idx) <= len(left) + len(right):
        return np.array([left[left_idx], right[right_idx]])
    nodes = np.concatenate([left, right])
    return np.array(
        [nodes, nodes[label_components(len(nodes), left_idx, right_idx + len(left))]]
    )


@stored_step
def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Return ``node, other`` edges with the same components as all pairs within ``radius`` bits.

    ``distinct`` must have one row per ``fingerprint``. It is scanned multiple times.
    """
    tiles = stored(_tiles(distinct, radius))
    all_slices = explode(sequence(lit(0).cast("long"), col("n_slices") - 1))
    left_df = tiles.withColumn(
        "right_ones", explode(sequence("ones", col("ones") + radius))
    ).select("*", col("slice").alias("left_slice"), all_slices.alias("right_slice"))
    right_df = tiles.withColumnsRenamed(
        {"ones": "right_ones", "slice": "right_slice"}
    ).withColumn("left_slice", all_slices)

    def prepare_join_side(df: DataFrame, tile_alias: str) -> DataFrame:
        keyed = df.select(*_TILE_PAIR_KEY, col("tile").alias(tile_alias))
        return keyed.repartition(shuffle_partitions(df.sparkSession), *_TILE_PAIR_KEY)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            edges = [
                _find_spanning_edges(
                    *(tile.values.to_numpy().view(np.uint64) for tile in pair), radius
                )
                for pair in zip(batch["left"], batch["right"])
            ]
            endpoints = np.sort(np.hstack(edges).view(np.int64), axis=0)
            yield pa.record_batch(list(endpoints), ["node", "other"])

    return (
        prepare_join_side(
            left_df.filter("ones < right_ones OR left_slice <= right_slice"), "left"
        )
        .join(prepare_join_side(right_df, "right"), _TILE_PAIR_KEY)
        .select("left", "right")
        .mapInArrow(compare_tiles, "node long, other long")
        .filter("node != other")
        .distinct()
    )


@stored_step
def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns the row key, ``doc_id``, ``fingerprint`` and ``first``, which holds the id and row key
    of the group's canonical row.
    """
    check_count("radius", radius, minimum=0)
    fingerprinted = stored(
        docs.select(*row_key(), document_id(), fingerprint(shingle_words))
    )
    sort_key = struct(col("doc_id").isNull().alias("is_unnamed"), "doc_id", *ROW_KEY)
    distinct = stored(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        close_links(distinct.select("fingerprint"), radius)
    )
    members = components.withColumnRenamed("node", "fingerprint")
    by_component = distinct.join(members, "fingerprint").groupBy("component")
    canonical = by_component.agg(F.min("first").alias("first_linked"))
    groups = distinct.join(
        salted_join(members, canonical, ["component"]), "fingerprint", "left"
    )
    groups = groups.select(
        "fingerprint", coalesce("first_linked", "first").alias("first")
    )
    # AQE splits the remaining, moderately skewed keys only if both join sides are shuffled.
    return salted_join(fingerprinted, stored(groups), ["fingerprint"])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``radius``. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    ``component_id`` is null only if every id in the group is null.
    """
    return _assign_duplicate_groups(docs, shingle_words, radius).select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each group from :func:`near_duplicate_groups`.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and
    text, one is kept arbitrarily.
    """
    is_first = expr(" AND ".join(f"{name} = first.{name}" for name in ROW_KEY))
    first_keys = (
        _assign_duplicate_groups(docs, shingle_words, radius)
        .filter(is_first)
        .select(*ROW_KEY)
    )
    return (
        wrap_with_row_key(docs)
        .join(first_keys, ROW_KEY, "semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )
