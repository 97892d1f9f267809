"""Brute-force reference implementations of the text operators."""

import math
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations

import xxhash
from tokenizers import Tokenizer

from tallygrid.llm.queries import default_tokenizer


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def windows(symbols: Sequence, length: int) -> list:
    return [
        symbols[start : start + length] for start in range(len(symbols) - length + 1)
    ]


def assign_fold(doc_id: int | None, n_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def repeated_window_masks(
    texts: Sequence[bytes | tuple], length: int
) -> list[bytearray]:
    """Return a mask per text, with 1 for each symbol in a window that occurs more than once."""
    hashes = [list(map(hash, windows(text, length))) for text in texts]
    counts = Counter(
        window_hash for text_hashes in hashes for window_hash in text_hashes
    )
    masks = [bytearray(len(text)) for text in texts]
    for text_hashes, mask in zip(hashes, masks):
        for start, window_hash in enumerate(text_hashes):
            if counts[window_hash] > 1:
                mask[start : start + length] = b"\1" * length
    return masks


class NgramModel:
    """An n-gram language model with interpolated absolute discounting, computed recursively."""

    def __init__(
        self, texts: Iterable[str | None], order: int, discount: float = 0.75
    ) -> None:
        self.order, self.discount = order, discount
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(order)
        )
        self.totals, self.followers = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1

    def grams(self, text: str | None) -> list[tuple]:
        return windows(
            (*[" start"] * (self.order - 1), *lower_words(text), " end"), self.order
        )

    def probability(self, ngram: tuple) -> float:
        history = ngram[:-1]
        count = self.counts[ngram]
        total = self.totals[history]
        n_types = self.followers[history]
        if len(ngram) == 1:
            return (count + 0.5) / (total + 0.5 * (n_types + 1))
        backoff_prob = self.probability(ngram[1:])
        if not total:
            return backoff_prob
        return (
            max(count - self.discount, 0) + self.discount * n_types * backoff_prob
        ) / total

    def score(self, text: str | None, length: int) -> float:
        return sum(
            math.log10(self.probability(ngram[-length:])) for ngram in self.grams(text)
        )


@cache
def simhash(text: str | None) -> int:
    tokens = lower_words(text)
    shingles = windows(tokens, min(3, len(tokens))) if tokens else []
    bits = "".join(
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    )
    majority_bits = (
        2 * bits[position::64].count("1") > len(shingles) for position in range(64)
    )
    return int("".join("01"[bit] for bit in majority_bits), 2)


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def near_duplicate_components(
    fingerprints: Iterable[int], radius: int
) -> dict[int, frozenset]:
    distinct = set(fingerprints)
    edges = (pair for pair in combinations(distinct, 2) if distance(*pair) <= radius)
    return components(distinct, edges)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@cache
def _shingles(text: str | None, width: int) -> frozenset:
    return frozenset(windows(_letter_runs(text), width))


@cache
def _letter_runs(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"(?:[^\W_]|[\u0300-\u036f])+", (text or "").lower()))


def containment(item: str | None, text: str | None) -> float:
    width = min(5, len(_letter_runs(item)))
    if not width:
        return 0.0
    return len(_shingles(item, width) & _shingles(text, width)) / len(
        _shingles(item, width)
    )


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer().removeprefix("file:"))


@cache
def token_ids(text: str | None) -> tuple[int, ...]:
    return tuple(_tokenizer().encode(text or "", add_special_tokens=False).ids)


def as_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
