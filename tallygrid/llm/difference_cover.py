"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np

_COMPARED_BYTES = 2**20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be between 1 and 2**31."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.zeros(n + 4, np.int64)
    text[:n] = symbols
    base = max(int(text.max()), n) + 1
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    sample = _sort_sample_suffixes(text, pairs, base, n)
    ranks = np.zeros(n + 4, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # A non-sample suffix and any other suffix both reach sampled positions at offset 1 or 2.
    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * base + ranks[1:][starts]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * base + ranks[2:][starts]

    non_sample = 3 * np.argsort(one_symbol_key(np.arange(0, n, 3)))
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(
            one_symbol_key(sample.compress(is_mod1)), one_symbol_key(non_sample)
        )
        + np.searchsorted(
            two_symbol_key(sample.compress(~is_mod1)), two_symbol_key(non_sample)
        )
    )
    merged = np.full(n, -1)
    merged[merge_positions] = non_sample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def _sort_sample_suffixes(
    text: np.ndarray, pairs: np.ndarray, base: int, n: int
) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by their leading triples, recursing on ties.

    The mod-1 class always ends with a padded triple, which separates it from the mod-2 class.
    """
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = pairs[sample] * base + text[2:][sample]
    order = np.argsort(triples)
    sorted_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if sorted_ranks[-1] < len(sample):
        triple_ranks = np.empty_like(sample)
        triple_ranks[order] = sorted_ranks
        del triples, order, sorted_ranks
        order = suffix_array(triple_ranks)
    sample = sample[order]
    return sample[1:] if n % 3 == 1 else sample


def equals_next(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Check whether each adjacent pair of suffixes in ``starts`` shares a prefix of ``length``."""
    prefixes = np.lib.stride_tricks.sliding_window_view(text, length)
    batch_size = max(1, _COMPARED_BYTES // length)
    is_equal = np.zeros(max(len(starts) - 1, 0), bool)
    for offset in range(0, len(is_equal), batch_size):
        batch = prefixes[starts[offset : offset + batch_size + 1]]
        is_equal[offset : offset + batch_size] = (batch[1:] == batch[:-1]).all(axis=1)
    return is_equal
