"""NumPy and Arrow helpers for executor-side steps that process one block of texts at a time."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 16

# Odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, in order, into blocks of about ``target_bytes``. ``text`` must be non-null."""
    pending: list[pa.RecordBatch] = []
    carry_bytes = 0
    for batch in filter(len, batches):
        end_offsets = (
            carry_bytes
            + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )[1:]
        )
        first_row = 0
        for last_row in np.flatnonzero(np.diff(end_offsets // target_bytes, prepend=0)):
            yield pa.concat_batches([*pending, batch[first_row : last_row + 1]])
            pending, first_row = [], last_row + 1
        if first_row < len(batch):
            pending.append(batch[first_row:])
        carry_bytes = end_offsets[-1] % target_bytes
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return all positions covered by the given spans, concatenated in span order."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def rolling_reduce(
    combine: Callable, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The final step's two halves may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive unsigned 64-bit hashes."""
    mixed = left * _HASH_MULTIPLIER
    mixed += right
    mixed ^= mixed >> 29
    mixed *= _MIX_MULTIPLIER
    return mixed


def gram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive symbols."""
    return rolling_reduce(chain_hashes, symbols.astype(np.uint64, copy=False), length)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words as a flat, dictionary-encoded binary array, and the word count per text."""
    splits = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = splits.values.view(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    word_counts = np.diff(lengths_to_offsets(is_word)[splits.offsets.to_numpy()])
    return words.filter(is_word).dictionary_encode(), word_counts


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    word_bytes = words.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` by ``lengths`` and serialize each segment as little-endian uint32."""
    offsets = pa.array(lengths_to_offsets(lengths) * 4, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values, "<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )
