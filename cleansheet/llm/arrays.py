"""Word and sliding-window hashing, plus array utilities shared by several operators' tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Multipliers from the SplitMix64 generator's output function.
_HASH_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_HASH_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def hash_words(text: bytes) -> np.ndarray:
    """Split ``text`` on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * _HASH_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(31)
    mixed += second
    mixed *= _HASH_MULTIPLIER_2
    return mixed


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, merge_fn: Callable, covered: int = 1
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. Each input value already spans ``covered`` positions."""
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = merge_fn(values[:-step], values[step:])
        covered += step
    return values


def build_shingle_set(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of ``shingle_size`` words.

    Shorter input produces a single shingle, and empty input produces none.
    """
    shingle_size = min(shingle_size, len(word_hashes))
    shingles = np.sort(
        reduce_sliding_windows(word_hashes, shingle_size, chain)
        + np.uint64(shingle_size)
    )
    return shingles[mark_run_starts(shingles)]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` that occur in ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_struct_list_array(
    lengths: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array of structs from flat columns and the length of each list."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), structs
    )
