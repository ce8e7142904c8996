"""Find the passages that a document shares with other documents by matching word n-grams.

A byte-length threshold misses long passages of short words, and copies with different line wrapping. To catch these,
every word n-gram of a given size is hashed, and its document frequency is counted across the corpus.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from cleansheet.llm.arrays import (
    lengths_to_offsets,
    chain,
    mark_run_starts,
    build_struct_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_sliding_windows,
)
from cleansheet.llm.blocks import (
    Block,
    AggregationSpec,
    aggregate_by_key,
    lookup_totals,
    decompress_array,
    with_totals,
)
from cleansheet.llm.suffix_selection import once_or_more

# Each n-gram is shuffled as an 8-byte hash and a 1-byte count.
_BYTES_PER_RUN = 9

# Hashing this many n-grams at a time keeps the arrays in the CPU cache.
_STRIDE = 2**13

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class _BlockWords(NamedTuple):
    """A block's concatenated ``text``, with the ``offsets`` of its documents and the byte spans of its words."""

    text: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def with_ngram_doc_counts(blocks: DataFrame, width: int) -> DataFrame:
    """Add a ``holders`` column with the document count, capped at 2, of each n-gram of ``width`` words."""
    sizes = blocks.selectExpr(
        "aggregate(lengths, 0L, (total, n) -> total + n) AS n_bytes", "max_words"
    )
    n_bytes, max_words = sizes.selectExpr(
        "coalesce(sum(n_bytes), 0)", "coalesce(sum(max_words), 0)"
    ).first()
    # Limit each pass's shuffle to twice the corpus size, however short the words are.
    n_passes = max(1, math.ceil(_BYTES_PER_RUN * max_words / max(2 * n_bytes, 1)))
    agg_spec = AggregationSpec(partial(_entries, width), np.uint8, once_or_more)
    return with_totals(
        blocks, aggregate_by_key(blocks, agg_spec, max_words, n_passes), "holders"
    )


def find_shared_spans(width: int, block: Block) -> pa.ListArray:
    """Return the byte spans covered by shared n-grams in each document of a :func:`with_ngram_doc_counts` block."""
    words = _split_words(block)
    hashes, positions, ngram_counts = _hash_ngrams(words, width)
    is_shared = lookup_totals(hashes, block["holders"], np.uint8) > 1
    positions = positions[is_shared]
    doc_idx = lengths_to_segment_ids(ngram_counts)[is_shared]
    is_span_start = mark_run_starts(doc_idx) | (np.diff(positions, prepend=0) > width)
    first_words = positions[is_span_start]
    last_words = positions[np.roll(is_span_start, -1)] + width - 1
    offsets = words.offsets[doc_idx[is_span_start]]
    n_spans = np.bincount(doc_idx[is_span_start], minlength=len(ngram_counts))
    return build_struct_list_array(
        n_spans,
        start=words.starts[first_words] - offsets,
        end=words.ends[last_words] - offsets,
    )


def _entries(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and a mask that counts each distinct hash once per document."""
    hashes, _, ngram_counts = _hash_ngrams(_split_words(block), width)
    for start, end in pairwise(lengths_to_offsets(ngram_counts).tolist()):
        hashes[start:end].sort()
    return hashes, mark_run_starts(hashes) | mark_run_starts(
        lengths_to_segment_ids(ngram_counts)
    )


def _split_words(block: Block) -> _BlockWords:
    data, offsets = decompress_array(block["text"], np.uint8), lengths_to_offsets(
        block["lengths"]
    )
    # Spaces separate the texts, and the padding allows an 8-byte read from the start of any word.
    text = b" ".join(
        [b"", *(data[start:end] for start, end in pairwise(offsets.tolist())), b" " * 8]
    )
    data = np.frombuffer(text, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(mark_run_starts(is_space))
    return _BlockWords(
        text, offsets + np.arange(len(offsets)) + 1, boundaries[1::2], boundaries[2::2]
    )


def _hash_ngrams(
    words: _BlockWords, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and first word index of each n-gram within a document, and the n-gram count per document."""
    hashes = [np.empty(0, np.uint64)]
    for start in range(0, len(words.starts) - width + 1, _STRIDE):
        chunk = slice(start, start + _STRIDE + width - 1)
        hashes.append(
            reduce_sliding_windows(
                _hash_word_spans(words.text, words.starts[chunk], words.ends[chunk]),
                width,
                chain,
            )
        )
    doc_word_offsets = np.searchsorted(words.starts, words.offsets)
    ngram_counts = np.maximum(np.diff(doc_word_offsets) - width + 1, 0)
    positions = concat_ranges(doc_word_offsets[:-1], ngram_counts)
    return np.concatenate(hashes)[positions], positions, ngram_counts


def _hash_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words in bulk from their length and first and last 8 bytes. Words over 16 bytes are hashed individually."""
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    lengths = ends - starts
    hashes = chain(
        uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip"),
        lengths.view(np.uint64),
    )
    over_8_idx = np.flatnonzero(lengths > 8)
    over_16_idx = np.flatnonzero(lengths > 16)
    hashes[over_8_idx] = chain(uint64_view[ends[over_8_idx] - 8], hashes[over_8_idx])
    long_words = (
        text[start:end]
        for start, end in zip(starts[over_16_idx].tolist(), ends[over_16_idx].tolist())
    )
    hashes[over_16_idx] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(over_16_idx)
    )
    return hashes
