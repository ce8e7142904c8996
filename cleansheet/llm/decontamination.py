"""Detect benchmark contamination with a size-partitioned MinHash search and exact containment verification.

A short item has near-zero Jaccard similarity with a long document that quotes it, so no single sketch size suits
all pairs. As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by size, and the search is tuned
for each pair of partitions. Sketches use one-permutation MinHash (Li, Owen and Zhang, 2012): the hash range is
split into equal bins, a sketch holds the minimum hash per bin, and two sets that match in a bin are candidates.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cleansheet.functions.sql import aliased_columns
from cleansheet.llm.arrays import (
    lengths_to_offsets,
    isin_sorted,
    lengths_to_segment_ids,
    concat_ranges,
    build_shingle_set,
    hash_words,
)
from cleansheet.llm.documents import DOC_KEY, TEXT_BYTES, DOCUMENT_STRUCT, map_texts
from cleansheet.llm.scratch import materialise
from cleansheet.runtime import union_all

_MATCHES_SCHEMA = (
    "matches array<struct<item_id: bigint, n_item_shingles: bigint, n_shared: bigint>>"
)

# Per-item memory overhead, expressed in equivalent bytes of text.
_ITEM_OVERHEAD = 32

_ASCII_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# In UTF-8: typographic spaces, dashes and quotes (U+2000 to U+203F), then the no-break space and ¡ « » ¿.
_UNICODE_PUNCTUATION = re.compile(rb"\xe2\x80[\x80-\xbf]|\xc2[\xa0\xa1\xab\xbb\xbf]")


@dataclass(frozen=True)
class ContainmentSearch:
    """Contamination threshold and search parameters.

    Attributes:
        width: Number of words per shingle. ASCII case is ignored and punctuation is treated as whitespace, so
            quotation marks or markup around a short item don't prevent a match.
        percent: Minimum percentage of an item's shingles that a document must contain.
        miss_rate: Acceptable false-negative rate for pairs at the threshold. Pairs below it are never reported.
        block_bytes: Target bytes of benchmark text per broadcast index. A larger benchmark is split into blocks,
            each of which requires one pass over the documents.
    """

    width: int = 5
    percent: int = 80
    miss_rate: float = 1e-4
    block_bytes: int = 2**24

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError(f"Not a usable search: {self}")

    def bin_bits(self, document_class: int, item_class: int) -> int:
        """Return the fewest leading hash bits to bin by to meet ``miss_rate``, given the set sizes' bit lengths."""
        min_overlap = math.ceil(2 ** (item_class - 1) * self.percent / 100)
        max_union_size = 2**document_class + 2**item_class
        for bits in range(1, 64):
            load_factor = max_union_size / 2**bits
            bin_min_probability = -math.expm1(-load_factor) / load_factor
            if (1 - bin_min_probability) ** min_overlap <= self.miss_rate:
                return bits
        return 64


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) that each document contains, without shuffling texts.

    Null texts and texts without words never match. A text shorter than the shingle width forms a single shingle, so
    such an item only matches a document of exactly those words. Duplicate rows on either side yield duplicate pairs.

    Returns:
        ``doc_id``, ``doc_key``, ``item_id``, ``n_item_shingles``, ``n_shared`` and their ratio, ``containment``.
    """
    block_results = (
        map_texts(documents, matcher, _MATCHES_SCHEMA, ("doc_id", DOC_KEY))
        for matcher in _build_matchers(benchmark, search)
    )
    pairs = union_all(block_results).selectExpr("doc_id", "doc_key", "inline(matches)")
    return pairs.selectExpr("*", "n_shared / n_item_shingles AS containment")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, maximum ``containment`` and matched ``item_ids``."""
    pairs = find_benchmark_items(documents, benchmark, search)
    matches_by_doc = pairs.groupBy("doc_key").agg(
        *aliased_columns(
            highest="max(containment)", items="sort_array(collect_set(item_id))"
        )
    )
    return (
        documents.selectExpr("doc_id", DOC_KEY)
        .join(materialise(matches_by_doc), "doc_key", "left")
        .selectExpr(
            "doc_id",
            "highest IS NOT NULL AS contaminated",
            "coalesce(highest, 0) AS containment",
            "coalesce(items, array()) AS item_ids",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, without a shuffle. All columns are preserved."""
    for block_id, matcher in enumerate(_build_matchers(benchmark, search)):
        with_matches = map_texts(
            materialise(documents) if block_id else documents,
            matcher,
            _MATCHES_SCHEMA,
            [DOCUMENT_STRUCT],
        )
        documents = with_matches.filter("size(matches) = 0").select("document.*")
    return documents


def with_passages(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Add each item's passages as rows with the same id, so that partially quoted items are also detected.

    A question may be quoted without its answer, and line deduplication removes lines from a quoted item. A passage
    is a minimal span of consecutive lines with at least ``min_words`` words. The default is the overlap that
    Brown et al. (2020) count as contamination. All input rows are preserved, including nulls and duplicates.

    Returns:
        ``item_id`` and ``text``, with null texts replaced by empty strings.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, not {min_words}")

    def add_passages(texts: pa.Array) -> dict[str, list]:
        return {
            "texts": [
                list(dict.fromkeys([text, *_split_passages(text, min_words)]))
                for text in texts.to_pylist()
            ]
        }

    items = map_texts(benchmark, add_passages, "texts array<string>", ["item_id"])
    return items.selectExpr("item_id", "explode(texts) AS text")


def _split_passages(text: bytes, min_words: int) -> Iterator[bytes]:
    lines = text.split(b"\n")
    word_offsets = lengths_to_offsets(
        [len(_normalise_text(line).split()) for line in lines]
    )
    stops = np.searchsorted(word_offsets, word_offsets + min_words)
    # Among spans that end on the same line, keep the shortest, which is the one that starts last.
    return (
        b"\n".join(lines[start : stops[start]])
        for start in np.flatnonzero(np.diff(stops))
    )


def _build_matchers(
    benchmark: DataFrame, search: ContainmentSearch
) -> list[Callable[[pa.Array], dict]]:
    """Build one function per benchmark block that searches a batch of texts for the block's items."""
    items = benchmark.selectExpr("CAST(item_id AS BIGINT)", TEXT_BYTES)
    total_bytes = items.selectExpr(
        f"coalesce(sum(length(text) + {_ITEM_OVERHEAD}), 1)"
    ).first()[0]
    n_blocks = math.ceil(total_bytes / search.block_bytes)
    sc = benchmark.sparkSession.sparkContext
    blocks = (
        items.filter(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}")
        for block_id in range(n_blocks)
    )
    return [
        partial(
            _search_index,
            search,
            sc.broadcast(_build_index(block.toArrow(), search.width)),
        )
        for block in blocks
    ]


def _normalise_text(text: bytes) -> bytes:
    return (
        _UNICODE_PUNCTUATION.sub(b" ", text)
        .translate(_ASCII_PUNCTUATION_TO_SPACES)
        .lower()
    )


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    return build_shingle_set(hash_words(_normalise_text(text)), width)


def _build_index(
    items: pa.Table, width: int
) -> tuple[list, list[np.ndarray], dict[int, tuple]]:
    """Return the item ids, their shingle sets, and each size class's sorted hashes, XOR deltas and item indices."""
    shingle_sets = [_hash_shingles(text, width) for text in items["text"].to_pylist()]
    hashes, xor_deltas, item_indices, size_classes = _flatten_shingle_sets(shingle_sets)
    partitions = {}
    for size_class in np.unique(size_classes[size_classes > 0]).tolist():
        positions = np.flatnonzero(size_classes[item_indices] == size_class)
        positions = positions[np.argsort(hashes[positions])]
        partitions[size_class] = (
            hashes[positions],
            xor_deltas[positions],
            item_indices[positions],
        )
    return items["item_id"].to_pylist(), shingle_sets, partitions


def _flatten_shingle_sets(shingle_sets: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Flatten sorted sets into hashes, XOR deltas and set indices, and return these with each set's size class.

    A hash's delta is its XOR with the previous hash in the set. A hash is the minimum of its bin if and only if
    its delta is at least the bin width, so a single array encodes the sketches for every bin count.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    hashes = np.concatenate([np.empty(0, np.uint64), *shingle_sets])
    xor_deltas = hashes ^ np.roll(hashes, 1)
    xor_deltas[lengths_to_offsets(sizes)[:-1][sizes > 0]] = np.iinfo(np.uint64).max
    return hashes, xor_deltas, lengths_to_segment_ids(sizes), np.frexp(sizes)[1]


def _search_index(
    search: ContainmentSearch, index: Broadcast, texts: pa.Array
) -> dict[str, list]:
    item_ids, item_sets, partitions = index.value
    doc_sets = [_hash_shingles(text, search.width) for text in texts.to_pylist()]
    hashes, xor_deltas, row_indices, size_classes = _flatten_shingle_sets(doc_sets)
    matches: list[list] = [[] for _ in doc_sets]
    for item_class, (item_hashes, item_xor_deltas, item_indices) in partitions.items():
        class_bin_widths = [
            2 ** (64 - search.bin_bits(size_class, item_class))
            for size_class in range(size_classes.max() + 1)
        ]
        bin_widths = np.array(class_bin_widths, np.uint64)[size_classes]
        sketch_positions = np.flatnonzero(xor_deltas >= bin_widths[row_indices])
        hits = sketch_positions[isin_sorted(hashes[sketch_positions], item_hashes)]
        rows, row_starts = np.unique(row_indices[hits], return_index=True)
        for row, min_hashes in zip(rows, np.split(hashes[hits], row_starts[1:])):
            low = np.searchsorted(item_hashes, min_hashes)
            high = np.searchsorted(item_hashes, min_hashes, "right")
            entries = concat_ranges(low, high - low)
            for item in np.unique(
                item_indices[entries[item_xor_deltas[entries] >= bin_widths[row]]]
            ):
                n_shared = np.count_nonzero(isin_sorted(item_sets[item], doc_sets[row]))
                if 100 * n_shared >= search.percent * len(item_sets[item]):
                    matches[row].append(
                        (item_ids[item], len(item_sets[item]), n_shared)
                    )
    return {"matches": matches}
