"""Find and remove long repeated passages with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Spark sorts the suffixes at which a repeat can start. A stack-based scan over their longest common prefix (LCP) array
traverses the LCP interval tree. An interval whose suffixes are preceded by different bytes is a maximal repeat, and
it contains all occurrences of that repeat, not just adjacent pairs in the array.

The array is scanned in slices of bounded size, so a passage may occur any number of times. Intervals that touch a
slice boundary may continue in the next slice. They are resolved by a second scan over *stems*: the few distinct
prefixes that a slice's suffixes share with its first or last suffix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, md5, substring, xxhash64
from xxhash import xxh3_64_intdigest

from cleansheet.functions.sql import aliased_columns
from cleansheet.llm.arrays import (
    lengths_to_offsets,
    build_struct_list_array,
    lengths_to_segment_ids,
    concat_ranges,
)
from cleansheet.llm.blocks import Block, map_blocks, decompress_array
from cleansheet.llm.scratch import materialise, workspace
from cleansheet.llm.shared_passages import find_shared_spans, with_ngram_doc_counts
from cleansheet.llm.suffix_selection import (
    MIXED,
    MIN_WINDOW,
    select_head_suffixes,
    build_text_blocks,
)
from cleansheet.operators.skew import (
    hot_keys,
    lookup,
    disable_broadcast,
    with_hot_key_columns,
)

_REPEATS_TYPE = (
    "array<struct<repeat_id: bigint, length: bigint, n_occurrences: bigint>>"
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_CLEANED_SCHEMA = f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary"


class LcpInterval(NamedTuple):
    """A maximal range ``[first, stop)`` of suffixes that share a prefix of ``length`` bytes."""

    length: int
    first: int
    stop: int


def find_maximal_repeats(
    documents: DataFrame, min_bytes: int = 400, max_heads: int = 16
) -> DataFrame:
    """Find the substrings that occur more than once and cannot be extended without losing an occurrence.

    Texts are compared as UTF-8 bytes. A repeat never crosses a document boundary, but its occurrences may be in the
    same document and may overlap. Null and empty texts have no repeats, and duplicate rows count as separate copies.

    Args:
        documents: The corpus.
        min_bytes: The minimum repeat length, at least 8.
        max_heads: A repeated region with more repeat start positions than this, as in periodic text, is split into
            overlapping chunks. Its long repeats are then reported in fragments that cover the same bytes.

    Returns:
        One row per occurrence: the ``repeat_id``, its ``length`` and ``n_occurrences``, ``doc_id`` and ``start``.
    """
    with workspace(documents.sparkSession) as save_result:
        suffix_repeats = save_result(
            _find_repeats_by_suffix(
                _build_blocks(documents, min_bytes), min_bytes, max_heads
            )
        )
    occurrences = suffix_repeats.selectExpr("inline(repeats)", "places").selectExpr(
        "*", "inline(places)"
    )
    return occurrences.drop("places", "place")


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    max_heads: int = 16,
    shared_words: int | None = None,
) -> DataFrame:
    """Remove every occurrence found by :func:`find_maximal_repeats` from the texts, including the first.

    Repeats are detected in the input, not in the remaining text, and ``max_heads`` doesn't change the result.

    Returns:
        For each row, its ``doc_id``, ``n_bytes``, the removed ``spans`` (merged ``[start, end)`` ranges) and the
        ``kept`` bytes. A span boundary may split a character, so these bytes may not be valid UTF-8.

        If ``shared_words`` is set, also the ``shared`` spans of the input, removed or not: those covered by word
        n-grams of that size that also occur in another row. Words are split on ASCII whitespace and compared by
        hash, case-sensitively.
    """
    if shared_words is not None and shared_words < 1:
        raise ValueError(f"shared_words must be at least 1, not {shared_words}")
    blocks = _build_blocks(documents, min_bytes)
    with workspace(documents.sparkSession) as save_result:
        suffix_repeats = _find_repeats_by_suffix(blocks, min_bytes, max_heads)
        longest_repeat = expr(
            "struct(places.place AS places, array_max(repeats.length) AS length)"
        )
        removals = save_result(
            suffix_repeats.groupBy("block").agg(
                collect_list(longest_repeat).alias("cuts")
            )
        )
    texts = blocks.select("block", "rows", "lengths", "text", "max_words")
    schema = _CLEANED_SCHEMA
    if shared_words:
        texts = with_ngram_doc_counts(texts, shared_words)
        schema = f"{schema}, shared {_SPANS_TYPE}"
    return map_blocks(
        texts.join(disable_broadcast(removals), "block", "left"),
        partial(_remove_block_repeats, shared_words),
        schema,
    )


def find_maximal_intervals(
    suffixes: Sequence[bytes],
    lcp: Sequence[int],
    prev_bytes: Sequence[int],
    counts: Sequence[int],
    min_bytes: int,
) -> Iterator[LcpInterval]:
    """Traverse the LCP intervals of sorted suffixes bottom-up and yield those that are maximal repeats.

    Args:
        suffixes: The suffix array's entries.
        lcp: The length of the longest common prefix of each entry and the next.
        prev_bytes: The byte preceding each entry, or :data:`MIXED`.
        counts: The number of identical suffixes that each entry represents.
        min_bytes: The minimum repeat length.
    """
    stack = [[0, 0, MIXED]]
    for index, (suffix, next_lcp, prev_byte, count) in enumerate(
        zip(suffixes, [*lcp, 0], prev_bytes, counts)
    ):
        first = index
        if count > 1 and len(suffix) > stack[-1][0]:
            stack.append([len(suffix), index, prev_byte])
        while stack[-1][0] > next_lcp:
            length, first, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else MIXED
            if prev_byte == MIXED and length >= min_bytes:
                yield LcpInterval(length, first, index + 1)
        if stack[-1][0] < next_lcp:
            stack.append([next_lcp, first, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = MIXED


def _build_blocks(documents: DataFrame, min_bytes: int) -> DataFrame:
    if min_bytes < MIN_WINDOW:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW}, not {min_bytes}")
    return build_text_blocks(documents, min_bytes)


def _find_repeats_by_suffix(
    blocks: DataFrame, min_bytes: int, max_heads: int
) -> DataFrame:
    """Return the ``block`` and ``places`` of each suffix, with all the ``repeats`` that start there."""
    suffixes = select_head_suffixes(blocks, min_bytes, max_heads)
    schema = f"block bigint, places {suffixes.schema['places'].dataType.simpleString()}, before int"
    suffix_array = _build_suffix_array(suffixes, min_bytes)
    scanned = materialise(
        suffix_array.mapInArrow(
            partial(_scan_slices, min_bytes),
            f"{schema}, repeats {_REPEATS_TYPE}, stem binary",
        )
    )

    def scan_stems(stems: pa.Table) -> pa.Table:
        stems = stems.sort_by("stem")
        prefixes = stems["stem"].to_pylist()
        repeats = _scan_suffixes(
            prefixes,
            _compute_lcp_array(prefixes),
            stems["before"],
            stems["n"],
            min_bytes,
            np.zeros(len(prefixes)),
        )
        return pa.table({"stem_key": stems["stem_key"], "shorter": repeats})

    boundary_suffixes = scanned.filter("stem IS NOT NULL").withColumn(
        "stem_key", md5("stem")
    )
    stems = boundary_suffixes.groupBy("stem_key", "stem").agg(
        *aliased_columns(
            n="sum(size(places))",
            before=f"IF(min(before) = max(before), min(before), {MIXED})",
        )
    )
    by_head = stems.withColumn(
        "head", xxhash64(substring("stem", 1, min_bytes))
    ).groupBy("head")
    stem_repeats = materialise(
        by_head.applyInArrow(scan_stems, f"stem_key string, shorter {_REPEATS_TYPE}")
    )
    resolved = lookup(boundary_suffixes, stem_repeats, "stem_key")
    resolved = resolved.selectExpr(
        "block", "places", "concat(repeats, shorter) AS repeats"
    )
    return resolved.union(
        scanned.filter("stem IS NULL").select(*resolved.columns)
    ).filter("size(repeats) > 0")


def _build_suffix_array(suffixes: DataFrame, min_bytes: int) -> DataFrame:
    """Sort the suffixes of each head. Heads too frequent for one task are range-partitioned by suffix and block."""
    suffixes = suffixes.withColumn("head", xxhash64(substring("suffix", 1, min_bytes)))
    if hot_heads := hot_keys(suffixes, ["head"]):
        secondary_key = expr("IF(_pieces IS NULL, NULL, (suffix, block))")
        partitioned = with_hot_key_columns(
            suffixes, hot_heads.table, ["head"]
        ).repartitionByRange("head", secondary_key)
    else:
        partitioned = suffixes.repartitionByRange("head")
    return partitioned.sortWithinPartitions("head", "suffix")


def _scan_slices(
    min_bytes: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices:
        suffixes = batch["suffix"].to_pylist()
        lcp = _compute_lcp_array(suffixes)
        lcp_with_first = np.minimum.accumulate([len(suffixes[0]), *lcp])
        lcp_with_last = np.minimum.accumulate([len(suffixes[-1]), *lcp[::-1]])[::-1]
        stem_lengths = np.maximum(lcp_with_first, lcp_with_last)
        repeats = _scan_suffixes(
            suffixes,
            lcp,
            batch["before"],
            batch["places"].value_lengths(),
            min_bytes,
            stem_lengths,
        )
        stems = [
            suffix[:length] if length >= min_bytes else None
            for suffix, length in zip(suffixes, stem_lengths.tolist())
        ]
        scanned = batch.select(["block", "places", "before"]).append_column(
            "repeats", repeats
        )
        yield scanned.append_column("stem", pa.array(stems, pa.binary()))


def _scan_suffixes(
    suffixes: list[bytes],
    lcp: list[int],
    prev_bytes: pa.Array,
    counts: pa.Array,
    min_bytes: int,
    stem_lengths: np.ndarray,
) -> pa.ListArray:
    """For each suffix, return the maximal repeats that are prefixes of it and are longer than its stem."""
    intervals = find_maximal_intervals(
        suffixes, lcp, prev_bytes.to_pylist(), counts.to_pylist(), min_bytes
    )
    complete = [
        interval
        for interval in intervals
        if interval.length > stem_lengths[interval.first]
    ]
    repeat_ids = np.array(
        [
            xxh3_64_intdigest(suffixes[interval.first][: interval.length])
            for interval in complete
        ],
        np.uint64,
    )
    lengths, starts, stops = np.array(complete, np.int64).reshape(-1, 3).T
    suffix_idx = concat_ranges(starts, stops - starts)
    cumulative_counts = lengths_to_offsets(counts.to_numpy())
    interval_idx = lengths_to_segment_ids(stops - starts)[
        np.argsort(suffix_idx, kind="stable")
    ]
    return build_struct_list_array(
        np.bincount(suffix_idx, minlength=len(suffixes)),
        repeat_id=repeat_ids.view(np.int64)[interval_idx],
        length=lengths[interval_idx],
        n_occurrences=(cumulative_counts[stops] - cumulative_counts[starts])[
            interval_idx
        ],
    )


def _compute_lcp_array(suffixes: Sequence[bytes]) -> list[int]:
    lcp = []
    for suffix, next_suffix in pairwise(suffixes):
        length = min(len(suffix), len(next_suffix))
        differing_bits = (
            int.from_bytes(suffix[:length]) ^ int.from_bytes(next_suffix[:length])
        ).bit_length()
        lcp.append(length - (differing_bits + 7) // 8)
    return lcp


def _remove_block_repeats(shared_words: int | None, block: Block) -> dict[str, object]:
    data = decompress_array(block["text"], np.uint8)
    removal_mask = np.zeros(len(data), bool)
    for removal in block["cuts"] or ():
        for position in removal["places"]:
            removal_mask[position : position + removal["length"]] = True
    spans, cleaned_texts = [], []
    for start, end in pairwise(lengths_to_offsets(block["lengths"]).tolist()):
        doc_mask = removal_mask[start:end]
        boundaries = np.flatnonzero(
            np.diff(doc_mask, prepend=False, append=False)
        ).tolist()
        spans.append(list(zip(boundaries[::2], boundaries[1::2])))
        cleaned_texts.append(data[start:end][~doc_mask].tobytes())
    columns = {
        "doc_id": block["rows"].field("doc_id"),
        "n_bytes": block["lengths"],
        "spans": spans,
        "kept": cleaned_texts,
    }
    if shared_words:
        columns["shared"] = find_shared_spans(shared_words, block)
    return columns
