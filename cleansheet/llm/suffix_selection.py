"""Select the few suffixes of a corpus at which a long maximal repeat can start.

A full suffix array would be many times the size of the corpus. However, a maximal repeat at least one window long
starts with a *head*: a left-diverse window, meaning one that occurs more than once with different preceding bytes.
Heads are found in two stages. Equal windows have equal minimizers, so only windows containing a repeated minimizer
are candidates. The candidates are then aggregated by hash. Hash collisions can select extra suffixes but cannot
produce false repeats, because repeats are found by comparing bytes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cleansheet.llm.arrays import (
    lengths_to_offsets,
    chain,
    get_bytes_and_offsets,
    concat_ranges,
    reduce_sliding_windows,
)
from cleansheet.llm.blocks import (
    Block,
    AggregationSpec,
    aggregate_by_key,
    map_blocks,
    compress_array,
    to_blocks,
    lookup_totals,
    decompress_array,
    with_totals,
)
from cleansheet.llm.scratch import materialise, workspace

MIXED = 0xFF
"""Sentinel for the preceding byte at the start of a text, or when it varies by occurrence. Never valid in UTF-8."""

MIN_WINDOW = 8

# A window's state is its preceding byte, plus this flag if the window occurs more than once.
_REPEATED_FLAG = 0x100

_BLOCK_BYTES = 2**21

# Hashing this many bytes at a time keeps the arrays in the CPU cache.
_STRIDE = 2**15

_TEXT_BLOCK_SCHEMA = "lengths array<bigint>, text binary, minimizers binary, minimizer_gaps binary, max_words bigint"
_CANDIDATE_BLOCK_SCHEMA = (
    "block bigint, rows array<struct<doc_id: bigint, place: bigint, start: bigint, length: bigint, before: int>>, "
    "text binary, n_windows bigint"
)
_SUFFIXES_SCHEMA = "suffix binary, before int, block bigint, places array<struct<doc_id: bigint, start: bigint, place: bigint>>"


def build_text_blocks(documents: DataFrame, window: int) -> DataFrame:
    """Pack the texts' bytes into blocks, with their window minimizers and an upper bound on the word count."""

    def encode_block(texts: pa.Array) -> Block:
        data, offsets = get_bytes_and_offsets(texts)
        positions, hashes = _compute_minimizers(data, window)
        return {
            "lengths": np.diff(offsets),
            "text": compress_array(data),
            "minimizers": hashes.tobytes(),
            "minimizer_gaps": compress_array(np.diff(positions, prepend=0)),
            "max_words": np.count_nonzero(data <= ord(" "))
            + np.count_nonzero(np.diff(offsets)),
        }

    return to_blocks(
        documents, encode_block, _TEXT_BLOCK_SCHEMA, ["doc_id"], _BLOCK_BYTES
    )


def select_head_suffixes(blocks: DataFrame, window: int, max_heads: int) -> DataFrame:
    """Select every suffix that starts with a head, truncated at the end of its repeated region.

    A repeated region is split every ``max_heads`` heads into chunks that overlap by ``window - 1`` bytes and are
    treated as separate texts. This preserves every window and keeps the cost linear for periodic text.

    Returns:
        Each ``block``'s distinct ``suffix`` values with their preceding byte (``before``) and occurrences
        (``places``): ``doc_id``, the offset in the document (``start``) and the offset in the block (``place``).
    """
    n_bytes = (
        blocks.selectExpr("explode(lengths) AS n")
        .selectExpr("coalesce(sum(n), 0)")
        .first()[0]
    )
    with workspace(blocks.sparkSession) as save_result:
        agg_spec = AggregationSpec(_minimizer_entries, np.uint8, once_or_more)
        blocks_with_counts = with_totals(
            blocks,
            aggregate_by_key(
                blocks, agg_spec, 2 * n_bytes // _substrings_per_window(window)
            ),
            "counts",
        )
        candidates = materialise(
            map_blocks(
                blocks_with_counts,
                partial(_find_candidate_passages, window),
                _CANDIDATE_BLOCK_SCHEMA,
            )
        )

        n_windows = candidates.selectExpr("coalesce(sum(n_windows), 0)").first()[0]
        # Limit each pass's shuffle to the corpus size, however much of the corpus is repeated.
        n_passes = max(1, math.ceil(10 * n_windows / max(n_bytes, _BLOCK_BYTES)))
        agg_spec = AggregationSpec(
            partial(_hash_windows, window), np.uint16, _merge_states
        )
        states = aggregate_by_key(candidates, agg_spec, n_windows, n_passes)
        extract_suffixes = partial(_extract_suffixes, window, max_heads)
        return save_result(
            map_blocks(
                with_totals(candidates, states, "states"),
                extract_suffixes,
                _SUFFIXES_SCHEMA,
            )
        )


def _substrings_per_window(window: int) -> int:
    """Return the number of candidate substrings per window. The one with the smallest hash is the minimizer."""
    return min(window // 3, window - MIN_WINDOW + 1)


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes. ``data`` must contain at least one window."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return reduce_sliding_windows(
        chain(uint64_view, np.uint64(width)), width, chain, covered=8
    )


def _compute_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the substrings with the smallest hash in some window, including ties."""
    n_substrings = _substrings_per_window(window)
    positions = [np.empty(0, np.int64)]
    minimizer_hashes = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - window + 1, _STRIDE):
        hashes = _hashes(
            data[start : start + _STRIDE + window - 1], window - n_substrings + 1
        )
        window_minima = np.pad(
            reduce_sliding_windows(hashes, n_substrings, np.minimum), n_substrings - 1
        )
        minimizer_idx = np.flatnonzero(
            hashes == reduce_sliding_windows(window_minima, n_substrings, np.maximum)
        )
        positions.append(minimizer_idx + start)
        minimizer_hashes.append(hashes[minimizer_idx])
    unique_positions, first_idx = np.unique(
        np.concatenate(positions), return_index=True
    )
    return unique_positions, np.concatenate(minimizer_hashes)[first_idx]


def _minimizer_entries(block: Block) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.frombuffer(block["minimizers"], np.uint64)
    return hashes, np.ones(len(hashes), bool)


def once_or_more(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the counts in each group, saturating at 2 to mean "more than once"."""
    return np.minimum(np.add.reduceat(counts, starts, dtype=np.int64), 2)


def _find_candidate_passages(window: int, block: Block) -> dict[str, list]:
    """Filter a block to the passages whose windows contain a repeated minimizer, with one ``rows`` entry each."""
    data = decompress_array(block["text"], np.uint8)
    offsets = lengths_to_offsets(block["lengths"])
    is_repeated = (
        lookup_totals(
            np.frombuffer(block["minimizers"], np.uint64), block["counts"], np.uint8
        )
        > 1
    )
    is_candidate = np.zeros(len(data), bool)
    for position in np.cumsum(decompress_array(block["minimizer_gaps"], np.int64))[
        is_repeated
    ].tolist():
        is_candidate[
            max(position - _substrings_per_window(window) + 1, 0) : position + 1
        ] = True
    for end in offsets[1:].tolist():
        is_candidate[max(end - window + 1, 0) : end] = False
    starts, stops = (
        np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    lengths = stops - starts + window - 1
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    prev_bytes = np.where(starts > offsets[doc_idx], data[starts - 1], MIXED)
    doc_ids = block["rows"].field("doc_id").take(doc_idx).to_pylist()
    return {
        "block": [block["block"]],
        "rows": [
            list(zip(doc_ids, starts, starts - offsets[doc_idx], lengths, prev_bytes))
        ],
        "text": [compress_array(data[concat_ranges(starts, lengths)])],
        "n_windows": [(stops - starts).sum()],
    }


def _window_starts(window: int, block: Block) -> np.ndarray:
    lengths = block["rows"].field("length").to_numpy()
    return concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - window + 1)


def _hash_windows(window: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and preceding byte of each window in a block's passages."""
    data = decompress_array(block["text"], np.uint8)
    starts = _window_starts(window, block)
    chunk_starts = range(0, len(data) - window + 1, _STRIDE)
    hashes = [
        _hashes(data[start : start + _STRIDE + window - 1], window)
        for start in chunk_starts
    ]
    prev_bytes = np.roll(data, 1)
    prev_bytes[lengths_to_offsets(block["rows"].field("length").to_numpy())[:-1]] = (
        block["rows"].field("before").to_numpy()
    )
    return np.concatenate([np.empty(0, np.uint64), *hashes])[starts], prev_bytes[starts]


def _merge_states(states: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prev_bytes = states % _REPEATED_FLAG
    lowest = np.minimum.reduceat(prev_bytes, starts)
    highest = np.maximum.reduceat(prev_bytes, starts)
    is_repeated = (np.diff(starts, append=len(states)) > 1) | (
        states[starts] >= _REPEATED_FLAG
    )
    return np.where(lowest == highest, lowest, MIXED) + _REPEATED_FLAG * is_repeated


def _extract_suffixes(window: int, max_heads: int, block: Block) -> dict[str, list]:
    hashes, prev_bytes = _hash_windows(window, block)
    states = lookup_totals(hashes, block["states"], np.uint16)
    is_repeated = states >= _REPEATED_FLAG
    starts = _window_starts(window, block)[is_repeated]
    prev_bytes = prev_bytes[is_repeated]
    states = states[is_repeated]

    is_region_start = np.diff(starts, prepend=-2) > 1
    heads = np.flatnonzero(is_region_start | (states == _REPEATED_FLAG + MIXED))
    head_idx = np.arange(len(heads))
    rank_in_region = head_idx - np.maximum.accumulate(
        np.where(is_region_start[heads], head_idx, 0)
    )
    is_chunk_start = rank_in_region % max_heads == 0
    last_windows = (
        np.append(heads[is_chunk_start], len(starts))[np.cumsum(is_chunk_start)] - 1
    )
    prev_bytes = np.where(
        is_chunk_start & (rank_in_region > 0), MIXED, prev_bytes[heads]
    )

    text = decompress_array(block["text"], np.uint8).tobytes()
    passages = block["rows"].to_pylist()
    passage_offsets = lengths_to_offsets([passage["length"] for passage in passages])
    starts, ends = starts[heads], starts[last_windows] + window
    passage_idx = np.searchsorted(passage_offsets, starts, "right") - 1
    occurrences = defaultdict(list)
    for start, end, prev_byte, index, offset in np.column_stack(
        [starts, ends, prev_bytes, passage_idx, starts - passage_offsets[passage_idx]]
    ).tolist():
        passage = passages[index]
        occurrences[text[start:end], prev_byte].append(
            (passage["doc_id"], passage["start"] + offset, passage["place"] + offset)
        )
    return {
        "suffix": [suffix for suffix, _ in occurrences],
        "before": [prev_byte for _, prev_byte in occurrences],
        "block": [block["block"]] * len(occurrences),
        "places": list(occurrences.values()),
    }
