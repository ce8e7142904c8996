"""Count tokens by field or section: encode each whole document once, then match token spans to its sections.

Encoding the sections separately would miscount, because tokens can merge across section boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, lit, struct

from cleansheet.llm.arrays import (
    lengths_to_offsets,
    build_struct_list_array,
    lengths_to_segment_ids,
    concat_ranges,
)
from cleansheet.llm.documents import map_texts
from cleansheet.llm.tokenizer import Encoder

CrossingRule = Literal["majority", "first", "last", "proportional"]
"""How to allocate a token that crosses a section boundary: to the section with most of its characters (the earlier
one in a tie), to the section with its first or last character, or to each section in proportion to the overlap."""

Section = tuple[str | None, int, int]

_TOKEN_COUNTS_SCHEMA = (
    "doc_tokens bigint, sections array<struct<section_no: int, name: string, start: bigint, end: bigint, "
    "n_tokens: double, n_crossing: bigint>>"
)


def join_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate columns into ``text``, with their names and spans in ``sections``. Nulls become empty strings."""
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    sections, start = [], lit(0)
    for field, value in zip(fields, values, strict=True):
        end = start + F.length(value)
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).alias("sections"),
    )


def count_section_tokens(
    documents: DataFrame,
    sections: str | None = None,
    rule: CrossingRule = "majority",
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Count the tokens in each section of each document, without a shuffle.

    Args:
        documents: The input texts. Duplicate rows are counted separately.
        sections: A column of arrays of ``name``, ``start`` and ``end`` (code points, end exclusive). Sections are
            clipped to the text, overlaps are assigned to the one that starts first, and those with a null bound
            are ignored. By default each line, including its trailing newlines, is a section named ``line``.
        rule: How to allocate a token that crosses a section boundary.
        vocabulary_path: The path to the tokenizer file; see :class:`Encoder`.

    Returns:
        One row per section: ``doc_id``, ``section_no``, ``name``, ``start``, ``end``, ``n_tokens``, ``n_crossing``
        (tokens shared with other sections) and ``doc_tokens`` (the document's total of ``n_tokens``). Text outside
        all sections forms unnamed sections, as does a null or empty text with no sections.
    """
    if rule not in get_args(CrossingRule):
        raise ValueError(f"rule must be one of {get_args(CrossingRule)}, not {rule!r}")
    count_tokens = partial(
        _count_batch_tokens, Encoder(documents.sparkSession, vocabulary_path), rule
    )
    token_counts = map_texts(
        documents,
        count_tokens,
        _TOKEN_COUNTS_SCHEMA,
        arguments=[f"`{sections}` AS parts"] if sections else [],
    )
    return token_counts.selectExpr("doc_id", "inline(sections)", "doc_tokens")


def _count_batch_tokens(
    encoder: Encoder, rule: CrossingRule, texts: pa.Array, given: pa.Array | None = None
) -> dict[str, object]:
    token_starts, token_ends, offsets = encoder.spans(texts)
    raw_sections = (
        map(_split_line_sections, texts.to_pylist())
        if given is None
        else map(_sort_valid_sections, given.to_pylist())
    )
    normalised = [
        _normalise_sections(doc_sections, length)
        for doc_sections, length in zip(
            raw_sections, np.diff(offsets).tolist(), strict=True
        )
    ]
    section_counts = np.array([len(doc_sections) for doc_sections in normalised])
    names, starts, ends = zip(
        *(section for doc_sections in normalised for section in doc_sections)
    )
    starts = np.array(starts)
    ends = np.array(ends)
    doc_starts = np.repeat(offsets[:-1], section_counts)
    n_tokens, n_crossing = _allocate_tokens(
        token_starts, token_ends, starts + doc_starts, ends + doc_starts, rule
    )
    sections = build_struct_list_array(
        section_counts,
        section_no=concat_ranges(np.zeros_like(section_counts), section_counts),
        name=pa.array(names, pa.string()),
        start=starts,
        end=ends,
        n_tokens=n_tokens,
        n_crossing=n_crossing,
    )
    return {
        "doc_tokens": np.diff(np.searchsorted(token_starts, offsets)),
        "sections": sections,
    }


def _split_line_sections(text: bytes) -> list[Section]:
    return [("line", *line.span()) for line in re.finditer(r"[^\n]+\n*", text.decode())]


def _sort_valid_sections(sections: list[dict | None] | None) -> list[Section]:
    section_tuples = [
        (section["name"], section["start"], section["end"])
        for section in sections or ()
        if section
    ]
    return sorted(
        (section for section in section_tuples if None not in section[1:]),
        key=lambda section: section[1],
    )


def _normalise_sections(sections: list[Section], length: int) -> list[Section]:
    """Clip sections and fill gaps so that they cover the text exactly once. ``sections`` must be sorted by start."""
    normalised, cursor = [], 0
    for name, start, end in sections:
        start = min(max(start, cursor), length)
        if start > cursor:
            normalised.append((None, cursor, start))
        cursor = min(max(end, start), length)
        normalised.append((name, start, cursor))
    return (
        normalised
        if normalised and cursor == length
        else [*normalised, (None, cursor, length)]
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: CrossingRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate tokens to contiguous sections, and return each section's token count and boundary-crossing count."""
    first_section = np.searchsorted(ends, token_starts, "right")
    is_crossing = token_ends > ends[first_section]
    n_contained = np.bincount(first_section[~is_crossing], minlength=len(ends))

    token_starts = token_starts[is_crossing]
    token_ends = token_ends[is_crossing]
    first_section = first_section[is_crossing]
    last_section = np.searchsorted(ends, token_ends)
    sections_per_token = last_section - first_section + 1
    token_idx = lengths_to_segment_ids(sections_per_token)
    section_idx = concat_ranges(first_section, sections_per_token)
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    if rule == "proportional":
        n_allocated = np.bincount(
            section_idx, overlap / (token_ends - token_starts)[token_idx], len(ends)
        )
    else:
        majority_section = section_idx[
            np.lexsort((-overlap, token_idx))[
                lengths_to_offsets(sections_per_token)[:-1]
            ]
        ]
        n_allocated = np.bincount(
            {
                "majority": majority_section,
                "first": first_section,
                "last": last_section,
            }[rule],
            minlength=len(ends),
        )
    return (n_contained + n_allocated).astype(float), np.bincount(
        section_idx[overlap > 0], minlength=len(ends)
    )
