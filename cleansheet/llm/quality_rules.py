"""Evaluate document quality with two fixed rules and a decision list learned from labelled documents."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col

from cleansheet.llm.arrays import (
    chain,
    mark_run_starts,
    isin_sorted,
    reduce_sliding_windows,
    hash_words,
)
from cleansheet.llm.decision_lists import DecisionList, sample_rows, learn_decision_list
from cleansheet.llm.documents import DOCUMENT_STRUCT, map_texts
from cleansheet.llm.scratch import materialise
from cleansheet.runtime import scratch_scope

_REPEAT_WINDOW = 5

# The byte values included in each character count. A code point is counted by its leading UTF-8 byte.
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte for byte in range(256) if byte >> 6 != 2 and not bytes([byte]).isspace()
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".!?",
}
_BYTE_CLASSES = np.array(
    [[byte in members for byte in range(256)] for members in _COUNTED_BYTES.values()],
    np.int64,
)

_COUNTS = (
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_words",
    "n_distinct_words",
    "n_echoes",
    "n_repeat_words",
)

# (numerator, denominator) per ratio. Vocabulary richness is log-scaled, since long texts naturally repeat more words.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "echo_share": ("n_echoes", "n_words"),
    "vocabulary_richness": ("log1p(n_distinct_words)", "log1p(n_words)"),
    "mean_word_length": ("word_chars", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

FEATURES = (*_RATIOS, "n_words")
"""The feature columns available to learned rules."""


def compute_text_statistics(
    documents: DataFrame, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute statistics for every text, without a shuffle. All values are 0 for a null or empty text.

    Returns:
        One row per input row, including duplicates, with the ``carry`` pass-through expressions, the :data:`FEATURES`
        and their underlying counts. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
        ``n_echoes`` counts words equal to the preceding word, and ``n_repeat_words`` counts words in any 5-gram that
        occurs more than once in the text.
    """
    counts = map_texts(
        documents,
        _compute_batch_counts,
        ", ".join(f"{name} bigint" for name in _COUNTS),
        carry,
    )
    return counts.selectExpr(
        "*",
        *(
            f"{num} / greatest({denom}, 1) AS {name}"
            for name, (num, denom) in _RATIOS.items()
        ),
    )


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Learn rules that flag low-quality documents from at most ``max_examples`` labelled examples.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 (low) or 1. Null labels are ignored, and a document with
    several labels is low quality if a majority of them are 0. Without labels, no rules are learned.
    """
    majority_labels = labels.groupBy("doc_id").agg(
        (avg("quality") < 0.5).alias("is_poor")
    )
    with scratch_scope():
        sampled_labels = sample_rows(
            materialise(majority_labels.dropna()), max_examples
        )
        examples = documents.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        statistics = materialise(
            compute_text_statistics(examples, carry=("doc_id", "is_poor"))
        )
        return learn_decision_list(statistics, FEATURES, "is_poor", max_examples)


def apply_quality_rules(
    statistics: DataFrame,
    rules: DecisionList,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), ``rejected_by`` (first matching learned rule) and ``kept``."""
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    evaluated = statistics.withColumns(
        {"base_failed": base_failed, "rejected_by": rules.first_match()}
    )
    return evaluated.selectExpr("*", "NOT base_failed AND rejected_by IS NULL AS kept")


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Learn rules from the labelled documents, and return the statistics and rule results for every row."""
    return apply_quality_rules(
        compute_text_statistics(documents),
        learn_quality_rules(documents, labels, max_examples),
    )


def drop_low_quality_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with all columns. Null and empty texts are dropped."""
    rules = learn_quality_rules(documents, labels, max_examples)
    return (
        apply_quality_rules(
            compute_text_statistics(documents, [DOCUMENT_STRUCT]), rules
        )
        .filter("kept")
        .select("document.*")
    )


def _compute_batch_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    return dict(
        zip(
            _COUNTS,
            np.array(
                [_compute_text_counts(text) for text in texts.to_pylist()], np.int64
            ).T,
            strict=True,
        )
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    char_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    words = hash_words(text)
    n_distinct = np.count_nonzero(mark_run_starts(np.sort(words)))
    n_adjacent_dups = np.count_nonzero(words[1:] == words[:-1])
    return (
        *char_counts,
        len(lines),
        len(lines) - len(set(lines)),
        len(words),
        n_distinct,
        n_adjacent_dups,
        _count_repeated_words(words),
    )


def _count_repeated_words(words: np.ndarray) -> int:
    ngrams = reduce_sliding_windows(words, _REPEAT_WINDOW, chain)
    sorted_ngrams = np.sort(ngrams)
    starts = np.flatnonzero(
        isin_sorted(ngrams, sorted_ngrams[~mark_run_starts(sorted_ngrams)])
    )
    return (
        np.minimum(np.diff(starts), _REPEAT_WINDOW).sum() + _REPEAT_WINDOW
        if len(starts)
        else 0
    )
