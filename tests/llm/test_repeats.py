"""Tests for maximal repeat detection and removal against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from cleansheet.llm.queries import repeated_passage_report
from cleansheet.llm.repeats import find_maximal_repeats, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    apply_random_edits,
    random_text,
)
from tests.support.frames import assert_same_rows


def _reference_removal(
    texts, min_bytes: int
) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[start : start + min_bytes])
        for data in encoded
        for start in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if counts[hash(data[start : start + min_bytes])] > 1:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((len(data), [(run[0], run[-1] + 1) for run in runs], retained))
    return results


def _reference_repeats(texts, min_bytes: int) -> list[tuple]:
    substring_index = defaultdict(list)
    for doc_id, data in enumerate((text or "").encode() for text in texts):
        for start in range(len(data)):
            for end in range(start + min_bytes, len(data) + 1):
                substring_index[data[start:end]].append(
                    (
                        doc_id,
                        start,
                        data[:start][-1:] or doc_id,
                        data[end:][:1] or doc_id,
                    )
                )
    return [
        (len(substring), len(occurrences), tuple(entry[:2] for entry in occurrences))
        for substring, occurrences in substring_index.items()
        if len({entry[2] for entry in occurrences}) > 1
        and len({entry[3] for entry in occurrences}) > 1
    ]


def _reference_shared_spans(texts, min_words: int) -> list[list[tuple[int, int]]]:
    words = [
        list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        for text in texts
    ]
    ngrams = [
        list(
            zip(
                *(
                    [word[0] for word in doc_words[offset:]]
                    for offset in range(min_words)
                )
            )
        )
        for doc_words in words
    ]
    doc_freq = Counter(ngram for doc_ngrams in ngrams for ngram in set(doc_ngrams))
    results = []
    for doc_words, doc_ngrams in zip(words, ngrams):
        shared = {
            i
            for start, ngram in enumerate(doc_ngrams)
            if doc_freq[ngram] > 1
            for i in range(start, start + min_words)
        }
        starts = [doc_words[i].start() for i in sorted(shared) if i - 1 not in shared]
        ends = [doc_words[i].end() for i in sorted(shared) if i + 1 not in shared]
        results.append(list(zip(starts, ends)))
    return results


def _random_repetitive_texts(rng: random.Random, count: int) -> list[str]:
    """Generate small-alphabet texts with many repeats within and across texts. Half share one passage."""
    texts = [
        "".join(rng.choices(["a", "b", "é", "abab"], k=rng.randrange(30)))
        for _ in range(count)
    ]
    return [
        f"{text[:9]}a shared passage{text[9:]}" if i % 2 else text
        for i, text in enumerate(texts)
    ]


def test_finds_all_occurrences_of_every_maximal_repeat(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        *_random_repetitive_texts(random.Random(14), 120),
        "z" * 40,
        "z" * 40,
        "xyz" * 9,
    ]
    groups = defaultdict(list)
    for row in find_maximal_repeats(
        make_corpus(spark, texts), min_bytes=12, max_heads=1000
    ).collect():
        groups[row.repeat_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert_same_rows(
        [(*key[1:], tuple(sorted(occurrences))) for key, occurrences in groups.items()],
        _reference_repeats(texts, 12),
    )


def test_removal_is_exact_when_spans_are_split_into_chunks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("cleansheet.llm.suffix_selection._BLOCK_BYTES", 20_000)
    monkeypatch.setattr("cleansheet.llm.suffix_selection._STRIDE", 100)
    texts = [*_random_repetitive_texts(random.Random(15), 200), "q" * 300]
    cleaned = collect_sorted_by_id(
        remove_repeats(make_corpus(spark, texts), min_bytes=14, max_heads=2)
    )
    assert [row[1:] for row in cleaned] == _reference_removal(texts, 14)


def test_passage_in_every_document_is_one_repeat_across_tasks(spark, as_if_large):
    texts = [f"the same long passage {i}" for i in range(1000)]
    repeats = (
        find_maximal_repeats(make_corpus(spark, texts), min_bytes=20)
        .groupBy("repeat_id", "length", "n_occurrences")
        .count()
    )
    assert_same_rows(
        repeats.drop("repeat_id"),
        [(length, n, n) for length, n, _ in _reference_repeats(texts, 20)],
    )


def test_report_handles_long_periodic_boundary_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(16)
    original = random_text(rng, 2000)
    at_threshold = random_text(rng, 200)[:400]
    too_short = random_text(rng, 200)[:399]
    boundary_cases = [
        f"1{at_threshold}2{too_short}3",
        f"4{at_threshold}5{too_short}6",
        at_threshold[:200],
        at_threshold[200:],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_cases,
        "é" * 100_000,
        f"{random_text(rng, 50_000)}{at_threshold}",
    ]
    texts += [
        *(apply_random_edits(rng, original, 30) for _ in range(5)),
        *[random_text(rng, 100)] * 3,
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    make_corpus(spark, texts, ids).write.parquet(str(tmp_path / "documents.parquet"))

    report = repeated_passage_report(spark, str(tmp_path))

    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 4 + ["string"] + [
        "bigint"
    ] * 2
    assert [tuple(row) for row in collect_sorted_by_id(report)] == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        + (sum(end - start for start, end in shared), len(shared))
        for doc_id, (size, spans, retained), shared in zip(
            ids, _reference_removal(texts, 400), _reference_shared_spans(texts, 51)
        )
    ]


def test_report_includes_shared_passages_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    rng = random.Random(17)
    passage = random_text(rng, 51)
    too_short = random_text(rng, 50)
    intra_doc_repeat = random_text(rng, 60)
    texts = [
        f"one {passage} two",
        passage.replace(" ", "\n"),
        f"1 {too_short} 2",
        f"3 {too_short} 4",
        f"{intra_doc_repeat} 5 {intra_doc_repeat}",
    ]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    report = collect_sorted_by_id(repeated_passage_report(spark, str(tmp_path)))

    assert [row.n_removed for row in report] == [0] * 5
    assert [(row.n_shared_bytes, row.n_shared_spans) for row in report] == [
        (len(passage), 1)
    ] * 2 + [(0, 0)] * 3


def test_finds_shared_passages_across_blocks_without_affecting_removal(
    spark, as_if_large
):
    rng = random.Random(18)
    fragments = ["a ", "b ", "a\n", "é\t\r", "b\x0b", "a\x0c", "\x1c", "\xa0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(150)),
    ]
    texts += ["c " * 5000, "d " * 30, "d " * 8, *["e e e e"] * 4]

    cleaned = collect_sorted_by_id(
        remove_repeats(make_corpus(spark, texts), min_bytes=30, shared_words=8)
    )

    assert [row.shared for row in cleaned] == _reference_shared_spans(texts, 8)
    assert [row[1:4] for row in cleaned] == _reference_removal(texts, 30)


def test_words_of_any_length_that_differ_in_one_byte_are_not_shared(spark):
    originals = ["a" * length for length in range(1, 26)]
    mutated = [
        f"{word[:i]}\0{word[i + 1 :]}" for word in originals for i in range(len(word))
    ]

    cleaned = collect_sorted_by_id(
        remove_repeats(
            make_corpus(spark, [*originals, *originals, *mutated]), shared_words=1
        )
    )

    assert [row.shared for row in cleaned] == [
        [(0, len(word))] for word in originals
    ] * 2 + [[]] * len(mutated)


def test_shared_passages_with_empty_input_or_invalid_threshold(spark):
    assert [
        row.shared
        for row in collect_sorted_by_id(
            remove_repeats(make_corpus(spark, [None, " "]), shared_words=1)
        )
    ] == [[], []]
    assert remove_repeats(make_corpus(spark, []), shared_words=51).collect() == []
    with pytest.raises(ValueError, match="shared_words"):
        remove_repeats(make_corpus(spark, []), shared_words=0)


def test_removal_handles_corpora_without_repeats_or_rows(spark):
    cleaned = collect_sorted_by_id(remove_repeats(make_corpus(spark, [None, "short"])))
    assert [row[1:] for row in cleaned] == [(0, [], b""), (5, [], b"short")]
    assert remove_repeats(make_corpus(spark, [])).collect() == []
