"""Tests for line deduplication, checked against brute-force pairwise edit distances."""

from __future__ import annotations

import random
from functools import cache

import pytest

from cleansheet.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    find_repeated_lines,
)
from cleansheet.llm.queries import texts_without_repeated_lines
from tests.llm.corpora import collect_sorted_by_id, make_corpus, random_text
from tests.support.frames import assert_same_rows


@cache
def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def _add_typos(rng: random.Random, line: str) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(line) + 1)
        line = (
            line[:index]
            + rng.choice(["", "a", "é", "😀"])
            + line[index + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [1, 2])
def test_repeated_lines_match_brute_force(spark, as_if_large, max_edits):
    rng = random.Random(17)
    originals = [
        "".join(rng.choices("abé😀 ", k=length))
        for length in (0, 1, 2, 3, 5, 8, 8, 13, 21)
    ]
    texts = [
        "\n".join(_add_typos(rng, rng.choice(originals)) for _ in range(6))
        for _ in range(60)
    ]
    lines = [
        (n, i, line)
        for n, text in enumerate(texts)
        for i, line in enumerate(text.split("\n"))
        if line.strip()
    ]
    expected = []
    for index, (doc_id, line_no, line) in enumerate(lines):
        matches = [
            (other != line, n, i)
            for n, i, other in lines[:index]
            if _edit_distance(line, other) <= max_edits
        ]
        expected += [(doc_id, line_no, *min(matches))] if matches else []

    actual = find_repeated_lines(make_corpus(spark, texts), max_edits)

    assert sum(row[2] for row in expected) > 50
    assert_same_rows(
        actual.drop("doc_key").withColumn("distance", actual.distance > 0), expected
    )


def test_removes_only_repeated_lines(spark, tmp_path):
    long_text = random_text(random.Random(18), 30_000)
    cases = [
        (
            "first line\n\nfirst line\n \nsecond one\n",
            "first line\n\n \nsecond one\n",
            1,
            0,
        ),
        (
            "own words\nfirst lane\nsecond  one\nfirst lanes\nfrist line",
            "own words\nfrist line",
            3,
            3,
        ),
        (None, None, 0, 0),
        ("", "", 0, 0),
        (long_text, long_text, 0, 0),
        (
            f"{long_text[:100_000]}!{long_text[100_000:]}\n{long_text}!!",
            f"{long_text}!!",
            1,
            1,
        ),
        ("again\n" * 50_000 + "the end", "again\nthe end", 49_999, 0),
    ]
    make_corpus(spark, [case[0] for case in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    cleaned = collect_sorted_by_id(texts_without_repeated_lines(spark, str(tmp_path)))
    assert [(row.text, row.n_removed, row.n_near) for row in cleaned] == [
        case[1:] for case in cases
    ]


def test_drops_emptied_documents_and_preserves_columns(spark):
    documents = make_corpus(
        spark,
        ["shared\nno id", "shared", "shared", "shared\n", None, " "],
        ids=[None, 1, 1, 2, 3, 4],
    )
    deduplicated = drop_repeated_lines(documents)
    assert deduplicated.columns == documents.columns
    assert [row[:3] for row in collect_sorted_by_id(deduplicated)] == [
        (doc_id, text, "extra")
        for doc_id, text in (
            (1, "shared"),
            (1, "shared"),
            (3, None),
            (4, " "),
            (None, "no id"),
        )
    ]
    assert dedup_lines(make_corpus(spark, [])).collect() == []
