"""Tests for benchmark decontamination."""

from __future__ import annotations

import random

import pytest

from cleansheet.llm.decontamination import (
    ContainmentSearch,
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
    with_passages,
)
from cleansheet.llm.queries import contaminated_documents, read_table
from cleansheet.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    apply_random_edits,
    random_text,
    get_shingles,
)
from tests.support.frames import assert_same_rows

_BENCHMARK_SCHEMA = "item_id bigint, text string"


def _brute_force(documents, items, percent=80) -> list[tuple]:
    shingled_items = [(item_id, get_shingles(text, 5)) for item_id, text in items]
    return [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text, 5)) for doc_id, text in documents
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    ]


@pytest.mark.parametrize(
    "search", [ContainmentSearch(), ContainmentSearch(percent=50, block_bytes=6000)]
)
def test_finds_items_across_item_and_document_sizes(spark, search):
    rng = random.Random(5)
    items = [
        random_text(rng, n_words)
        for n_words in (5, 6, 9, 14, 20, 40, 60, 150, 400)
        for _ in range(4)
    ]
    texts = [
        f"{random_text(rng, padding)} {apply_random_edits(rng, item, rng.randrange(4)).upper()}\n{random_text(rng, padding)}"
        for item in items
        for padding in (0, 20, 300, 3000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(rng, 500),
        f"{random_text(rng, 300_000)} {items[12]} {items[13]}",
    ]
    benchmark = list(enumerate([*items, *EDGE_CASE_TEXTS]))

    matches = find_benchmark_items(
        make_corpus(spark, texts),
        create_small_df(spark, benchmark, _BENCHMARK_SCHEMA),
        search,
    )

    expected = _brute_force(enumerate(texts), benchmark, search.percent)
    assert any(n_shingles != n_shared for *_, n_shingles, n_shared in expected)
    assert_same_rows(
        matches.select("doc_id", "item_id", "n_item_shingles", "n_shared"), expected
    )


def test_sample_corpus_results_match_brute_force(spark, samples):
    source = str(samples / "sf0.01")
    documents = read_table(spark, source).select("doc_id", "text").collect()
    expected = _brute_force(documents, read_table(spark, source, "benchmark").collect())
    flagged = contaminated_documents(spark, source).collect()
    assert expected and len(flagged) == len(documents)
    assert {(row.doc_id, item_id) for row in flagged for item_id in row.item_ids} == {
        pair[:2] for pair in expected
    }


def test_longer_items_and_shorter_documents_need_smaller_sketches():
    bin_bits = ContainmentSearch().bin_bits
    assert bin_bits(12, 9) < bin_bits(12, 5) < bin_bits(16, 5)


def test_threshold_is_inclusive_and_rows_with_duplicate_or_null_ids_are_matched_by_text(
    spark,
):
    item = "a b c d e f g h i"
    documents = make_corpus(
        spark, [item[:-2], item[:-2], item[:-4], item, None], ids=[1, 1, 2, None, 2]
    )
    benchmark = create_small_df(
        spark, [(9, item), (9, item), (None, None)], _BENCHMARK_SCHEMA
    )

    flagged = [
        tuple(row)
        for row in collect_sorted_by_id(flag_contaminated(documents, benchmark))
    ]
    assert flagged == [(1, True, 0.8, [9])] * 2 + [(2, False, 0, [])] * 2 + [
        (None, True, 1, [9])
    ]
    assert_same_rows(
        drop_contaminated(documents, benchmark), documents.filter("doc_id = 2")
    )
    assert_same_rows(drop_contaminated(documents, benchmark.limit(0)), documents)
    assert flag_contaminated(make_corpus(spark, []), benchmark).collect() == []


def test_drop_contaminated_preserves_columns_of_any_type_and_name(spark):
    documents = make_corpus(spark, ["some words", None]).selectExpr(
        "*",
        "TIMESTAMP'2024-11-03 01:30:00' AS `seen.at`",
        "map('scores', array(1.5BD, NULL)) AS `meta data`",
        "named_struct('day', DATE'0001-01-01', 'raw', X'FF') AS origin",
        "NULL AS nothing",
    )
    assert (
        drop_contaminated(
            documents, create_small_df(spark, [], _BENCHMARK_SCHEMA)
        ).collect()
        == documents.collect()
    )


def test_finds_items_despite_punctuation_and_markup(spark):
    item = "Which river, if any, flows through both cities?"
    variants = [
        f'He asked "{item}" twice',
        f"**{item}**",
        f"„{item}“",
        f"« {item} »",
        f"<p>{item}</p>",
    ]
    variants += [item.replace(",", ""), item.replace(", ", "—")]
    documents = make_corpus(
        spark, [*variants, "Which river, if any, is the longest?", "?!", "..."]
    )
    benchmark = create_small_df(spark, [(1, item), (2, "?!")], _BENCHMARK_SCHEMA)

    flagged = collect_sorted_by_id(flag_contaminated(documents, benchmark))

    assert [row.containment for row in flagged] == [1] * len(variants) + [0] * 3


def test_passages_are_shortest_line_ranges_meeting_min_word_count(spark):
    item = "a b\n\nc\nd é f g\n?!\nh"
    full_items = [(1, item), (2, "x y z"), (2, "x y z"), (3, "too\nshort"), (4, "")]
    benchmark = create_small_df(
        spark, [*full_items, (None, None)], _BENCHMARK_SCHEMA
    ).selectExpr("*", "1 AS texts")

    assert_same_rows(
        with_passages(benchmark, 3),
        [*full_items, (None, ""), (1, "a b\n\nc"), (1, "d é f g")],
    )
    assert with_passages(benchmark.limit(0)).collect() == []


def test_flags_only_excerpts_meeting_min_word_count(spark):
    rng = random.Random(6)
    lines = [random_text(rng, n_words) for n_words in (6, 8, 30, 3, 4, 3, 14, 2)]
    excerpts = [
        "\n".join(lines[start:stop])
        for stop in range(len(lines) + 1)
        for start in range(stop)
    ]
    documents = make_corpus(
        spark,
        [
            f"{random_text(rng, 200)} {excerpt} {random_text(rng, 200)}"
            for excerpt in excerpts
        ],
    )
    benchmark = with_passages(
        create_small_df(spark, [(7, "\n".join(lines))], _BENCHMARK_SCHEMA)
    )

    flagged = collect_sorted_by_id(flag_contaminated(documents, benchmark))

    assert [row.item_ids for row in flagged] == [
        [7] if len(excerpt.split()) >= 13 else [] for excerpt in excerpts
    ]
