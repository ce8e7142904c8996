"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cleansheet.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from cleansheet.llm.prefixes import PrefixScheme
from cleansheet.llm.queries import near_duplicate_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    apply_random_edits,
    random_text,
    get_shingles,
    word,
)
from tests.support.frames import assert_same_rows


def _brute_force(texts, width: int, percent: int) -> list[tuple[int, int, int]]:
    shingle_sets, groups = [get_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (len(shingles), group, groups.count(group))
        for shingles, group in zip(shingle_sets, groups)
    ]


def _make_near_duplicates(rng: random.Random) -> list[str]:
    """Generate near-duplicates of varying similarity: clusters with and without their original, and edit chains."""
    texts = []
    for n_words, n_copies in ((6, 5), (30, 20), (80, 120), (200, 30)):
        original = random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(n_words == 80, 4))
            for _ in range(n_copies)
        ]
    for _ in range(60):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [random_text(rng, rng.randrange(1, 90), vocabulary=2) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [30, 60, 85, 100])
@pytest.mark.parametrize("limits", [(1,), (2, 10), (3, 8, 20), (1000,)])
def test_similar_sets_share_a_signature_with_sufficient_overlap_bound(percent, limits):
    rng = random.Random(percent)
    scheme = PrefixScheme(percent, limits)
    universe = [rng.getrandbits(64) for _ in range(400)]
    originals = [
        rng.sample(universe, size) for size in (1, 2, 4, 7, 15, 17, 31, 64, 70)
    ]
    token_sets = [
        {token for token in original if rng.random() > drop_rate}
        | {original[0], *rng.sample(universe, rng.randrange(2))}
        for original in originals
        for drop_rate in (0, 0, 0, 0, 0.02, 0.05, 0.05, 0.1, 0.1, 0.2, 0.3, 0.5) * 2
    ]
    counts = Counter(token for tokens in token_sets for token in tokens)
    signatures = []
    for tokens in map(sorted, token_sets):
        keys, overlap_bounds = scheme.signatures(
            np.array(tokens, np.uint64), np.array([counts[token] for token in tokens])
        )
        signatures.append(dict(zip(keys.tolist(), overlap_bounds.tolist())))
    for (a, bounds_a), (b, bounds_b) in combinations(zip(token_sets, signatures), 2):
        if 100 * len(a & b) >= percent * len(a | b):
            assert any(
                min(bounds_a[key], bounds_b[key]) >= len(a & b)
                for key in bounds_a.keys() & bounds_b.keys()
            )


def test_indexes_rare_tokens_individually_and_frequent_tokens_only_in_combinations():
    tokens = np.sort(
        np.random.default_rng(0).integers(2**64, size=100, dtype=np.uint64)
    )
    frequencies = np.array([1] * 5 + [2] * 5 + [500] * 90)
    keys, _ = PrefixScheme().signatures(tokens, frequencies)
    assert len(keys) > 16 and set(keys) & set(tokens) == set(tokens[5:10])


def test_groups_match_brute_force_on_large_table_code_paths(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("cleansheet.llm.jaccard_join._TILE_SHINGLES", 1000)
    texts = _make_near_duplicates(random.Random(12))
    groups = find_near_duplicate_groups(
        make_corpus(spark, texts), 5, PrefixScheme(80, class_limits=(3, 25))
    )
    assert [row[2:5] for row in collect_sorted_by_id(groups)] == _brute_force(
        texts, 5, 80
    )


def test_pairs_link_duplicates_to_representatives_and_similar_representatives_to_each_other(
    spark, monkeypatch
):
    monkeypatch.setattr("cleansheet.llm.jaccard_join._TILE_SHINGLES", 2000)
    texts = _make_near_duplicates(random.Random(21))
    representatives = {}
    expected = []
    for doc_id, shingles in enumerate(
        frozenset(get_shingles(text, 5)) for text in texts
    ):
        similar = [
            other
            for other in representatives
            if 5 * len(shingles & other) >= 4 * len(shingles | other)
        ]
        matches = [shingles] if shingles in representatives else similar
        expected += [
            (
                representatives[other],
                doc_id,
                len(shingles & other) / len(shingles | other),
            )
            for other in matches
        ]
        representatives.setdefault(shingles, doc_id)

    pairs = find_similar_pairs(make_corpus(spark, [*texts, None, None, ""])).collect()

    assert_same_rows([(*sorted(row[:2]), row.jaccard) for row in pairs], expected)


def test_query_handles_edge_case_long_and_near_threshold_texts(spark, tmp_path):
    rng = random.Random(13)
    long_text = random_text(rng, 200_000)
    near_threshold = [
        " ".join(map(word, word_ids))
        for word_ids in (range(23), range(20), range(50, 73), range(50, 69))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "a b c",
        "a b b c",
        *near_threshold,
        long_text,
        apply_random_edits(rng, long_text, 50),
        *_make_near_duplicates(rng),
    ]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    groups = near_duplicate_components(spark, str(tmp_path))

    assert {dtype for _, dtype in groups.dtypes} == {"bigint"}
    assert [row[1:] for row in collect_sorted_by_id(groups)] == _brute_force(
        texts, 4, 85
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    texts = ["same", "same", "SAME", "alone", None, None, "other"]
    documents = make_corpus(spark, texts, ids=[4, 4, None, None, 5, 6, 4])
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [(4, "same"), (4, "other"), (5, None), (6, None), (None, "alone")]
    )
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []
