"""Tests for text statistics and the quality rules learned from them."""

from __future__ import annotations

import random
from collections import Counter

from cleansheet.llm.decision_lists import learn_decision_list
from cleansheet.llm.quality_rules import drop_low_quality_documents, evaluate_quality
from cleansheet.llm.queries import quality_verdicts, read_table
from cleansheet.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
    split_words,
)

_LABELS_SCHEMA = "doc_id bigint, quality int"


def _reference_counts(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_counts_and_base_rules_match_reference(spark, tmp_path):
    rng = random.Random(2)
    fragments = ["a ", "A ", "é#", "b\n", "\n", "\r\n", "| "]
    noise = ("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300))
    boundary_cases = [
        f"a b c d e {random_text(rng, n_words)} a b c d e" for n_words in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        *boundary_cases,
        random_text(rng, 9),
        random_text(rng, 10),
        random_text(rng, 600_000, vocabulary=20),
    ]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    create_small_df(spark, [], _LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    verdicts = quality_verdicts(spark, str(tmp_path))

    assert [dtype for _, dtype in verdicts.dtypes] == ["bigint"] * 6 + [
        "boolean",
        "boolean",
        "string",
    ]
    assert [row[1:8] for row in collect_sorted_by_id(verdicts)] == list(
        map(_reference_counts, texts)
    )


def test_recovers_known_decision_list_from_noisy_labels(spark):
    rng = random.Random(3)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(3000)]
    rows = [
        (x, y, z, (x > 0.8 or (y <= 0.3 and z > 0.6)) != (rng.random() < 0.03))
        for x, y, z in points
    ]
    examples = create_small_df(spark, rows, "x double, y double, z double, bad boolean")

    model = learn_decision_list(examples, ["x", "y", "z"], "bad")

    rounded_rules = [
        sorted((cond.feature, cond.above, round(cond.value, 1)) for cond in rule)
        for rule in model.rules
    ]
    assert rounded_rules == [[("x", True, 0.8)], [("y", False, 0.3), ("z", True, 0.6)]]
    assert learn_decision_list(examples.repartition(5), ["x", "y", "z"], "bad") == model
    test_df = create_small_df(
        spark,
        [(0.9, 0.1, 0.9), (0.1, 0.1, 0.9), (0.1, 0.9, 0.9)],
        "x double, y double, z double",
    )
    both_match, second_match, no_match = (
        row[0] for row in test_df.select(model.first_match()).collect()
    )
    assert (
        both_match.startswith("x > 0.") and " AND " in second_match and no_match is None
    )


def test_learned_rules_are_accurate_on_held_out_labels(spark, samples):
    documents, labels = (
        read_table(spark, str(samples / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    predictions = evaluate_quality(documents, labels.filter("doc_id % 2 = 0")).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    accuracies = predictions.selectExpr(
        "avg(int(kept = (quality = 1)))", "avg(int(base_failed = (quality = 0)))"
    )
    learned_accuracy, base_accuracy = accuracies.first()
    assert learned_accuracy >= 0.93 and learned_accuracy > base_accuracy


def test_filter_preserves_rows_with_null_or_duplicate_ids_and_labels(spark):
    rng = random.Random(4)
    good, bad = [random_text(rng, 30) for _ in range(20)], [
        random_text(rng, 30).replace(" ", "### ") for _ in range(10)
    ]
    ids = [*range(30), 0, 0, None, None, 50]
    documents = make_corpus(
        spark, [*good, *bad, good[0], bad[0], good[1], bad[1], None], ids
    )
    labels = [
        *((doc_id, int(doc_id < 20)) for doc_id in range(1, 30)),
        (3, 1),
        (3, 0),
        (4, None),
        (None, 0),
    ]

    filtered = drop_low_quality_documents(
        documents, create_small_df(spark, labels, _LABELS_SCHEMA)
    )

    assert filtered.columns == documents.columns
    assert [row[:2] for row in collect_sorted_by_id(filtered)] == [
        (0, good[0]),
        *enumerate(good),
        (None, good[1]),
    ]
    assert (
        drop_low_quality_documents(
            make_corpus(spark, []), create_small_df(spark, labels, _LABELS_SCHEMA)
        ).collect()
        == []
    )
