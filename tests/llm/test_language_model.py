"""Tests for deleted-interpolation scoring, checked against a dictionary-based reference model."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cleansheet.llm.language_model import (
    BUCKETS_PER_ORDER,
    fit_weights,
    score_documents,
)
from cleansheet.llm.queries import language_model_scores, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    word,
    split_words,
)


def _trigrams(text: str | None) -> list[tuple]:
    tokens = [0, 0, *split_words(text), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def _count_ngrams(texts) -> tuple[Counter, Counter]:
    ngrams = [
        trigram[start:]
        for text in texts
        for trigram in _trigrams(text)
        for start in (2, 1, 0)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def _estimates(
    trigram: tuple, ngram_counts: Counter, context_counts: Counter, vocab_size: int
) -> tuple[int, list[float]]:
    bucket, estimates = 0, [1 / (vocab_size + 1)]
    for order in (1, 2, 3):
        context_count = context_counts[trigram[-order:-1]]
        estimates.append(ngram_counts[trigram[-order:]] / max(context_count, 1))
        if context_count:
            bucket = (
                order * BUCKETS_PER_ORDER + (order > 1) * context_count.bit_length()
            )
    return bucket, estimates


def _markov_text(rng: random.Random, n_words: int) -> str:
    """Generate text from a first-order Markov chain."""
    word_ids = [rng.randrange(60)]
    for _ in range(n_words):
        word_ids.append(
            (7 * word_ids[-1] + rng.randrange(3)) % 60
            if rng.random() < 0.8
            else rng.randrange(2000)
        )
    return " ".join(map(word, word_ids))


def test_scores_and_weights_match_reference_model(spark, as_if_large):
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        *(_markov_text(rng, rng.randrange(80)) for _ in range(121)),
        _markov_text(rng, 60_000),
    ]
    ids = [*range(len(texts)), 131, 131, None]
    texts += [texts[21], texts[21], "no id"]
    training_texts = [
        text for doc_id, text in zip(ids, texts) if doc_id is None or doc_id % 5
    ]

    scores, weights = score_documents(
        make_corpus(spark, texts, ids), held_out="doc_id % 5 = 0"
    )

    ngram_counts, context_counts = _count_ngrams(training_texts)
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    for row, text in zip(collect_sorted_by_id(scores), texts, strict=True):
        components = (
            _estimates(trigram, ngram_counts, context_counts, vocab_size)
            for trigram in _trigrams(text)
        )
        assert row.score == pytest.approx(
            sum(math.log10(weights[bucket] @ probs) for bucket, probs in components)
        )
    held_out_rows = [row for row in scores.collect() if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.8 * sum(
        row.base_score for row in held_out_rows
    )

    next_tokens = [
        *(ngram[0] for ngram in ngram_counts if len(ngram) == 1),
        "never seen",
    ]
    for context in ((0, 0), _trigrams(training_texts[20])[3][:2], ("never", "seen")):
        components = (
            _estimates((*context, token), ngram_counts, context_counts, vocab_size)
            for token in next_tokens
        )
        assert sum(
            weights[bucket] @ probs for bucket, probs in components
        ) == pytest.approx(1)

    leave_one_out = []
    for text in training_texts:
        remaining_counts = [
            total_counts - doc_counts
            for total_counts, doc_counts in zip(
                (ngram_counts, context_counts), _count_ngrams([text])
            )
        ]
        leave_one_out += [
            _estimates(trigram, *remaining_counts, vocab_size)
            for trigram in _trigrams(text)
        ]
    buckets, estimates = map(np.array, zip(*leave_one_out))
    exact_weights = fit_weights(buckets, estimates, np.ones(len(buckets)))
    log_likelihood, best_log_likelihood = (
        np.log((w[buckets] * estimates).sum(axis=1)).mean()
        for w in (weights, exact_weights)
    )
    assert log_likelihood == pytest.approx(best_log_likelihood, abs=0.002)


def test_expectation_maximisation_recovers_known_weights():
    estimates = np.array([[0.25, 0.7], [0.25, 0.2], [0.25, 0.1], [0.25, 0.0]])
    weights = fit_weights(
        np.full(4, BUCKETS_PER_ORDER), estimates, 1e6 * estimates @ [0.3, 0.7]
    )
    assert weights[BUCKETS_PER_ORDER] == pytest.approx([0.3, 0.7], abs=1e-3)
    assert weights[0].tolist() == [1, 0] and weights[-1].tolist() == [0.5, 0.5]


def test_sample_corpus_unigram_scores_match_reference_and_interpolation_improves_them(
    spark, samples
):
    source = str(samples / "sf0.001")
    texts = dict(read_table(spark, source).select("doc_id", "text").collect())
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    unigram_counts = Counter(
        trigram[2]
        for doc_id in texts.keys() - held_out_ids
        for trigram in _trigrams(texts[doc_id])
    )

    rows = language_model_scores(spark, source).collect()

    assert len(rows) == len(texts)
    for row in rows:
        token_counts = [
            unigram_counts[trigram[2]] for trigram in _trigrams(texts[row.doc_id])
        ]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            unigram_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 1) / (row[4] + len(unigram_counts) + 1))
                for n in token_counts
            )
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_handles_empty_training_set_and_empty_corpus(spark):
    rows = collect_sorted_by_id(
        score_documents(
            make_corpus(spark, ["a b", None]), held_out="true", order=2
        ).scores
    )
    assert [row[1:] for row in rows] == [
        (True, 3, 0, 0, 0, 0, 1),
        (True, 1, 0, 0, 0, 0, 1),
    ]
    assert score_documents(make_corpus(spark, []), order=1).scores.collect() == []
