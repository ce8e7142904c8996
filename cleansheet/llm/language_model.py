"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform estimate with the maximum-likelihood estimates of every order. The
weights depend on the token's bucket, which is determined by its longest context seen in training and that context's
count. Each bucket's weights are fitted by expectation-maximisation on leave-one-out counts: each training document
in turn is subtracted from the corpus counts and predicted from the remainder.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cleansheet.llm.arrays import lengths_to_offsets, chain, lengths_to_segment_ids
from cleansheet.llm.blocks import (
    Block,
    AggregationSpec,
    get_block_word_hashes,
    aggregate_by_key,
    map_blocks,
    lookup_totals,
    with_totals,
    build_word_blocks,
)
from cleansheet.llm.scratch import materialise, workspace

BUCKETS_PER_ORDER = 64
"""A token's bucket is this value times its highest usable order, plus the bit length of that context's count."""

# Words never contain whitespace, so these boundary tokens cannot be mistaken for words.
_START = np.uint64(xxh3_64_intdigest(b" "))
_END = np.uint64(xxh3_64_intdigest(b"\n"))

_MAX_ORDER = 4

# Held-out tokens are counted by bucket and by their estimates, quantised to powers of this ratio; the last level is
# zero. This bounds the histogram used to fit the weights, regardless of corpus size.
_LEVEL_RATIO = 0.5**0.5
_LEVELS = 100

_MAX_STEPS = 500
_TOLERANCE = 1e-5

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


class ScoredCorpus(NamedTuple):
    """Per-document scores and the fitted weights, with a row per bucket and a column per order (0 is uniform)."""

    scores: DataFrame
    weights: np.ndarray


class _TrainingStats(NamedTuple):
    n_documents: int
    n_tokens: int
    n_types: int


def score_documents(
    documents: DataFrame, held_out: str = "false", order: int = 3
) -> ScoredCorpus:
    """Train on the documents that aren't held out, then score every document.

    Tokens are a text's ASCII-lowercased words plus an end token. A null or empty text has only the end token, and
    duplicate rows are counted each time they occur. Every n-gram is counted by its 64-bit hash, with no pruning.
    Out-of-vocabulary words share one vocabulary entry, so all scores are 0 if there are no training documents.

    Args:
        documents: The corpus.
        held_out: SQL predicate selecting documents to score but not train on. They affect neither counts nor
            weights. Null is treated as false.
        order: Maximum n-gram length, from 1 to 4.

    Returns:
        Per row: ``doc_id``, ``held_out``, ``n_tokens``, the in-vocabulary token count (``n_known``), the corpus's
        ``train_tokens``, the text's log10 probability under an add-one unigram model (``base_score``) and under
        the interpolated model (``score``), and its ``perplexity`` under the interpolated model.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be 1 to {_MAX_ORDER}, not {order}")
    with workspace(documents.sparkSession) as persist_result:
        blocks = blocks_with_counts = build_word_blocks(
            documents, ["doc_id", f"coalesce({held_out}, false) AS held_out"]
        )
        doc_lengths = blocks.selectExpr(
            "inline(arrays_zip(rows.held_out, lengths)) AS (held_out, n_words)"
        )
        n_total_tokens, n_train_documents, n_train_tokens = doc_lengths.selectExpr(
            "coalesce(sum(n_words + 1), 0)",
            "count_if(NOT held_out)",
            "coalesce(sum(IF(held_out, 0, n_words + 1)), 0)",
        ).first()
        ngram_counts = [
            aggregate_by_key(
                blocks, AggregationSpec(partial(_entries, n)), n_total_tokens
            )
            for n in range(1, order + 1)
        ]
        for n, totals in enumerate(ngram_counts, 1):
            blocks_with_counts = with_totals(blocks_with_counts, totals, f"counts_{n}")
        training = _TrainingStats(
            n_train_documents,
            n_train_tokens,
            ngram_counts[0].selectExpr("coalesce(sum(n_present), 0)").first()[0],
        )

        weights = _learn_weights(blocks_with_counts, training, order)
        scores = persist_result(
            map_blocks(
                blocks_with_counts,
                partial(_score_block, training, weights),
                _SCORES_SCHEMA,
            )
        )
    return ScoredCorpus(
        scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity"), weights
    )


def fit_weights(
    buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's interpolation weights by expectation-maximisation of the held-out likelihood.

    Each bucket gets a pseudocount of one, spread over its usable orders. This keeps the weight of every usable
    order positive and gives empty buckets uniform weights.

    Args:
        buckets: The bucket of each group of held-out tokens.
        estimates: Each group's probability under each order, starting at 0 (uniform).
        counts: The number of tokens in each group.
    """
    n_orders = estimates.shape[1]
    usable_mask = np.repeat(np.tri(n_orders), BUCKETS_PER_ORDER, axis=0)
    weights = prior = usable_mask / usable_mask.sum(axis=1, keepdims=True)
    for _ in range(_MAX_STEPS):
        responsibilities = weights[buckets] * estimates
        responsibilities *= (counts / responsibilities.sum(axis=1))[:, None]
        expected_counts = prior + np.column_stack(
            [np.bincount(buckets, column, len(prior)) for column in responsibilities.T]
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def _learn_weights(
    blocks_with_counts: DataFrame, training: _TrainingStats, order: int
) -> np.ndarray:
    block_histograms = map_blocks(
        blocks_with_counts,
        partial(_build_held_out_histogram, training, order),
        "cell bigint, n bigint",
    )
    histogram = (
        materialise(block_histograms.groupBy("cell").agg(F.sum("n").alias("n")))
        .toArrow()
        .sort_by("cell")
    )
    buckets, *levels = np.unravel_index(
        histogram["cell"].to_numpy(), _histogram_shape(order)
    )
    uniform = np.full(len(buckets), 1 / (training.n_types + 1))
    level_values = np.append(_LEVEL_RATIO ** np.arange(_LEVELS - 1), 0)
    estimates = np.column_stack([uniform, *(level_values[level] for level in levels)])
    return fit_weights(buckets, estimates, histogram["n"].to_numpy())


def _histogram_shape(order: int) -> tuple[int, ...]:
    return (order + 1) * BUCKETS_PER_ORDER, *[_LEVELS] * order


def _quantise(estimates: np.ndarray) -> np.ndarray:
    return np.rint(
        np.log(np.maximum(estimates, _LEVEL_RATIO ** (_LEVELS - 1)))
        / np.log(_LEVEL_RATIO)
    ).astype(int)


def _count_tokens(block: Block) -> np.ndarray:
    return np.array(block["lengths"]) + 1


def _training_mask(block: Block) -> np.ndarray:
    return np.repeat(
        ~block["rows"].field("held_out").to_numpy(zero_copy_only=False),
        _count_tokens(block),
    )


def _lag(values: np.ndarray, doc_lengths: np.ndarray, fill_value: int) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` at the start of a document."""
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(doc_lengths)[:-1]] = fill_value
    return shifted


def _hash_ngrams(block: Block, order: int) -> Iterator[np.ndarray]:
    """Yield one array per order, holding the hash of the n-gram that ends at each token."""
    ngrams = tokens = np.insert(
        get_block_word_hashes(block), np.cumsum(block["lengths"]), _END
    )
    yield ngrams
    for _ in range(order - 1):
        ngrams = chain(_lag(ngrams, _count_tokens(block), _START), tokens)
        yield ngrams


def _entries(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    *_, ngrams = _hash_ngrams(block, order)
    return ngrams, _training_mask(block)


def _estimate_probabilities(
    counts: Sequence[np.ndarray],
    doc_lengths: np.ndarray,
    n_tokens: np.ndarray,
    n_documents: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate under each order.

    A context is always followed by a token, so its count equals that of the (n-1)-gram ending at the previous token.
    """
    buckets = np.where(n_tokens > 0, BUCKETS_PER_ORDER, 0)
    estimates = [counts[0] / np.maximum(n_tokens, 1)]
    for order, (lower_order_counts, ngram_counts) in enumerate(
        zip(counts, counts[1:]), 2
    ):
        context_counts = _lag(lower_order_counts, doc_lengths, n_documents)
        buckets = np.where(
            context_counts > 0,
            order * BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            buckets,
        )
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
    return buckets, estimates


def _build_held_out_histogram(
    training: _TrainingStats, order: int, block: Block
) -> dict[str, np.ndarray]:
    doc_lengths = _count_tokens(block)
    is_training = _training_mask(block)
    counts = []
    doc_indices = lengths_to_segment_ids(doc_lengths).astype(np.uint64)
    for n, ngrams in enumerate(_hash_ngrams(block, order), 1):
        _, inverse, in_doc_counts = np.unique(
            chain(ngrams, doc_indices), return_inverse=True, return_counts=True
        )
        counts.append(
            lookup_totals(ngrams, block[f"counts_{n}"]) - in_doc_counts[inverse]
        )
    buckets, estimates = _estimate_probabilities(
        counts,
        doc_lengths,
        training.n_tokens - np.repeat(doc_lengths, doc_lengths),
        training.n_documents - 1,
    )
    levels = [_quantise(estimate[is_training]) for estimate in estimates]
    cells, n = np.unique(
        np.ravel_multi_index([buckets[is_training], *levels], _histogram_shape(order)),
        return_counts=True,
    )
    return {"cell": cells, "n": n}


def _score_block(
    training: _TrainingStats, weights: np.ndarray, block: Block
) -> dict[str, object]:
    doc_lengths = _count_tokens(block)
    order = weights.shape[1] - 1
    counts = [
        lookup_totals(ngrams, block[f"counts_{n}"])
        for n, ngrams in enumerate(_hash_ngrams(block, order), 1)
    ]
    buckets, estimates = _estimate_probabilities(
        counts,
        doc_lengths,
        np.full(doc_lengths.sum(), training.n_tokens),
        training.n_documents,
    )
    interpolated_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights.T, [1 / (training.n_types + 1), *estimates])
    )
    add_one_probs = (counts[0] + 1) / (training.n_tokens + training.n_types + 1)
    sum_by_document = partial(
        np.add.reduceat, indices=lengths_to_offsets(doc_lengths)[:-1]
    )
    return {
        "doc_id": block["rows"].field("doc_id"),
        "held_out": block["rows"].field("held_out"),
        "n_tokens": doc_lengths,
        "n_known": sum_by_document(np.sign(counts[0])),
        "train_tokens": np.full(len(doc_lengths), training.n_tokens),
        "base_score": sum_by_document(np.log10(add_one_probs)),
        "score": sum_by_document(np.log10(interpolated_probs)),
    }
