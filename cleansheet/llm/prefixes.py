"""Prefix-filter signatures built from token combinations, using the partitioned k-wise scheme of Wang et al. (2016).

All sets use the same global token order, rarest first, so two sufficiently similar sets must share a token within a
short prefix. A single rare token is selective, but a single frequent token is not. Frequent tokens are therefore
indexed only in combinations of k, and the prefix is extended to compensate for the k - 1 tokens that two sets can
share without sharing a signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_UINT64_MASK = 2**64 - 1


@dataclass(frozen=True)
class PrefixScheme:
    """A signature scheme in which any two sets with a Jaccard similarity of at least ``percent`` share a signature.

    Attributes:
        percent: The Jaccard similarity threshold, as a percentage.
        class_limits: The maximum frequency of tokens indexed individually, then of those indexed in pairs, and so on.
            More frequent tokens form a final class. The limits affect performance, never the result.
    """

    percent: int = 80
    class_limits: tuple[int, ...] = (16, 16_384)

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or not 0 < min(self.class_limits) <= self.class_limits[0]
        ):
            raise ValueError(f"Not a usable scheme: {self}")

    def can_match(self, frequencies: np.ndarray) -> bool:
        """Return whether enough of a set's tokens occur in other sets for it to reach the threshold."""
        return (
            0
            < len(frequencies) * self.percent
            <= 100 * np.count_nonzero(frequencies > 1)
        )

    def signatures(
        self, tokens: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of a sorted set of token hashes, and an overlap upper bound for each.

        ``frequencies`` holds the number of sets that contain each token. A signature's bound is the maximum possible
        overlap with a set that shares no earlier signature.
        """
        size = len(tokens)
        classes = np.searchsorted(self.class_limits, frequencies) + 1
        rare_idx = np.flatnonzero(classes == 1)
        prefix_idx = rare_idx[np.argsort(frequencies[rare_idx], kind="stable")][
            : size - self._least_overlap(size) + 1
        ]
        is_shared = frequencies[prefix_idx] > 1
        is_frequent = classes > 1
        kwise_signatures = [
            signature
            for level in range(
                size.bit_length(), (100 * size // self.percent).bit_length() + 1
            )
            for signature in self._combinations(
                tokens[is_frequent], classes[is_frequent], size, 2 ** (level - 1)
            )
        ]
        keys, max_overlaps = np.array(kwise_signatures, np.uint64).reshape(-1, 2).T
        return np.append(tokens[prefix_idx[is_shared]], keys), np.append(
            size - np.flatnonzero(is_shared), max_overlaps.astype(int)
        )

    def _least_overlap(self, larger_size: int) -> int:
        return -(-larger_size * self.percent // 100)

    def _combinations(
        self, tokens: np.ndarray, classes: np.ndarray, size: int, scale: int
    ) -> Iterator[tuple]:
        """Yield frequent-token signatures for pairs whose larger set has between ``scale`` and ``2 * scale`` tokens.

        Tokens are combined only within small hash buckets, to avoid a combinatorial explosion on long prefixes. The
        bucket count is the largest for which the minimum overlap still guarantees k shared tokens in one bucket.
        """
        max_overlap, min_overlap = len(tokens), self._least_overlap(max(size, scale))
        if max_overlap < min_overlap:
            return
        n_buckets = (self._least_overlap(scale) - 1) // sum(
            range(len(self.class_limits) + 1)
        )
        buckets = (tokens >> np.uint64(32)).astype(np.int64) * n_buckets >> 32
        order = np.argsort(classes, kind="stable")
        current_key, bucket_tokens = None, []
        for token, k, bucket in zip(
            tokens[order].tolist(), classes[order].tolist(), buckets[order].tolist()
        ):
            if (k, bucket) != current_key:
                current_key, bucket_tokens = (k, bucket), []
            n_others = k - 1 if n_buckets else 0
            if len(bucket_tokens) >= n_others:
                yield from (
                    (sum(others, token + scale) & _UINT64_MASK, max_overlap)
                    for others in combinations(bucket_tokens, n_others)
                )
                max_overlap -= 1
                if max_overlap < min_overlap:
                    return
            bucket_tokens.append(token)
