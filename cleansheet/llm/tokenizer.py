"""Encode batches of whole texts using a vocabulary file in the ``tokenizers`` library's format."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer
from xxhash import xxh3_64_intdigest

from cleansheet.llm.arrays import lengths_to_offsets, isin_sorted, get_bytes_and_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 2_000


class Encoder:
    """Batch encoder that produces the same token ids as tokenizing each whole text, without adding special tokens.

    The vocabulary is read on the driver and broadcast, so executors don't need a copy of the file. Its ``path``
    defaults to :data:`DEFAULT_VOCABULARY` in the directory given by the ``TOKENIZER_DIR`` environment variable.

    A byte-level vocabulary never merges a space with a preceding non-whitespace character. Texts are split at those
    boundaries, and each worker caches the token ids of the words it encodes, which is several times faster.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        vocabulary_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        definition = vocabulary_file.read_text(encoding="utf-8")
        # Workers reuse a broadcast value across tasks, so this dict also serves as a per-worker cache.
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._by_word = _supports_per_word_encoding(json.loads(definition))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts, and each text's offsets into them."""
        if not self._by_word:
            encoded = [encoding.ids for encoding in self._encodings(texts)]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), lengths_to_offsets([len(ids) for ids in encoded])
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        encoded = self._vocabulary.recall(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token starts, token ends and text offsets, as code point positions in the concatenated texts.

        A token that contains only some bytes of a character spans that whole character.
        """
        data, offsets = get_bytes_and_offsets(texts)
        byte_to_char = lengths_to_offsets(data >> 6 != 2)
        if self._by_word:
            token_offsets = lengths_to_offsets(
                self._vocabulary.token_bytes[self.ids(texts)[0]]
            )
            return (
                byte_to_char[token_offsets[:-1] + 1] - 1,
                byte_to_char[token_offsets[1:]],
                byte_to_char[offsets],
            )
        spans_by_text = [
            np.array(encoding.offsets, np.int64).reshape(-1, 2)
            for encoding in self._encodings(texts)
        ]
        starts, ends = np.concatenate(
            [
                spans + text_start
                for spans, text_start in zip(spans_by_text, byte_to_char[offsets])
            ]
        ).T
        return starts, ends, byte_to_char[offsets]

    @property
    def _vocabulary(self) -> _CachedTokenizer:
        worker_state = self._shared.value
        if "loaded" not in worker_state:
            worker_state["loaded"] = _CachedTokenizer(worker_state["definition"])
        return worker_state["loaded"]

    def _encodings(self, texts: pa.Array) -> Iterator[Encoding]:
        tokenizer = self._vocabulary.tokenizer
        return (
            tokenizer.encode(text.decode(), add_special_tokens=False)
            for text in texts.to_pylist()
        )


class _CachedTokenizer:
    """A loaded tokenizer with a bounded cache that maps words to their token ids."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary stores each byte as one character."""
        token_to_id = self.tokenizer.get_vocab()
        lengths = np.zeros(max(token_to_id.values()) + 1, np.int32)
        lengths[list(token_to_id.values())] = list(map(len, token_to_id))
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths

    def recall(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids for an array of distinct words, encoding and caching any cache misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._keep_first(_REMEMBERED_WORDS // 2)
        texts = words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, texts), np.uint64, len(texts))
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        is_cached = isin_sorted(hashes[order], self._hashes)
        cache_idx = np.empty(len(words), np.int32)
        hash_hits = order[is_cached]
        cache_idx[hash_hits] = self._places[slots[is_cached]]
        is_cached[is_cached] = pc.equal(
            self._words.take(cache_idx[hash_hits]), words.take(hash_hits)
        )

        misses = order[~is_cached]
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._encode(
                    texts[misses], get_bytes_and_offsets(words.take(misses))[1]
                ),
            ]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._hashes = np.insert(self._hashes, slots[~is_cached], hashes[misses])
        self._places = np.insert(self._places, slots[~is_cached], cache_idx[misses])
        return self._ids.take(cache_idx)

    def _keep_first(self, count: int) -> None:
        """Evict all but the first ``count`` cached words, which are the most likely to recur."""
        is_retained = self._places < count
        self._hashes, self._places = (
            self._hashes[is_retained],
            self._places[is_retained],
        )
        self._words, self._ids = self._words[:count], self._ids[:count]

    def _encode(self, words: np.ndarray, byte_offsets: np.ndarray) -> pa.LargeListArray:
        id_batches = (
            self.tokenizer.encode_batch_fast(
                [list(batch)], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for batch in batched(words, _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), byte_offsets),
            ids,
        )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether tokens reproduce a text's bytes exactly and always end before the space that follows a word."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces that follow a character known not to be whitespace."""
    is_boundary = np.append(data == 0x20, True)
    is_boundary[1:] &= data > 0x20
    # Non-ASCII whitespace has the UTF-8 lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
