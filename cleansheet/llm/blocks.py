"""Aggregate values by hashed key across a corpus and join the totals back to the source texts.

A corpus has about as many n-grams as words, so one row per n-gram would shuffle many times the corpus size. Instead,
documents are stored in blocks of a few megabytes. Each block pre-aggregates its keys and sends them, as packed arrays,
to the shards that own their hash ranges. Shards return totals in request order, so keys are never shuffled back.
A block sends each key only once, regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from cleansheet.llm.arrays import mark_run_starts, get_bytes_and_offsets, hash_words
from cleansheet.llm.documents import TEXT_BYTES, split_batches
from cleansheet.llm.scratch import materialise
from cleansheet.operators.skew import disable_broadcast
from cleansheet.runtime import shuffle_partitions, union_all

Block = Mapping[str, Any]

_WORD_BLOCK_BYTES = 2**22
_KEYS_PER_SHARD = 1_000_000

# Shards are hash-partitioned across tasks, so each task needs several to balance the load.
_SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class AggregationSpec:
    """Definition of a corpus-wide aggregation.

    Attributes:
        entries: Returns a block's 64-bit keys and a value for each.
        dtype: The data type of values and totals.
        merge: Reduces the segments of values that start at the given indices. Must be associative and commutative.
    """

    entries: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    dtype: type = np.int64
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add.reduceat


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with Zstandard, byte-shuffling it first so that small numbers compress better."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    )


def decompress_array(compressed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of :func:`compress_array`."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)


def to_blocks(
    documents: DataFrame,
    encode: Callable[[pa.Array], Block],
    schema: str,
    keep_cols: Sequence[str],
    block_bytes: int,
) -> DataFrame:
    """Group documents into blocks and materialise them, one row per block.

    Each row has a ``block`` ID, the documents' ``keep_cols`` in ``rows``, and the output of ``encode`` for the texts.
    Materialising ensures that every task reads identical blocks, even across retries.
    """
    input_df = documents.selectExpr(
        f"struct({', '.join(keep_cols)}) AS rows", TEXT_BYTES
    )
    output_schema = StructType(
        [
            StructField("rows", ArrayType(input_df.schema["rows"].dataType)),
            *StructType.fromDDL(schema),
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", block_bytes):
            rows, encoded = pa.ListArray.from_arrays(
                [0, len(batch)], batch["rows"]
            ), encode(batch["text"])
            yield pa.record_batch(
                [rows, *([encoded[name]] for name in arrow_schema.names[1:])],
                schema=arrow_schema,
            )

    return materialise(
        input_df.mapInArrow(encode_batches, output_schema).withColumn(
            "block", monotonically_increasing_id()
        )
    )


def map_blocks(
    blocks: DataFrame, map_fn: Callable[[Block], Mapping[str, object]], schema: str
) -> DataFrame:
    """Map each block to rows. ``map_fn`` receives ``rows`` as an Arrow array and other fields as Python values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                fields = zip(batch.column_names, values)
                columns = map_fn(
                    {
                        name: value.values if name == "rows" else value.as_py()
                        for name, value in fields
                    }
                )
                yield pa.record_batch(
                    [columns[name] for name in arrow_schema.names], schema=arrow_schema
                )

    return blocks.mapInArrow(map_batches, schema)


def build_word_blocks(documents: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Build blocks of word hashes from ASCII-lowercased text. ``lengths`` holds each document's word count."""

    def encode(texts: pa.Array) -> Block:
        hashes = [hash_words(text.lower()) for text in texts.to_pylist()]
        encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        return {
            "lengths": list(map(len, hashes)),
            "vocabulary": vocabulary.tobytes(),
            "words": compress_array(indices),
        }

    schema = "lengths array<bigint>, vocabulary binary, words binary"
    return to_blocks(documents, encode, schema, keep_cols, _WORD_BLOCK_BYTES)


def get_block_word_hashes(block: Block) -> np.ndarray:
    """Return the hashes of all words in a block created by :func:`build_word_blocks`."""
    return np.frombuffer(block["vocabulary"], np.uint64)[
        decompress_array(block["words"], np.int32)
    ]


def aggregate_by_key(
    blocks: DataFrame, tally: AggregationSpec, n_keys: int, passes: int = 1
) -> DataFrame:
    """Aggregate the entries of all blocks by key.

    Args:
        blocks: Materialised blocks.
        tally: The aggregation to compute.
        n_keys: An upper bound on the number of entries across all blocks. Determines the number of shards.
        passes: The number of sequential shuffles to split the hash range into, to reduce disk usage.

    Returns:
        The ``totals`` per ``shard`` and ``block``, to be passed to :func:`with_totals`. ``n_present`` sums
        to the number of keys with a non-zero total.
    """
    min_shards = _SHARDS_PER_TASK * shuffle_partitions(blocks.sparkSession)
    shards_per_pass = max(math.ceil(n_keys / passes / _KEYS_PER_SHARD), min_shards)
    totals_dfs = []

    def aggregate_requests(requests: pa.Table) -> pa.Table:
        return _aggregate_shard(tally, requests)

    for start in range(0, passes * shards_per_pass, shards_per_pass):
        build_requests = partial(
            _build_shard_requests,
            tally,
            passes * shards_per_pass,
            range(start, start + shards_per_pass),
        )
        requests = map_blocks(
            blocks,
            build_requests,
            "block bigint, shard bigint, keys binary, values binary",
        ).groupBy("shard")
        totals_df = requests.applyInArrow(
            aggregate_requests,
            "block bigint, shard bigint, totals binary, n_present bigint",
        )
        totals_dfs.append(materialise(totals_df))
    return union_all(totals_dfs)


def with_totals(
    blocks: DataFrame, shard_totals: DataFrame, output_col: str
) -> DataFrame:
    """Join the totals onto each block as ``output_col``, for use with :func:`lookup_totals`."""
    totals_in_key_order = expr("sort_array(collect_list(struct(shard, totals))).totals")
    block_totals = shard_totals.groupBy("block").agg(
        totals_in_key_order.alias(output_col)
    )
    return disable_broadcast(blocks).join(
        disable_broadcast(block_totals), "block", "left"
    )


def lookup_totals(
    keys: np.ndarray, shard_totals: list[bytes] | None, dtype: type = np.int64
) -> np.ndarray:
    """Return the corpus-wide total for each key. ``keys`` must be the keys of the block's entries."""
    return np.frombuffer(b"".join(shard_totals or ()), dtype)[
        np.unique(keys, return_inverse=True)[1]
    ]


def _build_shard_requests(
    tally: AggregationSpec, n_shards: int, asked: range, block: Block
) -> dict[str, object]:
    keys, values = tally.entries(block)
    shards = _assign_shards(keys, n_shards)
    in_range = (shards >= asked.start) & (shards < asked.stop)
    keys = keys[in_range]
    values = values[in_range].astype(tally.dtype)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(mark_run_starts(keys[order]))
    keys = keys[order[run_starts]]
    values = tally.merge(values[order], run_starts).astype(tally.dtype)
    shards = _assign_shards(keys, n_shards)
    offsets = np.append(np.flatnonzero(mark_run_starts(shards)), len(keys))
    return {
        "block": np.full(len(offsets) - 1, block["block"]),
        "shard": shards[offsets[:-1]],
        "keys": _to_binary_slices(keys, offsets),
        "values": _to_binary_slices(values, offsets),
    }


def _aggregate_shard(tally: AggregationSpec, requests: pa.Table) -> pa.Table:
    key_bytes, offsets = get_bytes_and_offsets(requests["keys"].combine_chunks())
    keys = key_bytes.view(np.uint64)
    values = get_bytes_and_offsets(requests["values"].combine_chunks())[0].view(
        tally.dtype
    )
    order = np.argsort(keys)
    is_run_start = mark_run_starts(keys[order])
    totals = tally.merge(values[order], np.flatnonzero(is_run_start))
    entry_totals = np.empty_like(values)
    n_present = np.zeros(len(requests), np.int64)
    entry_totals[order], n_present[0] = totals[
        np.cumsum(is_run_start) - 1
    ], np.count_nonzero(totals)
    responses = requests.select(["block", "shard"]).append_column(
        "totals", _to_binary_slices(entry_totals, offsets // keys.itemsize)
    )
    return responses.append_column("n_present", pa.array(n_present))


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.int64) * n_shards >> 32


def _to_binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
