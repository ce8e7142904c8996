"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces are assigned by the sum-of-squares bin-packing heuristic (Csirik et al., 2006): count the open sequences by
remaining capacity, and assign each piece so that the sum of the squared counts is minimised. This keeps gaps of
every size available, so that most later pieces find an exact fit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cleansheet.llm.arrays import (
    lengths_to_offsets,
    build_struct_list_array,
    lengths_to_segment_ids,
    concat_ranges,
)
from cleansheet.llm.documents import map_texts
from cleansheet.llm.scratch import materialise
from cleansheet.llm.tokenizer import Encoder

CAPACITY = 2048

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, token_ids: binary>>"
)


def split_into_pieces(
    documents: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = 0,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Only the first piece can be shorter than ``capacity``. A null or empty text yields the single token ``end_id``,
    and duplicate rows each get their own pieces. ``vocabulary_path`` is the tokenizer's file; see :class:`Encoder`.

    Returns:
        ``doc_id``, the zero-based ``piece`` index, the piece's ``start`` in its document, its ``length``, and its
        ``token_ids`` as unsigned little-endian 32-bit integers.
    """
    split_batch = partial(
        _encode_and_split,
        Encoder(documents.sparkSession, vocabulary_path),
        capacity,
        end_id,
    )
    return map_texts(documents, split_batch, _PIECES_SCHEMA).selectExpr(
        "doc_id", "inline(pieces)"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pieces_per_shard: int = 20_000
) -> DataFrame:
    """Assign every piece a ``sequence_id`` and an ``offset``, so that the pieces in a sequence are contiguous.

    Pieces are hash-partitioned into shards, so every shard has the same length distribution and is packed
    independently. Only the lengths are shuffled to the shards. Each shard adds about one sequence compared with
    packing all pieces together.

    Args:
        pieces: Rows with a ``length`` from 1 to ``capacity``. All input columns are preserved.
        capacity: The maximum number of tokens per sequence.
        pieces_per_shard: The expected number of pieces that one task packs at a time.
    """
    indexed = materialise(
        pieces.selectExpr(
            "monotonically_increasing_id() AS number", "length", "struct(*) AS piece"
        )
    )
    n_shards = max(1, math.ceil(indexed.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        local_ids, offsets = pack_sum_of_squares(shard["length"].to_numpy(), capacity)
        sequence_ids = local_ids * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    sharded = indexed.selectExpr(
        "number", "length", f"pmod(xxhash64(number), {n_shards}) AS shard"
    )
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "number bigint, sequence_id bigint, offset bigint"
    )
    input_cols = [
        col("piece")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return indexed.join(assignments, "number").select(
        *input_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``token_ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, token_ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (before, ids) -> concat(before, ids)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order, and return each piece's sequence id and offset.

    Ties are broken by best fit. A new sequence is opened only if the piece fits in no open one: all pieces are known
    up front and sorted longest first, so sequences opened in advance would stay underfilled.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Pieces must hold 1 to {capacity} tokens.")
    n_open = np.zeros(capacity + 1, np.int64)
    open_by_gap: dict[int, list[int]] = defaultdict(list)
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    n_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        residuals = np.flatnonzero(n_open[length:])
        if len(residuals):
            cost_deltas = np.where(residuals > 0, 2 * n_open[residuals] + 1, 0) - (
                2 * n_open[residuals + length] - 1
            )
            gap = int(residuals[cost_deltas.argmin()]) + length
            sequence_id = open_by_gap[gap].pop()
            n_open[gap] -= 1
        else:
            gap = capacity
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        if gap > length:
            open_by_gap[gap - length].append(sequence_id)
            n_open[gap - length] += 1
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _encode_and_split(
    encoder: Encoder, capacity: int, end_id: int, texts: pa.Array
) -> dict[str, pa.Array]:
    ids, doc_offsets = encoder.ids(texts)
    ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(doc_offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = lengths_to_segment_ids(n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * lengths_to_offsets(lengths)),
        pa.py_buffer(ids),
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return {
        "pieces": build_struct_list_array(
            n_pieces,
            piece=piece_idx,
            start=ends - lengths,
            length=lengths,
            token_ids=token_ids,
        )
    }
