"""Helpers for processing documents in size-bounded Arrow batches while preserving their original columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cleansheet.llm.arrays import get_bytes_and_offsets

DOC_KEY = "xxhash64(doc_id, text) AS doc_key"
"""Surrogate key that distinguishes documents with null or duplicate ids. Rows with the same id and text share it."""

DOCUMENT_STRUCT = "struct(*) AS document"
"""Packs all input columns into a struct to avoid name collisions with an operator's own columns."""

TEXT_BYTES = "CAST(make_valid_utf8(coalesce(text, '')) AS BINARY) AS text"

_BATCH_BYTES = 2**21


def map_texts(
    documents: DataFrame,
    batch_fn: Callable[..., Mapping[str, object]],
    schema: str,
    passthrough: Sequence[str] = ("doc_id",),
    arguments: Sequence[str] = (),
) -> DataFrame:
    """Apply a function to batches of texts, producing one row per document without a shuffle.

    Args:
        documents: The input documents.
        batch_fn: Takes an Arrow array of UTF-8 texts, plus one for each of ``arguments``, and returns columns by name.
        schema: DDL schema of the columns that ``batch_fn`` returns.
        passthrough: SQL expressions over ``documents`` that become the leading output columns.
        arguments: SQL expressions over ``documents`` that are passed to ``batch_fn`` after the texts.
    """
    input_df = documents.selectExpr(*passthrough, TEXT_BYTES, *arguments)
    n_passthrough = len(passthrough)
    output_schema = StructType(
        [*input_df.schema[:n_passthrough], *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            result = batch_fn(*batch.columns[n_passthrough:])
            new_columns = [result[name] for name in arrow_schema.names[n_passthrough:]]
            yield pa.record_batch(
                [*batch.columns[:n_passthrough], *new_columns], schema=arrow_schema
            )

    return input_df.mapInArrow(process_batches, output_schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of a binary column, or a single oversized row."""
    for batch in batches:
        _, offsets = get_bytes_and_offsets(batch[column])
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch[start:stop]
            start = stop


def with_doc_key(documents: DataFrame) -> DataFrame:
    """Pack each row into a ``document`` struct and add its ``doc_key``."""
    return documents.selectExpr(DOCUMENT_STRUCT, DOC_KEY)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for narrow per-document results that will be joined to the texts.

    The results grow with the corpus, so they are always shuffled, never broadcast. A hash join avoids sorting texts.
    """
    return df.hint("shuffle_hash")
