"""Intermediate tables in shared scratch space, for operators whose intermediate data is about the size of the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cleansheet.runtime import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can be several megabytes, so the Parquet writer must check its buffer sizes starting from the first row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, so that they survive executor loss."""
    return write_rows(
        rows, f"{create_scratch_folder(rows.sparkSession, 'corpus')}/rows"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope that is cleaned up on exit, and yield a function that saves one result outside it."""
    result_dir = create_scratch_folder(spark, "corpus")
    with scratch_scope():
        yield partial(write_rows, path=f"{result_dir}/rows")


def write_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a directory that doesn't exist yet, and read them back.

    Eager shuffle file cleanup is enabled for the write, since nothing will read those files again.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.options(**_WRITE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
