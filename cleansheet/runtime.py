"""Spark runtime utilities: scratch storage, size estimates, small DataFrames and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cleansheet.files import TemporaryFolder

Result = TypeVar("Result")

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts as long as the application, or as the :func:`scratch_scope` in which it is made. A
    single-machine session without that setting gets a temporary folder. A cluster must name a shared
    one, because its executors cannot see each other's disks.
    """
    return _create_temp_folder(spark, prefix).path


def _create_temp_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cleansheet-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = TemporaryFolder(
        spark, f"{checkpoint_dir}/cleansheet-{prefix}-{uuid.uuid4().hex}"
    )
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in long-running streams."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared scratch storage and read it back.

    The result survives executor loss, can be reused without recomputation, and gives the optimizer
    accurate size statistics. ``compression`` overrides the session's Parquet codec.
    """
    return _write_and_read(
        rows, create_scratch_folder(rows.sparkSession, "stage"), compression
    )


class IterationCheckpointer:
    """Checkpoints each step of an iterative algorithm, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` like :func:`stage`, invalidating the DataFrame returned by the previous call."""
        previous_folder, self._latest = self._latest, _create_temp_folder(
            rows.sparkSession, "step"
        )
        staged_df = _write_and_read(rows, self._latest.path)
        if previous_folder:
            previous_folder.remove()
        return staged_df


def _write_and_read(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes. It is negative if broadcasting is switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and reading it requires no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``allow_missing`` is set, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs can use task slots left idle by large ones."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
