"""Append-only Parquet tables with idempotent batch writes."""

from __future__ import annotations

from collections.abc import Container, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cleansheet.functions.sql import text_literal
from cleansheet.runtime import create_small_df, union_all
from cleansheet.sinks.folders import StagedWrite, VersionedFolders
from cleansheet.sinks.target import Target

BATCH = "_batch"
"""The column holding the batch ID of each journal row."""

PART = "_part"
"""The partition column that assigns each row of a partitioned journal to a part."""


class Journal(VersionedFolders):
    """An append-only table made up of all published folders, partitioned by ``BATCH``."""

    def has_batch(self, batch: int) -> bool:
        """Return whether ``batch`` has been published."""
        return batch in self.published()

    def read(self, batches: Container[int] | None = None) -> DataFrame:
        """Read the given batches, or all published batches by default."""
        return self._read(self._paths(batches))

    def draft(self, df: DataFrame, batch: int) -> StagedWrite:
        """Stage a batch and reconcile its row count, without publishing it."""
        return self._write_and_reconcile(_with_batch_id(df, batch), batch)

    def publish(self, staged_write: StagedWrite) -> None:
        """Commit ``staged_write``, making it visible to readers."""
        self._mark(staged_write)
        self.register()

    def register(self) -> None:
        """Register missing batches in the catalog. Only the latest is missing, unless an earlier job failed."""
        published = self.published()
        registered_batches = self._target.declared_batches
        latest_batch = max(published)
        if registered_batches.get(self.name) == latest_batch:
            return
        if self._declare(
            self._schema_of(published[latest_batch]),
            self._folder.path,
            [BATCH, *self._partition_by],
        ):
            missing = published
        elif self.name in registered_batches:
            missing = {
                batch: path
                for batch, path in published.items()
                if batch > registered_batches[self.name]
            }
        else:
            partition_rows = self._spark.sql(
                f"SHOW PARTITIONS {self._target.catalog_name(self.name)}"
            ).collect()
            existing = {partition.partition("/")[0] for (partition,) in partition_rows}
            missing = {
                batch: path
                for batch, path in published.items()
                if f"{BATCH}={batch}" not in existing
            }
        self._add_partitions(self._partitions(missing))
        registered_batches[self.name] = latest_batch

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` as ``batch`` (the next one by default). Skip the write if that batch is already published."""
        batch = self.next_number() if batch is None else batch
        if self.has_batch(batch):
            self.register()
        else:
            self.publish(self._write(_with_batch_id(df, batch), batch))

    def _paths(self, batches: Container[int] | None) -> list[str]:
        return [
            path
            for batch, path in self.published().items()
            if batches is None or batch in batches
        ]

    def _partitions(self, batch_paths: Mapping[int, str]) -> dict[str, str]:
        return {f"{BATCH} = {batch}": path for batch, path in batch_paths.items()}


class PartitionedJournal(Journal):
    """A journal partitioned by the ``PART`` column into several logical tables, called parts.

    All parts are written in a single pass over the batch and published atomically.

    Args:
        target: The target that stores the journal.
        name: The table name.
        schema_ddl: The schema shared by all parts, as DDL.
        parts: The part names.
    """

    def __init__(
        self, target: Target, name: str, schema_ddl: str, parts: Sequence[str]
    ):
        super().__init__(
            target,
            name,
            [PART],
            StructType.fromDDL(f"{schema_ddl}, {BATCH} bigint, {PART} string"),
        )
        self._parts = parts

    def read(self, batches: Container[int] | None = None) -> DataFrame:
        """Read all parts, including the ``BATCH`` and ``PART`` columns."""
        return union_all(
            self._read_part(part, batches).withColumn(PART, lit(part))
            for part in self._parts
        )

    def part(self, name: str, batches: Container[int] | None = None) -> DataFrame:
        """Read one part. The result is empty until the first batch is published."""
        return self._read_part(name, batches).drop(BATCH, PART)

    def publish(self, staged_write: StagedWrite) -> None:
        """Commit ``staged_write``, making it visible to readers."""
        for part in self._parts:
            self._folder.make_subfolder(f"{staged_write.folder_name}/{PART}={part}")
        super().publish(staged_write)

    def create_views(self, latest_only: Container[str] = ()) -> None:
        """Create a view named after each part, if any batch has been published.

        The views include future batches, except that ``latest_only`` parts are pinned to the current latest batch.
        """
        if not self.exists():
            return
        self.register()
        base_query = f"SELECT * EXCEPT ({BATCH}, {PART}) FROM {self._target.catalog_name(self.name)}"
        for part in self._parts:
            batch_filter = (
                f" AND {BATCH} = {max(self.published())}" if part in latest_only else ""
            )
            self._target.create_view(
                part, f"{base_query} WHERE {PART} = {text_literal(part)}{batch_filter}"
            )

    def _read_part(self, part: str, batches: Container[int] | None) -> DataFrame:
        paths = [f"{path}/{PART}={part}" for path in self._paths(batches)]
        return (
            self._read(paths)
            if paths
            else create_small_df(self._spark, [], self._schema)
        )

    def _partitions(self, batch_paths: Mapping[int, str]) -> dict[str, str]:
        return {
            f"{batch_spec}, {PART} = {text_literal(part)}": f"{path}/{PART}={part}"
            for batch_spec, path in super()._partitions(batch_paths).items()
            for part in self._parts
        }


def _with_batch_id(df: DataFrame, batch: int) -> DataFrame:
    return df.selectExpr("*", f"{batch}L AS {BATCH}")
