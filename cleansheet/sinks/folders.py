"""Atomic Parquet writes that never expose partial output to readers.

Each write goes to a new versioned folder and is published by adding an empty marker file. Nothing is
renamed, overwritten or deleted, so this is safe on object stores and a failed job leaves previous
versions readable. The catalog is then updated to point to the folder, and views pick up the change.
Only one writer per target is supported at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from cleansheet.files import Folder
from cleansheet.functions.sql import aliased_columns, text_literal
from cleansheet.sinks.target import Target

_PUBLISHED_MARKER = "_PUBLISHED"

EXTENDED_VIEW_COMMENT = "The rows of the last full load and those added since. The next full load replaces this view."
"""Only views with this catalog comment may be replaced by a table."""


class ReconciliationError(RuntimeError):
    """Raised when the data read back does not match the data written."""


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that has not been published yet."""

    number: int
    folder_name: str
    rows: DataFrame


class VersionedFolders:
    """Base class for tables and journals, stored as versioned folders published with a marker file.

    Args:
        target: The output target that stores the folders.
        name: The table name.
        partition_by: The partition columns within each folder.
        schema: The table schema. Required with ``partition_by``, because an empty partitioned write
            produces no files to infer it from.
    """

    def __init__(
        self,
        target: Target,
        name: str,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
    ):
        self.name = name
        self._target = target
        self._spark = target.spark
        self._partition_by = list(partition_by)
        self._folder = Folder(target.spark, f"{target.path}/{name}")
        self._schema = schema
        self._registered: str | None = None

    def published(self) -> dict[int, str]:
        """Return the published folder paths keyed by version, in ascending order."""
        paths = [
            marker.rpartition("/")[0]
            for marker in self._folder.find(f"*/{_PUBLISHED_MARKER}")
        ]
        return dict(
            sorted(
                (int(path.rpartition("/")[2].partition("-")[0]), path) for path in paths
            )
        )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.published())

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been published."""
        return max(self.published(), default=-1) + 1

    def _newest(self) -> str:
        paths_by_version = self.published()
        if not paths_by_version:
            raise FileNotFoundError(f"Nothing has been written to {self._folder.path}")
        return paths_by_version[max(paths_by_version)]

    def _write(self, df: DataFrame, version: int) -> StagedWrite:
        folder_name = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._folder.path}/{folder_name}"
        df.write.parquet(path, partitionBy=self._partition_by or None)
        self._target.known_schemas[path] = df.schema
        return StagedWrite(version, folder_name, self._read([path]))

    def _write_and_reconcile(self, df: DataFrame, version: int) -> StagedWrite:
        observation = Observation()
        staged_write = self._write(
            df.observe(observation, *aliased_columns(rows="count(*)")), version
        )
        expected_count = observation.get["rows"]
        actual_count = staged_write.rows.count()
        if expected_count != actual_count:
            raise ReconciliationError(
                f"{self.name}: wrote {expected_count} rows but read back {actual_count}"
            )
        return staged_write

    def _mark(self, staged_write: StagedWrite) -> None:
        self._folder.touch(f"{staged_write.folder_name}/{_PUBLISHED_MARKER}")

    def _read(self, paths: Sequence[str]) -> DataFrame:
        """Read the given folders using the schema of the last one."""
        return self._spark.read.schema(
            self._schema_of(paths[-1] if paths else self._newest())
        ).parquet(*paths)

    def _schema_of(self, path: str) -> StructType:
        if self._schema is not None:
            return self._schema
        schema_cache = self._target.known_schemas
        if path not in schema_cache:
            schema_cache[path] = self._spark.read.parquet(path).schema
        return schema_cache[path]

    def _declare(
        self, schema: StructType, path: str, partition_by: Sequence[str] = ()
    ) -> bool:
        """Create or replace the external table unless it exists with this schema. Return whether it was created.

        Raises:
            FileExistsError: If the name is already used by an unrelated view or a managed table.
        """
        name = self._target.catalog_name(self.name)
        if object_type := self._declared_as():
            if (
                object_type == "TABLE"
                and self._spark.table(name).schema.simpleString()
                == schema.simpleString()
            ):
                return False
            self._spark.sql(f"DROP {object_type} {name}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        schema_ddl = schema.toNullable().toDDL()
        self._spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet {partition_clause} LOCATION {text_literal(path)}"
        )
        return True

    def _declared_as(self) -> str | None:
        """Return the catalog object type (``TABLE`` or ``VIEW``), or ``None`` if absent. Raise if it is unsafe to drop."""
        name = self._target.catalog_name(self.name)
        if not self._spark.catalog.tableExists(name):
            return None
        catalog_entry = self._spark.catalog.getTable(name)
        if (
            catalog_entry.tableType == "VIEW"
            and catalog_entry.description == EXTENDED_VIEW_COMMENT
        ):
            return "VIEW"
        if catalog_entry.tableType != "EXTERNAL":
            raise FileExistsError(f"{name} exists and is not an external table")
        return "TABLE"

    def _add_partitions(self, partition_paths: Mapping[str, str]) -> None:
        """Register missing partitions in the catalog. ``partition_paths`` maps SQL partition specs to locations."""
        clauses = " ".join(
            f"PARTITION ({spec}) LOCATION {text_literal(path)}"
            for spec, path in partition_paths.items()
        )
        if clauses:
            self._spark.sql(
                f"ALTER TABLE {self._target.catalog_name(self.name)} ADD IF NOT EXISTS {clauses}"
            )
