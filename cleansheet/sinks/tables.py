"""Parquet tables that are overwritten in full or by partition, without exposing partial writes."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cleansheet.files import Folder
from cleansheet.functions.sql import quoted, text_literal
from cleansheet.sinks.folders import (
    EXTENDED_VIEW_COMMENT,
    StagedWrite,
    VersionedFolders,
)
from cleansheet.sinks.target import Target

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table(VersionedFolders):
    """A table that is overwritten in full. Its current version is the latest published folder."""

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._read([self._newest()])

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage the next version without publishing it."""
        return self._write(df, self.next_number())

    def publish(self, staged_write: StagedWrite) -> None:
        """Commit ``staged_write`` as the current version."""
        self._mark(staged_write)
        self.register()

    def register(self) -> None:
        """Point the catalog at the current version."""
        path = self._newest()
        if self._registered != path and not self._declare(self._schema_of(path), path):
            self._spark.sql(
                f"ALTER TABLE {self._target.catalog_name(self.name)} SET LOCATION {text_literal(path)}"
            )
        self._registered = path

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df``, reconcile its row count, publish it, and return the stored rows.

        The next version number is used, unless a higher ``version`` is given.
        """
        staged_write = self._write_and_reconcile(
            df, self.next_number() if version is None else version
        )
        self.publish(staged_write)
        return staged_write.rows

    def extend_with(self, query: str) -> None:
        """Expose the table as a view that unions any stored rows with ``query``, until the next overwrite."""
        if self._declared_as() == "TABLE":
            self._spark.sql(f"DROP TABLE {self._target.catalog_name(self.name)}")
        if self.exists():
            query_columns = self._spark.sql(query).columns
            columns = ", ".join(
                quoted(column) if column in query_columns else "NULL"
                for column in self.read().columns
            )
            query = f"SELECT * FROM parquet.{quoted(self._newest())} UNION ALL SELECT {columns} FROM ({query})"
        self._target.create_view(self.name, query, EXTENDED_VIEW_COMMENT)
        self._registered = None

    def superseded(self) -> list[str]:
        """Return the paths of earlier versions, which a retention policy may delete."""
        return list(self.published().values())[:-1]


class PartitionedTable(VersionedFolders):
    """A table partitioned by its last column. Each partition is read from the latest version that contains it."""

    def __init__(self, target: Target, name: str, schema: StructType):
        self._column = schema.names[-1]
        super().__init__(target, name, [self._column], schema)

    def read(self) -> DataFrame:
        """Read the current version of every partition."""
        self.register()
        return self._target.read(self.name)

    def values(self) -> set[str | None]:
        """Return the partition values as strings, with None for the null partition."""
        return set(self._folders_by_value())

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the files of other partitions untouched.

        Every task writes its own files, so a large partition needs no shuffle.
        """
        self._mark(self._write(df, self.next_number()))
        self.register()

    def register(self) -> None:
        """Point the catalog at each partition's current folder."""
        latest_path = self._newest()
        name = self._target.catalog_name(self.name)
        if self._registered != latest_path:
            is_new = self._declare(
                self._schema_of(latest_path), self._folder.path, self._partition_by
            )
            partitions = self._partitions()
            self._add_partitions(partitions)
            if not is_new:
                for spec, path in partitions.items():
                    self._spark.sql(
                        f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {text_literal(path)}"
                    )
        self._registered = latest_path

    def _folders_by_value(self) -> dict[str | None, str]:
        partition_paths = {}
        for version_path in self.published().values():
            for path in Folder(self._spark, version_path).find(f"{self._column}=*"):
                value = unquote(path.rpartition("=")[2])
                partition_paths[None if value == _NULL_PARTITION else value] = path
        return partition_paths

    def _partitions(self) -> dict[str, str]:
        return {
            f"{self._column} = {'NULL' if value is None else text_literal(value)}": path
            for value, path in self._folders_by_value().items()
        }
