"""The output location and catalog database for a job's tables and views."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cleansheet.files import Folder
from cleansheet.functions.sql import quoted, text_literal
from cleansheet.runtime import create_scratch_folder


class Target:
    """A folder of tables and the catalog database that exposes them to SQL clients.

    Args:
        spark: The Spark session.
        path: The root folder for the tables. If omitted, they last only as long as the application.
        database: The catalog database. By default its name is derived from the path.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.path = (
            create_scratch_folder(spark, "target")
            if path is None
            else Folder(spark, path).path
        )
        self._database = (
            database
            or f"cleansheet_{hashlib.sha256(self.path.encode()).hexdigest()[:12]}"
        )
        # Written folders are immutable, so their schemas can be cached.
        self.known_schemas: dict[str, StructType] = {}
        # The highest batch ID of each journal known to be registered in the catalog.
        self.declared_batches: dict[str, int] = {}

    @classmethod
    def of(cls, spark: SparkSession, target: Destination) -> Target:
        """Resolve a job's destination argument to a ``Target``."""
        return target if isinstance(target, Target) else cls(spark, target)

    @cached_property
    def database(self) -> str:
        """The name of the catalog database, which is created if absent."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self._database)} LOCATION {text_literal(self.path)}"
        )
        return self._database

    def catalog_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def create_view(self, name: str, query: str, comment: str | None = None) -> None:
        """Create or replace a view. It is evaluated on read, so it reflects later loads."""
        comment_clause = f"COMMENT {text_literal(comment)}" if comment else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(name)} {comment_clause} AS {query}"
        )

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the catalog, as a SQL client would."""
        return self.spark.table(self.catalog_name(name))


Destination = Target | str | None
"""A job's output destination: a target, its path, or None for scratch space."""
