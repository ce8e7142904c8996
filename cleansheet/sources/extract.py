"""Reader for a bulk extract: a folder with one Parquet file or folder per table."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cleansheet.clock import resolve_run_time
from cleansheet.files import Folder
from cleansheet.football import MATCHES, PLAYERS, STATS, TABLES, TEAMS, TRANSFERS
from cleansheet.functions.sql import timestamp_literal
from cleansheet.operators.columns import conform_to_schema, normalise
from cleansheet.operators.dedup import keep_first
from cleansheet.operators.integrity import CleaningPipeline
from cleansheet.operators.rules import CheckedTable
from cleansheet.runtime import run_concurrently
from cleansheet.specs import ROW_NO, TableSpec

Source = str | Mapping[str, DataFrame]
"""A job's input: a folder containing ``<name>.parquet``, or a mapping of those names to DataFrames."""


class DerivedTables(dict[str, DataFrame]):
    """Tables derived from ``origin``, which identifies a retry even when their files have been rewritten."""

    def __init__(self, tables: Mapping[str, DataFrame], origin: object):
        super().__init__(tables)
        self.origin = origin


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a source table without transforming it."""
    return (
        source[name]
        if isinstance(source, Mapping)
        else spark.read.parquet(f"{source}/{name}.parquet")
    )


class Extract:
    """The five raw tables of a source, each validated against its declared schema on first use.

    ``teams``, ``players``, ``matches`` and ``transfers`` are the deduplicated inputs to reports: the
    first row of each non-null ID, with dates parsed and NaN converted to null.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source
        self._delivered: dict[str, DataFrame] = {}
        self._raw: dict[str, DataFrame] = {}

    def raw(self, spec: TableSpec) -> DataFrame:
        """Return all rows of a table, conformed to its schema but not cleaned."""
        if spec.name not in self._raw:
            self._raw[spec.name] = conform_to_schema(self._as_delivered(spec), spec)
        return self._raw[spec.name]

    def absent_columns(self, spec: TableSpec) -> list[str]:
        """Return the declared columns that are missing from the source and have no default, so are entirely null."""
        source_columns = {column.lower() for column in self._as_delivered(spec).columns}
        return [
            field.name
            for field in spec.fields
            if field.name not in source_columns and field.default == "NULL"
        ]

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return all five raw tables by name, listing their files and validating their schemas concurrently."""
        raw_dfs = run_concurrently(
            self._spark, [partial(self.raw, spec) for spec in TABLES]
        )
        return {spec.name: df for spec, df in zip(TABLES, raw_dfs)}

    def ids(self, spec: TableSpec) -> DataFrame:
        """Return the distinct non-null IDs of a table."""
        return self.raw(spec).select(spec.id).dropna().distinct()

    def run_id(self, job_name: str, as_of: datetime) -> str:
        """Build a run ID from the job name, run time and tables read so far. Only a retry produces the same ID."""
        if isinstance(self._source, DerivedTables):
            versions = self._source.origin
        else:
            versions = [
                (name, _fingerprint(df)) for name, df in sorted(self._delivered.items())
            ]
        return f"{job_name}@{as_of.isoformat()}#{hashlib.sha256(repr(versions).encode()).hexdigest()[:16]}"

    def cleaning(self, as_of: datetime | None = None) -> CleaningPipeline:
        """Build the pipeline of data quality rules and foreign key checks for a load at ``as_of``."""
        return CleaningPipeline(
            TABLES, self.raw, timestamp_literal(resolve_run_time(as_of))
        )

    def checked_tables(
        self, as_of: datetime | None = None, cascade: bool = False
    ) -> list[CheckedTable]:
        """Return all five tables in load order, with row-level validation results for a load at ``as_of``."""
        self.raw_tables()
        return self.cleaning(as_of).tables(cascade)

    @cached_property
    def teams(self) -> DataFrame:
        """One record per team."""
        return self._records(TEAMS)

    @cached_property
    def players(self) -> DataFrame:
        """One record per player."""
        return self._records(PLAYERS)

    @cached_property
    def matches(self) -> DataFrame:
        """One record per match."""
        return self._records(MATCHES)

    @cached_property
    def transfers(self) -> DataFrame:
        """One record per transfer."""
        return self._records(TRANSFERS)

    @property
    def stats(self) -> DataFrame:
        """All stats rows. They have no unique key, so duplicates are kept."""
        return self.raw(STATS)

    @property
    def fixtures(self) -> DataFrame:
        """The matches between two different non-null teams."""
        return self.matches.filter("home_team_id != away_team_id")

    @property
    def moves(self) -> DataFrame:
        """The transfers between two different non-null teams."""
        return self.transfers.filter("from_team_id != to_team_id")

    def _as_delivered(self, spec: TableSpec) -> DataFrame:
        if spec.name not in self._delivered:
            self._delivered[spec.name] = read_table(
                self._spark, self._source, spec.source
            )
        return self._delivered[spec.name]

    def _records(self, spec: TableSpec) -> DataFrame:
        non_null_id_df = self.raw(spec).filter(f"{spec.id} IS NOT NULL")
        projected_df = non_null_id_df.selectExpr(
            ROW_NO, *(field.name for field in spec.fields)
        )
        return keep_first(normalise(projected_df, spec), [spec.id], ROW_NO)


def _fingerprint(df: DataFrame) -> object:
    """Fingerprint a table without scanning it, using its input files or, if it has none, its query plan.

    The first file's size and modification time detect a table rewritten with the same file names.
    """
    files = sorted(df.inputFiles())
    return (
        (files, Folder(df.sparkSession, unquote(files[0])).version())
        if files
        else df.semanticHash()
    )
