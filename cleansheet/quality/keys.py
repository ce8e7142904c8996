"""Primary and foreign key audits, covering rejected rows and the issues that remain after cleaning."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cleansheet.football import MATCHES, PLAYERS, TABLES, TEAMS
from cleansheet.operators.dedup import find_duplicate_keys
from cleansheet.operators.integrity import audit_references, find_missing_parents
from cleansheet.relations import union_table_reports
from cleansheet.runtime import run_concurrently
from cleansheet.sinks.tables import Table
from cleansheet.sinks.target import Destination, Target
from cleansheet.sources.extract import Extract, Source
from cleansheet.specs import ROW_NO, TableSpec


def integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Recheck all eight foreign keys on the cleaned tables to find orphan rows left by single-pass cleaning.

    A row is orphaned when its player or match was itself removed for referencing an unknown team.

    Returns:
        One row per foreign key, with its non-null ``checked_rows``, its ``orphan_rows`` and their distinct
        ``orphan_keys``.
    """
    cleaned_tables = {
        table.spec.name: table.kept()
        for table in Extract(spark, source).checked_tables()
    }
    return audit_references(cleaned_tables, TABLES)


def rejected_rows(
    spark: SparkSession, source: Source, target: Destination = None
) -> DataFrame:
    """Quarantine every row that cleaning removes, with its first rejection reason and any invalid foreign keys.

    The rows are written to the ``Rejected<sheet>`` tables with all their original values. The result lists them by id.
    """
    target = Target.of(spark, target)
    checked_tables = Extract(spark, source).checked_tables()
    writes = [
        partial(Table(target, f"Rejected{table.spec.name}").replace, table.rejected())
        for table in checked_tables
    ]
    rejected_tables = dict(zip(TABLES, run_concurrently(spark, writes)))

    def build_report(spec: TableSpec) -> DataFrame:
        row_no_expr = ROW_NO if spec.unique else f"CAST(NULL AS BIGINT) AS {ROW_NO}"
        return rejected_tables[spec].selectExpr(
            row_no_expr, f"{spec.id} AS record_id", "reason", "bad_columns"
        )

    return union_table_reports(TABLES, build_report)


def duplicate_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate ids, which row is kept, and whether the silently dropped duplicates differ from it.

    Null ids count as one id, as they do in a load.

    Returns:
        One row per table and duplicate id, with its row count (``copies``), first and last row numbers, and
        number of distinct ``versions``. With one version, deduplication loses no information.
    """
    extract = Extract(spark, source)

    def build_report(spec: TableSpec) -> DataFrame:
        duplicates = find_duplicate_keys(extract.raw(spec), spec.id, ROW_NO)
        return duplicates.toDF(
            "record_id", "copies", "versions", "kept_row_no", "last_row_no"
        )

    return union_table_reports([spec for spec in TABLES if spec.unique], build_report)


def missing_parent_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List missing teams, players and matches that raw rows reference, with their reference counts.

    The most referenced ids are the first records to request from the data provider.

    Returns:
        One row per parent table and ``missing_id``, with the number of values and of columns that reference it.
    """
    return find_missing_parents(Extract(spark, source).raw_tables(), TABLES)


def unreferenced_parents(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in coverage: teams without players, players without stats and matches without stats.

    A load accepts such records, though they often indicate an incomplete extract.

    Returns:
        The table name, id and row number of each unreferenced record.
    """
    extract = Extract(spark, source)
    parents_and_children = {
        TEAMS: (extract.teams, extract.players),
        PLAYERS: (extract.players, extract.stats),
        MATCHES: (extract.matches, extract.stats),
    }

    def build_report(spec: TableSpec) -> DataFrame:
        parent_df, child_df = parents_and_children[spec]
        unreferenced_df = parent_df.join(
            child_df.select(spec.id).distinct(), spec.id, "left_anti"
        )
        return unreferenced_df.selectExpr(f"{spec.id} AS record_id", ROW_NO)

    return union_table_reports(parents_and_children, build_report)
