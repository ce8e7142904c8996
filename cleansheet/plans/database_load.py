"""Full refresh of a relational database from an extract.

Clean rows are staged in scratch storage first, so no table is truncated unless its new rows can be computed. Tables
are then truncated and reloaded one at a time, parents first. If a table fails, it is reported and the others still
load. Unlike with a Parquet target, readers can see a partially loaded table during the refresh.

A crash therefore loses the rows of one table. The exception is a database that enforces foreign keys: child tables
must then be truncated along with their parent, and stay empty until they are reloaded.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join

from cleansheet.clock import get_run_time_override, resolve_run_time
from cleansheet.football import (
    PLAYERS,
    PRIME_AGE_FROM,
    PRIME_AGE_TO,
    TABLES,
    to_header_name,
)
from cleansheet.functions.sql import quoted
from cleansheet.operators.integrity import count_orphans
from cleansheet.operators.rules import CheckedTable
from cleansheet.plans.loading import (
    RUN_LOG,
    RUN_LOG_SCHEMA,
    Load,
    TableLoad,
    attempt,
    dates_are_readable,
    log_lost_dates,
    log_orphans,
)
from cleansheet.plans.player_view import PLAYER_VIEW, player_summary
from cleansheet.runtime import run_concurrently, create_small_df, stage
from cleansheet.sinks.database import Database, TableReferencedError, trial_database
from cleansheet.sinks.database_ledger import record_findings
from cleansheet.sinks.folders import ReconciliationError
from cleansheet.sinks.ledger import LEDGER
from cleansheet.sources.extract import Extract, Source
from cleansheet.specs import TableSpec

log = logging.getLogger(__name__)

PLAYER_SUMMARIES = "PlayerSummaries"

_COUNTS_SCHEMA = "table_name string, expected_rows bigint, actual_rows bigint, distinct_ids bigint, status string"
_REPORT_SCHEMA = (
    "table_name string, expected_rows bigint, actual_rows bigint, orphan_rows bigint, status string, "
    "overall_status string, ledger_rows bigint, view_rows bigint, view_goals bigint"
)


def database_etl_run(
    spark: SparkSession,
    source: Source,
    database: Database | None = None,
    as_of: datetime | None = None,
    cascade: bool = False,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
    run_id: str | None = None,
) -> DataFrame:
    """Run the full ETL job against a database: clean, record findings, reload five tables, audit and publish the view.

    The five tables must exist. The ledger and the run log are created if missing, and the player view is
    replaced. The view reads a summary table computed in Spark, so the database never aggregates the stats. An
    unparseable contract date results in an empty report and no changes.

    Args:
        spark: The Spark session.
        source: The source extract.
        database: The target database. If omitted, the job does a dry run against a temporary embedded database.
        as_of: The run timestamp. Defaults to now. If omitted, the view computes ages at query time.
        cascade: Whether to also remove rows whose parent fails the foreign key check. Required if the
            database enforces foreign keys.
        before: SQL statements to run before truncating the tables, e.g. to disable constraints.
        after: SQL statements to run afterwards, even on failure, e.g. to re-enable constraints.
        run_id: The run identifier. Reusing one counts as a retry and logs no duplicate findings. By default it is
            derived from the run timestamp and the input files.

    Returns:
        One row per table with its expected row count, its status, and its row and orphan counts in the database.
        Every row also has the ledger and view row counts and the view's total goals. Failed steps leave nulls.

    Raises:
        ConnectionError: If the database is unreachable. Raised before anything is read or changed.
    """
    start_time = time.monotonic()
    extract, as_of, ages_at = (
        Extract(spark, source),
        resolve_run_time(as_of),
        get_run_time_override(as_of),
    )
    with _open_database(spark, extract, database) as database:
        checked_tables = extract.checked_tables(as_of, cascade)
        if not all(map(dates_are_readable, checked_tables)):
            return create_small_df(spark, [], _REPORT_SCHEMA)

        run_id = run_id or extract.run_id("database_etl_run", as_of)
        tables = _stage_clean_tables(database, extract, checked_tables)
        load = Load([table.outcome for table in tables])
        ledger_rows, _ = attempt(
            "Recording the findings",
            partial(_append_to_ledger, database, load, run_id, as_of),
        )
        load.ledger_ok = ledger_rows is not None
        _refresh_tables(database, tables, before, after)
        (orphan_counts, _), (view_metrics, _) = run_concurrently(
            spark,
            [
                partial(
                    attempt,
                    "Auditing the references",
                    partial(_audit_references, tables),
                ),
                partial(
                    attempt,
                    "Publishing the player view",
                    partial(_publish_view, database, tables, ages_at),
                ),
            ],
        )

        load.log()
        integrity_ok = orphan_counts is not None and not any(orphan_counts)
        entries = load.log_entries(
            run_id,
            as_of,
            integrity_ok,
            view_metrics is not None,
            time.monotonic() - start_time,
        )
        attempt("Writing the run log", partial(_write_run_log, database, entries))
    run_summary = (load.status, ledger_rows, *(view_metrics or (None, None)))
    report = [
        (
            table.table_name,
            table.expected_rows,
            table.actual_rows,
            orphan_count,
            table.status,
            *run_summary,
        )
        for table, orphan_count in zip(
            load.tables, orphan_counts or [None] * len(tables)
        )
    ]
    return create_small_df(spark, report, _REPORT_SCHEMA)


def load_database_tables(
    spark: SparkSession,
    source: Source,
    database: Database | None = None,
    cascade: bool = False,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> DataFrame:
    """Truncate and reload five existing database tables from the cleaned extract, and reconcile the row counts.

    Runs only the load step of :func:`database_etl_run`; see that function for the arguments. Unparseable
    contract dates are logged as an error and loaded as null.

    Returns:
        One row per table with its expected row count, its row and distinct id counts in the database, and its status.
    """
    extract = Extract(spark, source)
    with _open_database(spark, extract, database) as database:
        checked_tables = extract.checked_tables(cascade=cascade)
        log_lost_dates(checked_tables)
        tables = _stage_clean_tables(database, extract, checked_tables)
        _refresh_tables(database, tables, before, after)
        counts = [table.counts() for table in tables]
    Load([table.outcome for table in tables]).log()
    return create_small_df(spark, counts, _COUNTS_SCHEMA)


@dataclass
class _CleanTable:
    """A table's staged clean rows, the columns missing from its source, and its current load state."""

    database: Database
    spec: TableSpec
    rows: DataFrame
    absent_columns: list[str]
    outcome: TableLoad

    @property
    def delivered(self) -> DataFrame:
        """The rows to write. Columns missing from the source are dropped, so the target table doesn't need them."""
        return self.rows.drop(*self.absent_columns)

    @cached_property
    def bound(self) -> DataFrame:
        """The rows to write, with columns renamed to match the database table."""
        headers = {field.name: field.header for field in self.spec.sheet_fields}
        return self.database.bind(self.spec.name, self.delivered, headers)

    def stored_names(self) -> dict[str, str]:
        """Map each output column to its database column name. Raises ``SchemaError`` if any column is missing."""
        return dict(zip(self.delivered.columns, self.bound.columns))

    def stored_keys(self) -> DataFrame:
        """Read the table's ids and foreign keys from the database and stage them in scratch storage."""
        column_map = self.stored_names()
        keys = [self.spec.id] * self.spec.unique + self.spec.reference_columns
        df = self.database.read(
            self.spec.name, split_by=column_map.get(self.spec.id, column_map[keys[0]])
        )
        return stage(
            df.selectExpr(
                *(f"CAST({quoted(column_map[key])} AS BIGINT) AS {key}" for key in keys)
            )
        )

    def counts(self) -> tuple:
        """Return the table's reconciliation counts as a row matching ``_COUNTS_SCHEMA``."""
        outcome, distinct_ids = self.outcome, 0
        if outcome.error is None and (
            id_column := self.stored_names().get(self.spec.id)
        ):
            (quoted_id,) = self.database.quoted(id_column)
            (distinct_ids,) = self.database.numbers(
                f"SELECT COUNT(DISTINCT {quoted_id}) FROM {self.spec.name}"
            )
        return (
            outcome.table_name,
            outcome.expected_rows,
            outcome.actual_rows,
            distinct_ids,
            outcome.status,
        )


@contextmanager
def _open_database(
    spark: SparkSession, extract: Extract, database: Database | None
) -> Iterator[Database]:
    """Yield ``database`` after a connection check or, if it is None, a temporary database with five empty tables."""
    if database is not None:
        database.check_connection()
        yield database
        return
    with trial_database(spark) as temp_database:
        for spec in TABLES:
            temp_database.create_table(
                spec.name, extract.cleaning().after_rules(spec).kept()
            )
        yield temp_database


def _stage_clean_tables(
    database: Database, extract: Extract, checked_tables: Sequence[CheckedTable]
) -> list[_CleanTable]:
    def stage_table(table: CheckedTable) -> _CleanTable:
        observation = Observation()
        staged_df = stage(table.kept(observation))
        return _CleanTable(
            database,
            table.spec,
            staged_df,
            extract.absent_columns(table.spec),
            TableLoad(**observation.get),
        )

    return run_concurrently(
        database.spark, [partial(stage_table, table) for table in checked_tables]
    )


def _append_to_ledger(
    database: Database, load: Load, run_id: str, as_of: datetime
) -> int:
    """Append the findings to the ledger and return its total row count."""
    record_findings(database, load.findings, run_id, as_of)
    return database.numbers(f"SELECT COUNT(*) FROM {LEDGER}")[0]


def _refresh_tables(
    database: Database,
    tables: Sequence[_CleanTable],
    before: Sequence[str],
    after: Sequence[str],
) -> None:
    """Truncate and reload the tables, recording each table's row count or error in its ``outcome``."""

    def truncate_table(table: _CleanTable) -> None:
        # Verify that the table has all required columns before truncating it.
        table.stored_names()
        try:
            database.empty(table.spec.name)
        except TableReferencedError:
            for child in reversed(tables):
                if any(
                    reference.parent == table.spec.name
                    for reference in child.spec.references
                ):
                    truncate_table(child)
            database.empty(table.spec.name)

    def reload_table(table: _CleanTable) -> None:
        truncate_table(table)
        table.outcome.actual_rows = _insert_and_count(
            database, table.spec.name, table.bound, table.outcome.expected_rows
        )

    try:
        for statement in before:
            database.execute(statement)
        for table in tables:
            _, table.outcome.error = attempt(
                f"Refilling {table.spec.name}", partial(reload_table, table)
            )
    finally:
        for statement in after:
            attempt("A closing statement", partial(database.execute, statement))


def _insert_and_count(
    database: Database, table_name: str, df: DataFrame, expected_rows: int
) -> int:
    """Insert ``df`` into an empty table and return the row count reported by the database."""
    if len(df.inputFiles()) < database.connections:
        df = df.repartition(database.connections)

    def insert_and_count() -> int:
        database.insert(table_name, df)
        return database.numbers(f"SELECT COUNT(*) FROM {table_name}")[0]

    actual_rows = insert_and_count()
    if actual_rows > expected_rows:
        # An executor was lost after a task had committed, so the task was retried and inserted duplicates.
        database.empty(table_name)
        actual_rows = insert_and_count()
    return actual_rows


def _audit_references(tables: Sequence[_CleanTable]) -> list[int]:
    """Check the referential integrity of the loaded tables, log violations, and return each table's orphan count.

    The joins run in Spark, so they need no database indexes.
    """
    keys_by_table = {table.spec.name: table.stored_keys() for table in tables}
    orphan_counts = (
        dict(count_orphans(keys_by_table, TABLES).collect())
        if log_orphans(keys_by_table)
        else {}
    )
    return [orphan_counts.get(name, 0) for name in keys_by_table]


def _publish_view(
    database: Database, tables: Sequence[_CleanTable], ages_at: datetime | None
) -> list[int]:
    """Reload the summary table, recreate the view over it, and return the view's row count and total goals.

    If the load failed, the existing summary is left unchanged.
    """
    Load([table.outcome for table in tables]).raise_if_failed()
    clean_dfs = {table.spec.name: table.rows for table in tables}
    view_df = player_summary(clean_dfs, resolve_run_time(ages_at))
    birth_years_df = clean_dfs[PLAYERS.name].selectExpr(
        "player_id AS born_id", "year(date_of_birth) AS birth_year"
    )
    summary_df = stage(
        view_df.join(birth_years_df, F.expr("player_id <=> born_id")).drop("born_id")
    )
    database.create_table(PLAYER_SUMMARIES, summary_df)
    database.empty(PLAYER_SUMMARIES)
    expected_rows = summary_df.count()
    if (
        actual_rows := _insert_and_count(
            database, PLAYER_SUMMARIES, summary_df, expected_rows
        )
    ) != expected_rows:
        raise ReconciliationError(
            f"{PLAYER_SUMMARIES}: wrote {expected_rows} rows but read back {actual_rows}"
        )

    exprs = dict(zip(summary_df.columns, database.quoted(*summary_df.columns)))
    age = f"{database.dialect.current_year} - {exprs.pop('birth_year')}"
    if ages_at is None:
        is_prime_age = f"{age} BETWEEN {PRIME_AGE_FROM} AND {PRIME_AGE_TO}"
        exprs["age_between_25_and_30"] = f"CASE WHEN {is_prime_age} THEN 1 ELSE 0 END"
    columns = ", ".join(
        f"{expr} AS {to_header_name(name)}" for name, expr in exprs.items()
    )
    drop_statements = [f"DROP VIEW {PLAYER_VIEW}"] if database.has(PLAYER_VIEW) else []
    database.execute(
        *drop_statements,
        f"CREATE VIEW {PLAYER_VIEW} AS SELECT {columns} FROM {PLAYER_SUMMARIES}",
    )
    return database.numbers(
        f"SELECT COUNT(*), SUM({to_header_name('total_goals')}) FROM {PLAYER_VIEW}"
    )


def _write_run_log(database: Database, entries: Sequence[tuple]) -> None:
    log_df = create_small_df(database.spark, entries, RUN_LOG_SCHEMA).withColumn(
        "findings", array_join("findings", "; ")
    )
    database.create_table(RUN_LOG, log_df)
    database.insert(RUN_LOG, log_df.coalesce(1))
