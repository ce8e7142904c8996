"""Full refresh from a single large extract, run end to end or as individual steps."""

from __future__ import annotations

import logging
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cleansheet.clock import get_run_time_override, resolve_run_time
from cleansheet.football import MATCHES, PLAYERS, STATS, TABLES, TEAMS, TRANSFERS
from cleansheet.plans.loading import (
    REPORT_SCHEMA,
    RUN_LOG,
    RUN_LOG_SCHEMA,
    Load,
    attempt,
    dates_are_readable,
    load_tables,
    log_lost_dates,
    log_orphans,
)
from cleansheet.plans.player_view import PLAYER_VIEW, create_player_view
from cleansheet.runtime import run_concurrently, create_small_df
from cleansheet.sinks.folders import ReconciliationError
from cleansheet.sinks.journals import Journal
from cleansheet.sinks.tables import Table
from cleansheet.sinks.target import Destination, Target
from cleansheet.sources.extract import Extract, Source
from cleansheet.specs import TableSpec

log = logging.getLogger(__name__)


def etl_run(
    spark: SparkSession,
    source: Source,
    target: Destination = None,
    as_of: datetime | None = None,
    cascade: bool = False,
    live_ages: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full ETL job: validate, clean, record findings, overwrite five tables, publish the view and report.

    An invalid schema raises, and an unparseable contract date results in an empty report, both before any write.
    Later failures don't abort the run. They are recorded in the report and in the target's run log, which also
    holds the findings, the result of the referential integrity audit and the elapsed time.

    Args:
        spark: The Spark session.
        source: The source extract.
        target: The destination for the tables, the ledger, the view and the run log.
        as_of: The run timestamp. Defaults to now. If omitted, the view computes ages at query time.
        cascade: Whether to also remove rows whose parent fails the foreign key check.
        live_ages: Whether the view computes ages at query time even if ``as_of`` is given.
        run_id: The run identifier. Reusing one counts as a retry and logs no duplicate findings. By default it is
            derived from the run timestamp and the input files.

    Returns:
        One row per table, with its row counts by stage and its status.
    """
    start_time = time.monotonic()
    as_of, ages_at = resolve_run_time(as_of), (
        None if live_ages else get_run_time_override(as_of)
    )
    extract = Extract(spark, source)
    checked_tables = extract.checked_tables(as_of, cascade)
    if not all(map(dates_are_readable, checked_tables)):
        return create_small_df(spark, [], REPORT_SCHEMA)

    target = Target.of(spark, target)
    run_id = run_id or extract.run_id("etl_run", as_of)
    load = load_tables(checked_tables, target, run_id, as_of)
    (orphan_count, _), (_, view_error) = run_concurrently(
        spark,
        [
            lambda: attempt("Auditing the references", lambda: _count_orphans(target)),
            lambda: attempt(
                "Creating the player view", lambda: create_player_view(target, ages_at)
            ),
        ],
    )

    elapsed_seconds = time.monotonic() - start_time
    entries = load.log_entries(
        run_id, as_of, orphan_count == 0, view_error is None, elapsed_seconds
    )
    Journal(target, RUN_LOG).append(
        create_small_df(spark, entries, RUN_LOG_SCHEMA).coalesce(1)
    )
    log.info("%s took %.1f s", run_id, elapsed_seconds)
    return create_small_df(spark, load.report(), REPORT_SCHEMA)


def publish_player_view(
    spark: SparkSession,
    source: Source,
    target: Destination = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load the five clean tables, publish the player view over them, and return the view's rows.

    The view is a catalog view, so it reflects later loads of any of its tables into the same target. Without
    ``as_of`` it computes ages at query time. Unparseable contract dates are logged as an error and loaded as null.
    """
    target = Target.of(spark, target)
    _load_all(
        "publish_player_view", Extract(spark, source), target, resolve_run_time(as_of)
    )
    create_player_view(target, get_run_time_override(as_of))
    return target.read(PLAYER_VIEW)


def cascade_cleanup(
    spark: SparkSession,
    source: Source,
    target: Destination = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load the five tables with cascading removal, verify that no orphans remain, and report the row count impact.

    Returns:
        One row per table with its row counts after the rules, after a single-pass foreign key check, and as loaded.
    """
    target = Target.of(spark, target)
    load = _load_all(
        "cascade_cleanup",
        Extract(spark, source),
        target,
        resolve_run_time(as_of),
        cascade=True,
    )
    if orphan_count := _count_orphans(target):
        raise ReconciliationError(
            f"{orphan_count} orphans remain after cascading removal"
        )
    return create_small_df(
        spark,
        [
            (
                table.table_name,
                table.transformed_rows,
                table.single_pass_rows,
                table.actual_rows,
            )
            for table in load.tables
        ],
        "table_name string, transformed_rows bigint, single_pass_rows bigint, cascade_rows bigint",
    )


def load_teams(
    spark: SparkSession,
    source: Source,
    target: Destination = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Overwrite the Teams table with each team's first row, flagging teams that have no name or country.

    Incomplete teams are still loaded, and their count is recorded in the ledger.

    Returns:
        The loaded table, with an added ``is_incomplete`` flag.
    """
    (completeness_rule,) = TEAMS.rules
    teams_df = load_table(spark, source, TEAMS, target, as_of)
    return teams_df.selectExpr("*", f"{completeness_rule.violation} AS is_incomplete")


def load_players(
    spark: SparkSession,
    source: Source,
    target: Destination = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Overwrite the Players table, parsing contract end dates and dropping players of unknown teams.

    Expired contracts are kept and only reported as a finding. An unparseable contract end date in a player's
    first row aborts the load before any write.

    Returns:
        The loaded table, or an empty DataFrame if the load was aborted.
    """
    return load_table(spark, source, PLAYERS, target, as_of)


def load_matches(
    spark: SparkSession,
    source: Source,
    target: Destination = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Overwrite the Matches table, dropping duplicates, self-matches and matches with unknown teams.

    Only a match's first row is validated, so a later duplicate never replaces a rejected first row.

    Returns:
        The loaded table.
    """
    return load_table(spark, source, MATCHES, target, as_of)


def load_player_stats(
    spark: SparkSession,
    source: Source,
    target: Destination = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Overwrite the PlayerStats table, capping red cards and dropping rows with unknown players or matches.

    Stats have no primary key, so they are not deduplicated. A self-match is treated as an unknown match.

    Returns:
        The loaded table.
    """
    return load_table(spark, source, STATS, target, as_of)


def load_transfers(
    spark: SparkSession,
    source: Source,
    target: Destination = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Overwrite the PlayerTransfers table, dropping duplicates, same-team transfers and unknown players or teams.

    Only a transfer's first row is validated, so a later duplicate never replaces a rejected first row.

    Returns:
        The loaded table.
    """
    return load_table(spark, source, TRANSFERS, target, as_of)


def load_table(
    spark: SparkSession,
    source: Source,
    spec: TableSpec,
    target: Destination = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Clean and overwrite one table, record its findings, and return the loaded rows.

    An unparseable date aborts the load before any write, and an empty DataFrame is returned.
    """
    extract = Extract(spark, source)
    as_of = resolve_run_time(as_of)
    checked_table = extract.cleaning(as_of).table(spec)
    if not dates_are_readable(checked_table):
        return checked_table.kept().limit(0)
    target = Target.of(spark, target)
    load_tables(
        [checked_table], target, extract.run_id(f"load {spec.name}", as_of), as_of
    ).raise_if_failed()
    return target.read(spec.name)


def _load_all(
    job_name: str,
    extract: Extract,
    target: Target,
    as_of: datetime,
    cascade: bool = False,
) -> Load:
    """Overwrite the five tables even if some dates are unparseable, and raise if any table fails to load."""
    checked_tables = extract.checked_tables(as_of, cascade)
    steps = [
        lambda: load_tables(
            checked_tables, target, extract.run_id(job_name, as_of), as_of
        ),
        lambda: log_lost_dates(checked_tables),
    ]
    load, _ = run_concurrently(target.spark, steps)
    load.raise_if_failed()
    return load


def _count_orphans(target: Target) -> int:
    return log_orphans({spec.name: Table(target, spec.name).read() for spec in TABLES})
