"""Report an extract's data quality findings and rejected row counts without loading its tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cleansheet.clock import resolve_run_time
from cleansheet.operators.rules import extract_findings, union_tallies
from cleansheet.plans.loading import as_ledger_entries
from cleansheet.runtime import run_concurrently, stage
from cleansheet.sinks.ledger import ENTRY_COLUMNS, LEDGER_SOURCE, Ledger
from cleansheet.sinks.target import Destination, Target
from cleansheet.sources.extract import Extract, Source, read_table


def quality_findings(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Run the nine data quality checks and report those with violations, without loading anything.

    Returns:
        One row per failed check with its ``rule_order``, table name, error type, ledger description and
        ``affected_rows``.
    """
    return extract_findings(union_tallies(Extract(spark, source).checked_tables(as_of)))


def cleaning_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many of the extract's rows each cleaning step removes and how many remain.

    The findings exclude duplicates, which are dropped silently, and rows orphaned by the foreign key check.
    These counts reconcile fully, so a drop in a table's row count can be explained before it is loaded.

    Returns:
        One row per table with its ``extracted_rows``; the rows removed as duplicates (``repeats``), for
        ``broken_rules`` and for ``broken_references``; the remaining ``clean_rows``; and how many of those
        are ``orphans`` that only a cascading load would remove.
    """
    return union_tallies(
        Extract(spark, source).checked_tables(cascade=True)
    ).selectExpr(
        "table_name",
        "extracted_rows",
        "extracted_rows - distinct_rows AS repeats",
        "distinct_rows - transformed_rows AS broken_rules",
        "transformed_rows - single_pass_rows AS broken_references",
        "single_pass_rows AS clean_rows",
        "single_pass_rows - expected_rows AS orphans",
    )


def append_findings_ledger(
    spark: SparkSession,
    source: Source,
    target: Destination = None,
    as_of: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Idempotently append a run's findings to the error ledger and return the full ledger.

    If the target has no ledger, it is seeded from the source's ``quality_errors``. Rerunning with the same
    ``run_id`` appends nothing. By default the run id is derived from the run timestamp and the input files.
    """
    extract, as_of = Extract(spark, source), resolve_run_time(as_of)
    ledger = Ledger(Target.of(spark, target))
    _, findings_df = run_concurrently(
        spark,
        [
            lambda: ledger.start_from(read_table(spark, source, LEDGER_SOURCE)),
            lambda: stage(
                extract_findings(union_tallies(extract.checked_tables(as_of)))
            ),
        ],
    )
    ledger.append(
        as_ledger_entries(
            findings_df,
            run_id or extract.run_id("append_findings_ledger", as_of),
            as_of,
        )
    )
    return ledger.read().select(*ENTRY_COLUMNS)
