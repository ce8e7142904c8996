"""The findings ledger: a permanent audit log of every run's data quality findings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cleansheet.operators.dedup import filter_new_keys
from cleansheet.operators.ordered import with_sequential_ids
from cleansheet.sinks.journals import BATCH, Journal
from cleansheet.sinks.target import Target

LEDGER = "DataQualityErrors"
LEDGER_SOURCE = "quality_errors"
"""The name of the source table holding ledger entries from earlier runs."""

ENTRY_SCHEMA = "error_id bigint, table_name string, error_type string, error_description string, error_datetime timestamp_ntz"
ENTRY_COLUMNS = tuple(column.split()[0] for column in ENTRY_SCHEMA.split(", "))

# Metadata stored with each entry. The first two columns identify a finding and are used to deduplicate retries.
_RUN_COLUMNS = {
    "run_id": "string",
    "rule_order": "int",
    "affected_rows": "bigint",
    "workbook_id": "bigint",
}


class Ledger:
    """A target's append-only findings ledger, created on the first append."""

    def __init__(self, target: Target):
        self._journal = Journal(target, LEDGER)

    def exists(self) -> bool:
        """Return whether the ledger has been created."""
        return self._journal.exists()

    def read(self) -> DataFrame:
        """Read all entries, with their run and rule metadata where available."""
        return self._journal.read().drop(BATCH)

    def start_from(self, entries_df: DataFrame) -> None:
        """Seed the ledger with entries from an external one, unless it already exists."""
        null_run_columns = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in _RUN_COLUMNS.items()
        )
        self._journal.append(
            entries_df.selectExpr(*ENTRY_COLUMNS, *null_run_columns), batch=0
        )

    def append(self, findings_df: DataFrame) -> None:
        """Append the findings that are not already in the ledger.

        New IDs continue from the current maximum without gaps. A run's IDs are consecutive, in rule order.

        Args:
            findings_df: The ledger's columns except ``error_id``, one row per ``run_id`` and ``rule_order``.
                This DataFrame is evaluated more than once.
        """
        new_findings_df, max_id = findings_df, 0
        if self.exists():
            entries_df = self.read()
            new_findings_df = filter_new_keys(
                findings_df, entries_df, ["run_id", "rule_order"]
            )
            if new_findings_df.isEmpty():
                self._journal.register()
                return
            max_id = entries_df.selectExpr("coalesce(max(error_id), 0)").first()[0]
        numbered_df = with_sequential_ids(
            new_findings_df, "run_id", "rule_order", "error_id", first=max_id + 1
        )
        self._journal.append(numbered_df.select(*ENTRY_COLUMNS, *_RUN_COLUMNS))
