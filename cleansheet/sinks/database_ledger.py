"""The data quality findings ledger, stored in a relational table with database-generated IDs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Row

from cleansheet.sinks.database import Database
from cleansheet.sinks.ledger import LEDGER

RECORDED_RUNS = "DataQualityRuns"
"""Table of run IDs already recorded in the ledger. Kept separate so existing ledgers need no schema change."""

# The ledger's VARCHAR columns and their lengths. Consumers of existing databases depend on these names.
_TEXT_COLUMNS = {"TableName": 50, "ErrorType": 100, "ErrorDescription": 500}


def record_findings(
    database: Database, findings: Sequence[Row], run_id: str, as_of: datetime
) -> None:
    """Atomically append a run's findings in order, creating the ledger if it does not exist.

    Intended for a small number of findings. Idempotent: a run that is already recorded is skipped.
    """
    if not database.has(LEDGER):
        column_defs = [
            f"ErrorID {database.dialect.generated_id} PRIMARY KEY",
            *(f"{name} VARCHAR({length})" for name, length in _TEXT_COLUMNS.items()),
            f"ErrorDateTime {database.dialect.timestamp}",
        ]
        database.execute(f"CREATE TABLE {LEDGER} ({', '.join(column_defs)})")
    if not database.has(RECORDED_RUNS):
        database.execute(
            f"CREATE TABLE {RECORDED_RUNS} (RunID VARCHAR(200) PRIMARY KEY)"
        )

    (existing_run_count,) = database.numbers(
        f"SELECT COUNT(*) FROM {RECORDED_RUNS} WHERE RunID = {_quote_literal(run_id)}"
    )
    if not existing_run_count:
        insert_statements = (
            _build_insert_statement(finding, as_of) for finding in findings
        )
        database.execute(
            f"INSERT INTO {RECORDED_RUNS} VALUES ({_quote_literal(run_id)})",
            *insert_statements,
        )


def _build_insert_statement(finding: Row, as_of: datetime) -> str:
    values = ", ".join(
        _quote_literal(finding[name])
        for name in ("table_name", "error_type", "error_description")
    )
    # The JDBC timestamp escape syntax is portable across databases.
    jdbc_timestamp = f"{{ts '{as_of:%Y-%m-%d %H:%M:%S}'}}"
    return f"INSERT INTO {LEDGER} ({', '.join(_TEXT_COLUMNS)}, ErrorDateTime) VALUES ({values}, {jdbc_timestamp})"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"
