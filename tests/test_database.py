"""Tests for JDBC loads against an embedded, in-process database."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from cleansheet.football import TABLES
from cleansheet.plans.database_load import database_etl_run, load_database_tables
from cleansheet.plans.findings import quality_findings
from cleansheet.sinks.database import Database, Dialect, trial_database
from tests.support.frames import assert_same_rows

_SQL_TYPES = {"string": "CLOB", "timestamp_ntz": "TIMESTAMP"}
_DROP_FOREIGN_KEYS = [
    f"ALTER TABLE {spec.name} DROP CONSTRAINT {spec.name}_{column}"
    for spec in TABLES
    for column in spec.reference_columns
]


@pytest.fixture
def database(spark):
    """Create five tables with primary and foreign keys. Columns use spreadsheet header names, in reverse spec order."""
    with trial_database(spark) as db:
        for spec in TABLES:
            column_names = {
                field.name: field.header or field.name for field in spec.fields
            }
            ddl_clauses = [
                f"{column_names[field.name]} {_SQL_TYPES.get(field.type, field.type)}"
                for field in reversed(spec.fields)
            ]
            ddl_clauses += (
                [f"PRIMARY KEY ({column_names[spec.id]})"] if spec.unique else []
            )
            ddl_clauses += [
                f"CONSTRAINT {spec.name}_{ref.column} FOREIGN KEY ({column_names[ref.column]}) REFERENCES {ref.parent}"
                for ref in spec.references
            ]
            db.execute(f"CREATE TABLE {spec.name} ({', '.join(ddl_clauses)})")
        yield db


def test_insert_preserves_explicit_ids_in_identity_column(spark, database):
    alter_identity_sql = "ALTER TABLE {table} ALTER COLUMN {column} SET GENERATED"
    identity_db = replace(
        database,
        dialect=Dialect(
            allow_ids=f"{alter_identity_sql} BY DEFAULT",
            forbid_ids=f"{alter_identity_sql} ALWAYS",
        ),
    )
    identity_db.execute(
        "CREATE TABLE Numbered (Id BIGINT GENERATED ALWAYS AS IDENTITY)"
    )

    identity_db.insert("Numbered", identity_db.bind("Numbered", spark.range(7, 9), {}))

    assert_same_rows(spark.read.jdbc(database.url, "Numbered"), [(7,), (8,)])
    assert identity_db.numbers(
        "SELECT COUNT(*) FROM sys.systables WHERE tablename LIKE 'NUMBERED%'"
    ) == [1]
    with pytest.raises(Exception, match="identity column"):
        identity_db.execute("INSERT INTO Numbered VALUES (9)")


def test_connection_failure_aborts_job_before_reading_source(spark, database):
    with pytest.raises(ConnectionError):
        load_database_tables(
            spark, "no such folder", Database(spark, "jdbc:derby:memory:absent")
        )
