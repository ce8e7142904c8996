"""Declarative specs for tables, foreign keys and data quality rules.

Specs are plain data interpreted by the operators, so another set of related tables needs only new
specs. Conditions and values are Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

ROW_NO = "row_no"
"""The column holding a row's position in its sheet, which determines the row kept during deduplication."""

RUN_TIME = "_run_time"
"""The name that rule conditions use to reference the run timestamp."""


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        name: The column name in extracts and target tables.
        type: The Spark SQL type after loading.
        header: The column header in a workbook, if workbooks are expected to include it.
        required: Whether a source missing this column is rejected.
        default: The value used for every row when the column is missing.
        date_text: Whether extracts store it as a date string, which is parsed on load.
        date_formats: Additional Spark date patterns accepted for that string, such as ``dd.MM.yyyy``.
    """

    name: str
    type: str
    header: str | None = None
    required: bool = False
    default: str = "NULL"
    date_text: bool = False
    date_formats: tuple[str, ...] = ()

    @property
    def raw_type(self) -> str:
        """The column's data type in an extract."""
        return "string" if self.date_text else self.type


@dataclass(frozen=True)
class Reference:
    """A foreign key: values of ``column`` must be IDs in the ``parent`` table."""

    column: str
    parent: str


@dataclass(frozen=True)
class Finding:
    """Reporting metadata for a check: its order within a run, error type, and the message following the row count."""

    order: int
    error_type: str
    message: str


@dataclass(frozen=True)
class Rule:
    """A row-level data quality check. It only warns unless ``repairs`` or ``reject_as`` is set.

    Attributes:
        finding: How the number of violating rows is reported.
        violation: The predicate that flags a violating row. Null is treated as false.
        repairs: (column, replacement value) pairs applied to violating rows.
        reject_as: The rejection reason. If set, violating rows are removed.
    """

    finding: Finding
    violation: str
    repairs: tuple[tuple[str, str], ...] = ()
    reject_as: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints of a source table.

    Attributes:
        name: The name of its sheet and of its target table.
        source: The name of its Parquet file or folder in an extract.
        id: The column that identifies a record.
        fields: The declared columns. Others pass through unchanged.
        unique: Whether to deduplicate by ID, keeping the first row.
        rules: Checks applied in order, each to the output of the previous one.
        references: The foreign keys to other tables.
        reference_finding: How rows rejected for a foreign key violation are reported.
    """

    name: str
    source: str
    id: str
    fields: tuple[Field, ...]
    unique: bool = True
    rules: tuple[Rule, ...] = ()
    references: tuple[Reference, ...] = ()
    reference_finding: Finding | None = None

    @property
    def findings(self) -> list[Finding]:
        """All findings that validating this table can report."""
        rule_findings = [rule.finding for rule in self.rules]
        return (
            [*rule_findings, self.reference_finding]
            if self.reference_finding
            else rule_findings
        )

    @property
    def reference_columns(self) -> list[str]:
        """The foreign key column names."""
        return [reference.column for reference in self.references]

    @property
    def sheet_fields(self) -> list[Field]:
        """The columns declared for workbooks."""
        return [field for field in self.fields if field.header]

    @property
    def raw_schema(self) -> str:
        """The table's declared schema in an extract, as DDL."""
        row_no_ddl = [f"{ROW_NO} bigint"] if self.unique else []
        return ", ".join(
            row_no_ddl + [f"{field.name} {field.raw_type}" for field in self.fields]
        )


def require(finding: Finding, *columns: str) -> Rule:
    """Build a rule that warns when any of ``columns`` is null."""
    return Rule(finding, " OR ".join(f"{column} IS NULL" for column in columns))


def require_not_expired(finding: Finding, column: str) -> Rule:
    """Build a rule that warns when ``column`` is earlier than the run timestamp."""
    return Rule(finding, f"{column} < {RUN_TIME}")


def cap(finding: Finding, column: str, limit: int) -> Rule:
    """Build a rule that caps ``column`` at ``limit``. Nulls and lower values are unchanged."""
    return Rule(finding, f"{column} > {limit}", repairs=((column, str(limit)),))


def require_different(
    finding: Finding, left_column: str, right_column: str, reject_as: str
) -> Rule:
    """Build a rule that rejects rows in which two columns have the same non-null value."""
    return Rule(finding, f"{left_column} = {right_column}", reject_as=reject_as)
