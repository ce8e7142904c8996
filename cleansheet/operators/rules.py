"""Apply declared data quality rules and foreign key checks to a table.

Checks flag rows instead of filtering them out. Valid rows, rejected rows and all counts are then derived
from the same DataFrame, so a load collects all its metrics in the pass that writes the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cleansheet.functions.sql import aliased_columns, quoted, text_literal
from cleansheet.operators.columns import normalise
from cleansheet.operators.dedup import keep_first
from cleansheet.operators.skew import fits_broadcast, lookup
from cleansheet.runtime import stage, union_all
from cleansheet.specs import ROW_NO, RUN_TIME, Finding, Reference, TableSpec

REASON = "_reason"
"""The column that holds a row's rejection reason. It is null for valid rows."""

FINDINGS_SCHEMA = "rule_order int, table_name string, error_type string, error_description string, affected_rows bigint"

_DUPLICATE_KEY = "duplicate_key"
_INVALID_REFERENCE = "invalid_reference"
_IS_VALID = f"{REASON} IS NULL"
_PASSED_RULES = f"({_IS_VALID} OR {REASON} = '{_INVALID_REFERENCE}')"


def violation_column(finding: Finding) -> str:
    """Return the name of the column that flags the rows counted in ``finding``."""
    return f"_violates_{finding.order}"


def is_broken(reference: Reference) -> str:
    """Return a SQL predicate that is true when a checked row's ``reference`` has no valid parent."""
    return f"{_parent_valid_column(reference)} IS NOT TRUE"


def _parent_valid_column(reference: Reference) -> str:
    """Return the name of the parent validity flag, which is null if no matching row passed the parent's rules."""
    return f"_parent_kept_{reference.column}"


@dataclass(frozen=True)
class CheckedTable:
    """A table with row-level validation results.

    Attributes:
        spec: The table specification.
        raw: The unmodified input rows.
        marked: The first row of each id, with the validation flag columns added.
        scope: Columns that identify independent deliveries. Ids are only compared within a delivery.
    """

    spec: TableSpec
    raw: DataFrame
    marked: DataFrame
    scope: tuple[str, ...] = ()

    @property
    def repaired_columns(self) -> list[str]:
        """SQL expressions over ``marked`` that select the input columns with the rules' repairs applied."""
        exprs = {column: quoted(column) for column in self.raw.columns}
        for rule in self.spec.rules:
            for column, repair in rule.repairs:
                exprs[column] = (
                    f"if({violation_column(rule.finding)}, {repair}, {exprs[column]})"
                )
        return [
            f"{expr} AS {quoted(column)}"
            for column, expr in exprs.items()
            if column != ROW_NO
        ]

    def kept(self, observation: Observation | None = None) -> DataFrame:
        """Return the valid rows. If given, ``observation`` collects the table's metrics when they are written."""
        flagged_df = (
            self.marked
            if observation is None
            else self.marked.observe(observation, *self._tally_columns())
        )
        return flagged_df.filter(_IS_VALID).selectExpr(*self.repaired_columns)

    @cached_property
    def ids(self) -> DataFrame:
        """The scope, id and ``is_kept`` flag of every row that passed the table's own rules."""
        return self.marked.filter(_PASSED_RULES).selectExpr(
            *self.scope, self.spec.id, f"{_IS_VALID} AS is_kept"
        )

    def tally(self) -> DataFrame:
        """Return one row per delivery with its ``findings`` and its row counts by stage.

        The counts are ``extracted_rows``, ``distinct_rows`` after deduplication, ``transformed_rows``
        after the rules, and ``expected_rows`` after the foreign key check. ``single_pass_rows`` is the
        count after that check without cascading.
        """
        return self.marked.groupBy(*self.scope).agg(*self._tally_columns())

    def rejected(self) -> DataFrame:
        """Return the rejected input rows with their first rejection ``reason`` and their ``bad_columns``."""
        invalid_fk_exprs = [
            f"if({is_broken(reference)}, '{reference.column}', NULL)"
            for reference in self.spec.references
        ]
        names_expr = (
            f"concat_ws(',', {', '.join(invalid_fk_exprs)})"
            if invalid_fk_exprs
            else "''"
        )
        bad_columns = (
            f"if({REASON} = '{_INVALID_REFERENCE}', {names_expr}, NULL) AS bad_columns"
        )
        columns = [quoted(column) for column in self.raw.columns]
        if not self.spec.unique:
            return self.marked.filter(f"{REASON} IS NOT NULL").selectExpr(
                *columns, f"{REASON} AS reason", bad_columns
            )

        # Row numbers are unique, so duplicate ids cannot skew this join.
        deduplicated_df = self.marked.selectExpr(
            *self.scope, ROW_NO, REASON, bad_columns, "true AS _is_first"
        )
        return (
            self.raw.join(deduplicated_df, [*self.scope, ROW_NO], "left")
            .selectExpr(
                *columns,
                f"if(_is_first, {REASON}, '{_DUPLICATE_KEY}') AS reason",
                "bad_columns",
            )
            .filter("reason IS NOT NULL")
        )

    def _tally_columns(self) -> list[Column]:
        parent_exists_exprs = [
            f"{_parent_valid_column(reference)} IS NOT NULL"
            for reference in self.spec.references
        ]
        findings = ", ".join(map(self._reported, self.spec.findings))
        return aliased_columns(
            table_name=text_literal(self.spec.name),
            extracted_rows="coalesce(sum(_copies), 0)",
            distinct_rows="count(*)",
            transformed_rows=f"count_if({_PASSED_RULES})",
            single_pass_rows=f"count_if({' AND '.join([_PASSED_RULES, *parent_exists_exprs])})",
            expected_rows=f"count_if({_IS_VALID})",
            findings=f"CAST(array({findings}) AS ARRAY<STRUCT<{FINDINGS_SCHEMA}>>)",
        )

    def _reported(self, finding: Finding) -> str:
        """Build an aggregate expression for ``finding`` and its row count, matching ``FINDINGS_SCHEMA``."""
        count = f"count_if({violation_column(finding)})"
        table_name, error_type, message = map(
            text_literal, (self.spec.name, finding.error_type, finding.message)
        )
        return f"struct({finding.order}, {table_name}, {error_type}, concat({count}, ' ', {message}), {count})"


def apply_rules(
    df: DataFrame, spec: TableSpec, run_time: str, scope: Sequence[str] = ()
) -> CheckedTable:
    """Deduplicate by id, keeping the first row, and apply the table's rules in order.

    Args:
        df: The input table, with its declared columns.
        spec: The table specification.
        run_time: A SQL expression for the timestamp used in expiry checks.
        scope: Columns that identify independent deliveries.
    """
    flagged_df = normalise(df, spec)
    if spec.unique:
        flagged_df = keep_first(
            flagged_df, [*scope, spec.id], ROW_NO, count_as="_copies"
        )
    copies_exprs = [] if spec.unique else ["1L AS _copies"]
    flagged_df = flagged_df.selectExpr(
        "*",
        *copies_exprs,
        f"{run_time} AS {RUN_TIME}",
        f"CAST(NULL AS STRING) AS {REASON}",
    )
    for rule in spec.rules:
        flagged_df = _mark(flagged_df, rule.violation, rule.finding, rule.reject_as)
    return CheckedTable(spec, df, flagged_df, tuple(scope))


def check_references(
    table: CheckedTable, parent_ids: Mapping[str, DataFrame]
) -> CheckedTable:
    """Reject the remaining rows that have a foreign key with no valid parent. Key comparison is null-safe.

    Small parent tables are broadcast. For large ones, a single scan of the child's key columns finds the invalid
    keys. These are usually few enough to broadcast, which avoids shuffling the child's full rows regardless of
    parent size. Otherwise the check falls back to a shuffle join with hot keys salted.

    Args:
        table: The child table, with its rules applied.
        parent_ids: Each parent's :attr:`CheckedTable.ids`, keyed by table name.
    """
    references = table.spec.references
    if not references:
        return table
    large_refs = [
        reference
        for reference in references
        if not fits_broadcast(parent_ids[reference.parent])
    ]
    flagged_df = table.marked
    invalid_keys_df = (
        _find_invalid_foreign_keys(table, large_refs, parent_ids)
        if large_refs
        else None
    )
    for reference in reversed(references):
        join_keys = [*table.scope, reference.column]
        flag_column = _parent_valid_column(reference)
        if reference in large_refs:
            lookup_df = invalid_keys_df.filter(
                f"reference_no = {large_refs.index(reference)}"
            ).drop("reference_no")
            flagged_df = lookup(
                flagged_df,
                lookup_df.toDF(*join_keys, "_is_missing"),
                join_keys,
                null_safe=True,
                skew_of=table.raw,
            )
            parent_valid_expr = "CASE WHEN _is_missing IS NULL THEN true WHEN NOT _is_missing THEN false END"
            flagged_df = flagged_df.withColumn(
                flag_column, F.expr(parent_valid_expr)
            ).drop("_is_missing")
        else:
            flagged_df = lookup(
                flagged_df,
                parent_ids[reference.parent].toDF(*join_keys, flag_column),
                join_keys,
                null_safe=True,
            )
    violation = " OR ".join(map(is_broken, references))
    return replace(
        table,
        marked=_mark(
            flagged_df, violation, table.spec.reference_finding, _INVALID_REFERENCE
        ),
    )


def union_tallies(tables: Iterable[CheckedTable]) -> DataFrame:
    """Union the metrics of several tables into one DataFrame."""
    return union_all(table.tally() for table in tables)


def extract_findings(metrics_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per check with violations, keeping ``passthrough_columns`` from ``metrics_df``."""
    return metrics_df.selectExpr(*passthrough_columns, "inline(findings)").filter(
        "affected_rows > 0"
    )


def _find_invalid_foreign_keys(
    table: CheckedTable,
    references: Sequence[Reference],
    parent_ids: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the distinct ``reference_no`` and ``key`` pairs whose parent is rejected or absent (``is_missing``).

    The child's keys are deduplicated before joining to the parents, so hot keys cannot skew the join.
    """
    parent_names = sorted({reference.parent for reference in references})
    stack_args = ", ".join(
        f"{index}, {parent_names.index(ref.parent)}, {ref.column}"
        for index, ref in enumerate(references)
    )
    child_keys_df = table.raw.selectExpr(
        *table.scope,
        f"stack({len(references)}, {stack_args}) AS (reference_no, parent_no, key)",
    )
    parent_keys_df = union_all(
        parent_ids[name]
        .toDF(*table.scope, "key", "is_kept")
        .withColumn("parent_no", lit(index))
        for index, name in enumerate(parent_names)
    )
    join_condition = " AND ".join(
        f"used.{column} <=> parents.{column}"
        for column in (*table.scope, "parent_no", "key")
    )
    invalid_df = (
        child_keys_df.distinct()
        .alias("used")
        .join(parent_keys_df.alias("parents"), F.expr(join_condition), "left")
    )
    columns = (f"used.{column}" for column in (*table.scope, "key"))
    invalid_df = invalid_df.filter("is_kept IS NOT TRUE").selectExpr(
        "reference_no", *columns, "is_kept IS NULL AS is_missing"
    )
    # Rebalance into few files so the size on disk reflects the data rather than the task count.
    return stage(invalid_df.hint("rebalance"))


def _mark(
    df: DataFrame, violation: str, finding: Finding | None, reject_as: str | None
) -> DataFrame:
    condition = f"{_IS_VALID} AND coalesce({violation}, false)"
    flag_columns = {violation_column(finding): F.expr(condition)} if finding else {}
    if reject_as:
        flag_columns[REASON] = F.expr(
            f"if({condition}, {text_literal(reject_as)}, {REASON})"
        )
    return df.withColumns(flag_columns)
