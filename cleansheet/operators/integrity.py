"""Referential integrity enforcement and auditing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from cleansheet.functions.sql import aliased_columns, text_literal
from cleansheet.operators.rules import (
    CheckedTable,
    apply_rules,
    check_references,
    is_broken,
)
from cleansheet.operators.skew import fits_broadcast
from cleansheet.runtime import run_concurrently, create_small_df, stage, union_all
from cleansheet.specs import Reference, TableSpec


class CleaningPipeline:
    """Cleans a set of related tables. A table is read only if a result depends on it.

    Args:
        specs: The table specifications.
        read: A function that returns a table's raw DataFrame.
        run_time: An expression for the timestamp used in expiry checks.
        scope: Columns that identify independent batches.
    """

    def __init__(
        self,
        specs: Sequence[TableSpec],
        read: Callable[[TableSpec], DataFrame],
        run_time: str,
        scope: Sequence[str] = (),
    ):
        self._specs = {spec.name: spec for spec in specs}
        self._read = read
        self._run_time = run_time
        self._scope = scope
        self._after_rules: dict[str, CheckedTable] = {}
        self._parent_ids: dict[tuple[str, bool], DataFrame] = {}

    def after_rules(self, spec: TableSpec) -> CheckedTable:
        """Return the table after deduplicating it and applying its own rules."""
        if spec.name not in self._after_rules:
            self._after_rules[spec.name] = apply_rules(
                self._read(spec), spec, self._run_time, self._scope
            )
        return self._after_rules[spec.name]

    def table(self, spec: TableSpec, cascade: bool = False) -> CheckedTable:
        """Return the table after applying its rules and checking its foreign keys.

        By default, keys are checked against parents that have only had their own rules applied, so a row
        is kept even if its parent fails a foreign key check. With ``cascade``, keys are checked against
        fully cleaned parents and no orphans remain.
        """
        parents = {reference.parent for reference in spec.references}
        parent_ids = {name: self._ids(self._specs[name], cascade) for name in parents}
        return check_references(self.after_rules(spec), parent_ids)

    def tables(self, cascade: bool = False) -> list[CheckedTable]:
        """Return all checked tables in spec order."""
        specs = list(self._specs.values())
        parents = {reference.parent for spec in specs for reference in spec.references}
        spark = self._read(specs[0]).sparkSession
        run_concurrently(spark, [partial(self.after_rules, spec) for spec in specs])
        for parent in (spec for spec in specs if spec.name in parents):
            self._ids(parent, cascade)
        return run_concurrently(
            spark, [partial(self.table, spec, cascade) for spec in specs]
        )

    def _ids(self, parent: TableSpec, cascade: bool) -> DataFrame:
        """Return a parent's ids, staged for reuse by its children if they need joins or are too large to broadcast."""
        cache_key = (parent.name, cascade and bool(parent.references))
        if cache_key not in self._parent_ids:
            ids = (
                self.table(parent, cascade)
                if cache_key[1]
                else self.after_rules(parent)
            ).ids
            self._parent_ids[cache_key] = (
                stage(ids) if cache_key[1] or not fits_broadcast(ids) else ids
            )
        return self._parent_ids[cache_key]


def count_orphans(
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Count rows that reference any missing parent as ``orphan_rows``, per child ``table_name`` and scope."""
    parent_ids = {
        spec.name: tables[spec.name]
        .select(*scope, spec.id)
        .distinct()
        .selectExpr("*", "true AS is_kept")
        for spec in specs
        if any(
            spec.name == reference.parent
            for _, _, reference in _enumerate_references(specs)
        )
    }

    def count_table_orphans(spec: TableSpec) -> DataFrame:
        keys = tables[spec.name].select(*scope, *spec.reference_columns)
        checked = check_references(
            apply_rules(keys, replace(spec, unique=False, rules=()), "NULL", scope),
            parent_ids,
        )
        is_orphan = " OR ".join(
            f"{ref.column} IS NOT NULL AND {is_broken(ref)}" for ref in spec.references
        )
        agg_exprs = aliased_columns(
            table_name=text_literal(spec.name), orphan_rows=f"count_if({is_orphan})"
        )
        return checked.marked.groupBy(*scope).agg(*agg_exprs)

    return union_all(count_table_orphans(spec) for spec in specs if spec.references)


def audit_references(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> DataFrame:
    """Count the non-null rows, orphan rows and orphan keys for each foreign key.

    As with a database constraint, a null foreign key is never an orphan.
    """
    key_counts = _count_referenced_keys(tables, specs)
    counts = key_counts.groupBy("reference_no").agg(
        *aliased_columns(
            checked_rows="sum(uses)",
            orphan_rows="sum(if(is_missing, uses, 0))",
            orphan_keys="count_if(is_missing)",
        )
    )
    references = create_small_df(
        key_counts.sparkSession,
        [
            (index, spec.name, reference.column, reference.parent)
            for index, spec, reference in _enumerate_references(specs)
        ],
        "reference_no int, child_table string, child_column string, parent_table string",
    )
    return (
        references.join(counts, "reference_no", "left").drop("reference_no").fillna(0)
    )


def find_missing_parents(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> DataFrame:
    """Return the missing parent ids, each with its reference count and number of referencing columns."""
    return (
        _count_referenced_keys(tables, specs)
        .filter("is_missing")
        .groupBy("parent_no", "key")
        .agg(
            *aliased_columns(
                reference_count="sum(uses)", column_count="CAST(count(*) AS INT)"
            )
        )
        .selectExpr(
            f"elt(parent_no, {', '.join(text_literal(spec.name) for spec in specs)}) AS parent_table",
            "key AS missing_id",
            "reference_count",
            "column_count",
        )
    )


def _enumerate_references(
    specs: Sequence[TableSpec],
) -> list[tuple[int, TableSpec, Reference]]:
    pairs = [(spec, reference) for spec in specs for reference in spec.references]
    return [
        (index, spec, reference) for index, (spec, reference) in enumerate(pairs, 1)
    ]


def _count_referenced_keys(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> DataFrame:
    """Return one row per foreign key and non-null value, with its ``uses`` count and ``is_missing`` flag.

    Each child table is scanned once and aggregated to distinct values before joining to its parents, so
    hot keys cannot skew the join.
    """
    parent_no = {spec.name: index for index, spec in enumerate(specs, 1)}
    stack_rows: dict[str, list[str]] = {}
    for index, spec, reference in _enumerate_references(specs):
        stack_rows.setdefault(spec.name, []).append(
            f"{index}, {parent_no[reference.parent]}, {reference.column}"
        )
    key_counts = (
        union_all(
            tables[name].selectExpr(
                f"stack({len(rows)}, {', '.join(rows)}) AS (reference_no, parent_no, key)"
            )
            for name, rows in stack_rows.items()
        )
        .filter("key IS NOT NULL")
        .groupBy("reference_no", "parent_no", "key")
        .agg(*aliased_columns(uses="count(*)"))
    )
    parents = {reference.parent for spec in specs for reference in spec.references}
    parent_keys = union_all(
        tables[spec.name].selectExpr(
            f"{parent_no[spec.name]} AS parent_no",
            f"{spec.id} AS key",
            "true AS is_present",
        )
        for spec in specs
        if spec.name in parents
    )
    return key_counts.join(
        parent_keys.distinct(), ["parent_no", "key"], "left"
    ).selectExpr(
        "reference_no", "parent_no", "key", "uses", "is_present IS NULL AS is_missing"
    )
