"""Ingest an export whose integer columns arrive as floating-point numbers, with NaN for missing values."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cleansheet.football import TABLES
from cleansheet.operators.columns import conform_to_schema, build_integer_casts
from cleansheet.runtime import run_concurrently, create_small_df
from cleansheet.sinks.folders import ReconciliationError
from cleansheet.sinks.tables import Table
from cleansheet.sinks.target import Destination, Target
from cleansheet.sources.extract import Source, read_table
from cleansheet.specs import ROW_NO, TableSpec

log = logging.getLogger(__name__)

RESTORED_TABLE_TEMPLATE = "Restored{}"
INVALID_TABLE_TEMPLATE = "Unfit{}"

_REPORT_SCHEMA = (
    "table_name string, column_name string, stored_type string, unfit_values bigint, staged_rows bigint, "
    "null_values bigint, value_sum decimal(38,0)"
)


def restore_integer_columns(
    spark: SparkSession, source: Source, target: Destination = None
) -> DataFrame:
    """Cast an export's integer columns back to their declared types, and quarantine rows that can't be cast losslessly.

    A full run rejects the whole table for one such row. Here the row is written unchanged to ``Unfit<sheet>`` with its
    ``bad_columns``, and values are never rounded. All other rows go to ``Restored<sheet>``, with NaN as null and no
    further cleaning. Use :func:`read_restored_extract` to read those tables as the source of any job.

    Returns:
        One row per integer column, with its stored type, invalid value count, and staged row count, null count and exact sum.
    """
    target = Target.of(spark, target)
    steps = [
        partial(_restore_table, read_table(spark, source, spec.source), spec, target)
        for spec in TABLES
    ]
    return create_small_df(
        spark,
        [row for report in run_concurrently(spark, steps) for row in report],
        _REPORT_SCHEMA,
    )


def read_restored_extract(target: Target) -> dict[str, DataFrame]:
    """Read the tables that :func:`restore_integer_columns` staged in ``target``, for use as a job's source."""
    return {
        spec.source: Table(target, RESTORED_TABLE_TEMPLATE.format(spec.name)).read()
        for spec in TABLES
    }


def _restore_table(export: DataFrame, spec: TableSpec, target: Target) -> list[tuple]:
    integer_casts = build_integer_casts(export, spec)
    any_invalid = " OR ".join(
        ["false", *(is_invalid for _, is_invalid in integer_casts.values())]
    )
    cast_columns = {
        name: expr(cast_expr) for name, (cast_expr, _) in integer_casts.items()
    }
    valid_df = conform_to_schema(
        export.filter(f"NOT ({any_invalid})").withColumns(cast_columns), spec
    )
    bad_columns_sql = ", ".join(
        f"if({is_invalid}, '{name}', NULL)"
        for name, (_, is_invalid) in integer_casts.items()
    )
    invalid_df = export.filter(any_invalid).withColumn(
        "bad_columns", expr(f"array_compact(array({bad_columns_sql}))")
    )

    staged_df = Table(target, RESTORED_TABLE_TEMPLATE.format(spec.name)).replace(
        valid_df
    )
    quarantined_df = Table(target, INVALID_TABLE_TEMPLATE.format(spec.name)).replace(
        invalid_df
    )

    column_names = [name for name in integer_casts if name != ROW_NO]
    metric_exprs = (
        f"struct(count_if({name} IS NULL), coalesce(sum(CAST({name} AS DECIMAL(38))), 0))"
        for name in column_names
    )
    n_staged, *column_metrics = staged_df.selectExpr("count(*)", *metric_exprs).first()
    invalid_count_exprs = (
        f"count_if(array_contains(bad_columns, '{name}'))" for name in column_names
    )
    n_quarantined, *invalid_counts = quarantined_df.selectExpr(
        "count(*)", *invalid_count_exprs
    ).first()
    if n_staged + n_quarantined != (n_exported := export.count()):
        raise ReconciliationError(
            f"{spec.name}: stored {n_staged} and {n_quarantined} of {n_exported} rows"
        )
    if n_quarantined:
        log.warning(
            "%s: %d rows don't fit and are in %s",
            spec.name,
            n_quarantined,
            INVALID_TABLE_TEMPLATE.format(spec.name),
        )
    dtypes = dict(staged_df.dtypes)
    return [
        (spec.name, name, dtypes[name], n, n_staged, *metrics)
        for name, n, metrics in zip(column_names, invalid_counts, column_metrics)
    ]
