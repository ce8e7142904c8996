"""Single-scan column profiling for any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from cleansheet.functions.sql import aliased_columns, quoted, text_literal

# 2**14 sketch entries give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The frequent-items sketch has a maximum error of 3.5 / 4096 of the row count, which is under 0.1%.
_MAX_TRACKED_ITEMS = 3_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's total, missing, blank and exact distinct counts, and its maximum string length.

    Null and NaN count as missing. Values are pre-aggregated before the shuffle, so a dominant value does
    not cause skew. Integers are packed into 64-bit bitmaps, so a column of dense ids shuffles only a
    fraction of its values.
    """
    stack_rows = [
        f"{index}, {_as_number(field)}, {_as_text(field)}"
        for index, field in enumerate(df.schema, 1)
    ]
    is_text = f"element_at(array({', '.join(str(_is_text(field)) for field in df.schema)}), column_no)"
    is_missing = "bucket IS NULL AND text IS NULL"
    counts = (
        df.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_no, number, text)"
        )
        .groupBy("column_no", *aliased_columns(bucket="shiftright(number, 6)"), "text")
        .agg(
            *aliased_columns(
                uses="count(*)", bitmap="bit_or(shiftleft(1L, int(number & 63)))"
            )
        )
    )
    # Add a zero-count placeholder per column so that every column appears even if the table is empty.
    placeholders = df.sparkSession.range(
        1, len(stack_rows) + 1, numPartitions=1
    ).selectExpr(
        "CAST(id AS INT) AS column_no",
        "NULL AS bucket",
        "NULL AS text",
        "0L AS uses",
        "NULL AS bitmap",
    )
    column_names = ", ".join(map(text_literal, df.columns))
    return (
        counts.unionByName(placeholders)
        .groupBy("column_no")
        .agg(
            *aliased_columns(
                column_name=f"elt(column_no, {column_names})",
                total_rows="sum(uses)",
                missing_rows=f"sum(if({is_missing}, uses, 0))",
                blank_rows=f"sum(if({is_text} AND trim(text) = '', uses, 0))",
                distinct_values="count(text) + coalesce(sum(bit_count(bitmap)), 0)",
                max_length=f"max(if({is_text}, length(text), NULL))",
            )
        )
        .drop("column_no")
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count as ``filled_rows``, and its ``distinct_estimate``.

    The estimate depends only on the set of values.
    """
    estimates = (
        f"""struct({text_literal(column)} AS column_name,
                   count({column}) AS filled_rows,
                   theta_sketch_estimate(theta_sketch_agg({column}, {DISTINCT_SKETCH_BITS})) AS distinct_estimate)"""
        for column in columns
    )
    return df.agg(
        *aliased_columns(estimates=f"array({', '.join(estimates)})")
    ).selectExpr("inline(estimates)")


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return the non-null values estimated to make up at least ``min_support`` of each column's non-null rows.

    Only fixed-size sketches are shuffled, regardless of cardinality.
    """
    top_k = int(1 / min_support) + 2
    sketches = (
        f"""struct({text_literal(column)} AS column_name,
                   count({column}) AS filled_rows,
                   approx_top_k({column}, {top_k}, {_MAX_TRACKED_ITEMS}) AS commonest)"""
        for column in columns
    )
    return (
        df.agg(*aliased_columns(sketches=f"array({', '.join(sketches)})"))
        .selectExpr("inline(sketches)")
        .selectExpr(
            "column_name",
            "filled_rows",
            "inline(commonest) AS (key_value, rows_estimate)",
        )
        .filter(
            f"key_value IS NOT NULL AND rows_estimate >= {min_support} * filled_rows"
        )
        .select("column_name", "key_value", "filled_rows", "rows_estimate")
    )


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _as_number(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return f"CAST({quoted(field.name)} AS BIGINT)"
    if isinstance(field.dataType, DateType):
        return f"CAST(unix_date({quoted(field.name)}) AS BIGINT)"
    return "CAST(NULL AS BIGINT)"


def _as_text(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, (IntegralType, DateType)):
        return "CAST(NULL AS STRING)"
    if isinstance(field.dataType, (FloatType, DoubleType)):
        # Adding zero normalizes -0.0 to 0.0, so they count as the same value.
        return f"if(isnan({name}), NULL, CAST({name} + 0 AS STRING))"
    return f"CAST({name} AS STRING)"
