"""Validate and cast a table's columns against its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from cleansheet.functions.dates import parse_date_text
from cleansheet.functions.sql import quoted
from cleansheet.specs import ROW_NO, Field, TableSpec

_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_FLOAT_TYPES = (FloatType, DoubleType)

INTEGER_TYPES = ("int", "bigint")

# Source types accepted for each declared type. Any atomic type can be cast to string.
_CASTABLE_TYPES = {
    "bigint": (IntegralType, *_FLOAT_TYPES),
    "int": (IntegralType, *_FLOAT_TYPES),
    "double": NumericType,
    "decimal": NumericType,
    "date": _DATETIME_TYPES,
    "timestamp_ntz": _DATETIME_TYPES,
    "string": AtomicType,
}


class SchemaError(ValueError):
    """Raised when an input table is missing a required column or has a column of an incompatible type."""


def normalise_column_name(name: str) -> str:
    """Remove underscores and lowercase the name, so that ``TeamID`` and ``team_id`` compare equal."""
    return name.replace("_", "").lower()


def build_integer_casts(df: DataFrame, spec: TableSpec) -> dict[str, tuple[str, str]]:
    """Map the name of each declared integer column in ``df`` to a cast expression and an invalid-value predicate.

    Export tools write integer columns with missing values as floats with NaN, so NaN becomes null. Fractions,
    infinities, out-of-range values, and values large enough to have lost precision in the export are invalid and
    also become null.
    """
    declared_types = {
        field.name: field.type
        for field in _expected_fields(spec)
        if field.type in INTEGER_TYPES
    }
    casts = {}
    for column in df.schema:
        if (name := column.name.lower()) not in declared_types or not _is_castable(
            column.dataType, declared_types[name]
        ):
            continue
        quoted_name = quoted(column.name)
        cast_expr = f"try_cast({quoted_name} AS {declared_types[name]})"
        has_value = f"{quoted_name} IS NOT NULL"
        if isinstance(column.dataType, _FLOAT_TYPES):
            precision_limit = 2 ** (
                24 if isinstance(column.dataType, FloatType) else 53
            )
            cast_expr = f"if(abs({quoted_name}) < {precision_limit} AND {quoted_name} = rint({quoted_name}), {cast_expr}, NULL)"
            has_value += f" AND NOT isnan({quoted_name})"
        casts[name] = (cast_expr, f"({has_value} AND {cast_expr} IS NULL)")
    return casts


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate ``df`` against ``spec``, then reorder and cast the declared columns to match it.

    A missing optional column is added with its default; nulls in an existing column stay null.
    Undeclared columns are appended unchanged. Names are matched case-insensitively, as elsewhere in Spark.
    Dates and timestamps supplied for date string fields are cast to strings, truncated to the second. Integer
    columns may arrive as floats, which costs one scan to validate their values; see :func:`build_integer_casts`.

    Raises:
        SchemaError: If validation fails. The message lists every error found.
    """
    input_columns = {column.name.lower(): column for column in df.schema}
    integer_casts = build_integer_casts(df, spec)
    select_exprs = []
    errors = []
    invalid_predicates = {}
    for field in _expected_fields(spec):
        column = input_columns.pop(field.name.lower(), None)
        if column is None and field.required:
            errors.append(f"{field.name} is missing")
        elif column is not None and not _is_castable(column.dataType, field.raw_type):
            errors.append(
                f"{field.name} is {column.dataType.simpleString()}, not {field.raw_type}"
            )
        value_expr = field.default if column is None else quoted(column.name)
        if (
            field.date_text
            and column is not None
            and isinstance(column.dataType, _DATETIME_TYPES)
        ):
            value_expr = (
                f"left(CAST({value_expr} AS STRING), {len('yyyy-MM-dd HH:mm:ss')})"
            )
        elif field.name in integer_casts and isinstance(column.dataType, _FLOAT_TYPES):
            value_expr, invalid_predicates[field.name] = integer_casts[field.name]
        select_exprs.append(f"CAST({value_expr} AS {field.raw_type}) AS {field.name}")
    if invalid_predicates:
        invalid_counts = df.selectExpr(
            *(f"count_if({predicate})" for predicate in invalid_predicates.values())
        ).first()
        errors += [
            f"{name} has {count} values that are no integers"
            for name, count in zip(invalid_predicates, invalid_counts)
            if count
        ]
    if errors:
        raise SchemaError(f"{spec.name}: {'; '.join(errors)}")
    return df.selectExpr(
        *select_exprs, *(quoted(column.name) for column in input_columns.values())
    )


def normalise(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse date string columns, and replace NaN values and unparseable dates with null."""
    date_formats = {
        field.name: field.date_formats for field in spec.fields if field.date_text
    }

    def normalise_column(column: StructField) -> str:
        quoted_name = quoted(column.name)
        if isinstance(column.dataType, _FLOAT_TYPES):
            return f"if(isnan({quoted_name}), NULL, {quoted_name}) AS {quoted_name}"
        if column.name in date_formats and isinstance(column.dataType, StringType):
            return f"{parse_date_text(quoted_name, date_formats[column.name])} AS {quoted_name}"
        return quoted_name

    return df.selectExpr(*map(normalise_column, df.schema))


def _expected_fields(spec: TableSpec) -> tuple[Field, ...]:
    return (
        (Field(ROW_NO, "bigint", required=True), *spec.fields)
        if spec.unique
        else spec.fields
    )


def _is_castable(actual_type: DataType, declared_type: str) -> bool:
    accepted_types = _CASTABLE_TYPES.get(declared_type.partition("(")[0], ())
    return actual_type.simpleString() == declared_type or isinstance(
        actual_type, (NullType, accepted_types)
    )
