"""Helpers for quoting identifiers, building literals and aliasing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column or table identifier so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Return an ``ARRAY<STRING>`` literal."""
    return f"CAST(array({', '.join(map(text_literal, values))}) AS ARRAY<STRING>)"


def timestamp_literal(timestamp: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal, which is independent of the session time zone."""
    return f"TIMESTAMP_NTZ'{timestamp.replace(tzinfo=None).isoformat(' ')}'"


def date_literal(timestamp: datetime) -> str:
    """Return a ``DATE`` literal for the date part of ``timestamp``."""
    return f"DATE'{timestamp.date().isoformat()}'"


def case_when(text: str, cases: Mapping[str, str]) -> str:
    """Build a ``CASE`` that maps the value of ``text`` to its expression in ``cases``, or to null if unmatched."""
    branches = " ".join(
        f"WHEN {text_literal(value)} THEN {result}" for value, result in cases.items()
    )
    return f"CASE {text} {branches} END"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``select`` or ``agg``, using each keyword as the alias."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
