"""Reference results for the workbook jobs, computed cell by cell from the test input."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime

from cleansheet.football import PLAYERS, TABLES
from cleansheet.specs import Field, TableSpec
from tests.support.xlsx_files import ERROR_CELL, FORMATTED_EMPTY_CELL, Book

EMPTY = (None, "", FORMATTED_EMPTY_CELL)
MISSING = (*EMPTY, ERROR_CELL, "NA", "N/A", "#N/A", "NULL", "NaN", "None")


def headers(book: Book, sheet_name: str) -> list:
    return list(book.sheets[sheet_name][0]) if book.sheets[sheet_name] else []


def data_rows(book: Book, sheet_name: str) -> dict[int, list]:
    """Return a sheet's rows keyed by row number, excluding the header and trailing empty rows."""
    rows = dict(enumerate((book.sheets or {}).get(sheet_name, []), 1))
    last_row_no = max(
        (
            row_no
            for row_no, row in rows.items()
            if any(cell not in EMPTY for cell in row)
        ),
        default=1,
    )
    return {row_no: rows[row_no] for row_no in range(2, last_row_no + 1)}


def get_cell(book: Book, spec: TableSpec, row: list, field: Field):
    """Return the row's value for ``field``, or None if missing. An absent Assists column defaults to 0."""
    header_names = headers(book, spec.name)
    if field.header not in header_names:
        return 0 if field.header == "Assists" else None
    value = dict(enumerate(row)).get(header_names.index(field.header))
    return None if value in MISSING else value


def cast_value(value, field: Field):
    """Cast a cell value to the field's type, returning None if the cast is invalid."""
    if value is None or field.type == "string":
        return None if value is None else str(value)
    if field.type in ("int", "bigint"):
        if (
            isinstance(value, datetime)
            or isinstance(value, str)
            and not re.fullmatch(r"-?[0-9]+", value)
        ):
            return None
        limit = 2**31 if field.type == "int" else 2**63
        return (
            int(value)
            if float(value).is_integer() and -limit <= int(value) < limit
            else None
        )
    timestamp = _parse_date(value) if isinstance(value, str) else value
    if not isinstance(timestamp, datetime):
        return None
    return timestamp.date() if field.type == "date" else timestamp


def typed_rows(book: Book, spec: TableSpec) -> list[dict]:
    return [
        {
            "row_no": row_no,
            **{
                field.name: cast_value(get_cell(book, spec, row, field), field)
                for field in spec.sheet_fields
            },
        }
        for row_no, row in data_rows(book, spec.name).items()
    ]


def status(book: Book, spec: TableSpec) -> str:
    if book.sheets is None:
        return "unreadable_file"
    if spec.name not in book.sheets:
        return "missing_sheet"
    has_required_columns = all(
        field.header in headers(book, spec.name)
        for field in spec.sheet_fields
        if field.required
    )
    return "ok" if has_required_columns else "missing_column"


def is_usable(book: Book) -> bool:
    if any(status(book, spec) != "ok" for spec in TABLES):
        return False
    id_field, *_, contract_field = PLAYERS.sheet_fields
    first_contracts = {}
    for row in data_rows(book, PLAYERS.name).values():
        key = cast_value(get_cell(book, PLAYERS, row, id_field), id_field)
        first_contracts.setdefault(key, get_cell(book, PLAYERS, row, contract_field))
    return all(
        value is None or cast_value(value, contract_field)
        for value in first_contracts.values()
    )


def get_latest_workbooks(books: Iterable[Book]) -> list[Book]:
    sorted_books = sorted(books, key=lambda book: (book.saved_at, book.workbook_id))
    return list({book.league_code: book for book in sorted_books}.values())


def _parse_date(text: str) -> datetime | None:
    for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y"):
        try:
            return datetime.strptime(text.strip(" "), date_format)
        except ValueError:
            continue
    return None
