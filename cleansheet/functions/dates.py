"""SQL expressions for parsing manually entered dates and deriving seasons and ages."""

from __future__ import annotations

from collections.abc import Sequence

from cleansheet.functions.sql import text_literal

# Accepted formats: yyyy-MM-dd with an optional HH:mm:ss, and MM/dd/yyyy.
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
_MONTH_FIRST_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}\z"

SEASON_FIRST_MONTH = 7


def parse_date_text(text: str, extra_formats: Sequence[str] = ()) -> str:
    """Parse ``text`` as a timestamp, returning null if it is missing or unparseable.

    Spark's cast accepts many more formats, so the input is validated with a regex first. The cast then rejects
    invalid dates and times. As a fallback, the text is parsed as a date with each of ``extra_formats``.
    """
    trimmed = f"trim({text})"
    iso_date = f"concat_ws('-', substr({trimmed}, 7, 4), substr({trimmed}, 1, 2), substr({trimmed}, 4, 2))"
    parsed = f"""try_cast(
        CASE WHEN {trimmed} RLIKE r'{_YEAR_FIRST_PATTERN}' THEN {trimmed}
             WHEN {trimmed} RLIKE r'{_MONTH_FIRST_PATTERN}' THEN {iso_date}
        END AS TIMESTAMP_NTZ)"""
    fallbacks = (
        f"CAST(try_to_date({trimmed}, {text_literal(fmt)}) AS TIMESTAMP_NTZ)"
        for fmt in extra_formats
    )
    return f"coalesce({', '.join([parsed, *fallbacks])})"


def is_unparseable_date(text: str, extra_formats: Sequence[str] = ()) -> str:
    """Check whether ``text`` is non-blank but cannot be parsed as a date. Never evaluates to null."""
    return f"({text} IS NOT NULL AND trim({text}) != '' AND {parse_date_text(text, extra_formats)} IS NULL)"


def season_start_year(date_expr: str) -> str:
    """Return the start year of the July-to-June season containing ``date_expr``."""
    return f"(year({date_expr}) - if(month({date_expr}) < {SEASON_FIRST_MONTH}, 1, 0))"


def calendar_age(birth_date: str, as_of: str) -> str:
    """Return the age reached in the calendar year of ``as_of``, whether or not the birthday has passed."""
    return f"(year({as_of}) - year({birth_date}))"
