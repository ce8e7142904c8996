"""SQL expressions for totals, rates and flags over player statistics."""

from __future__ import annotations

from cleansheet.football import (
    HAT_TRICK_GOALS,
    MATCH_MINUTES,
    PRIME_AGE_FROM,
    PRIME_AGE_TO,
    RED_CARD_LIMIT,
    REGULAR_PLAYER_MINUTES,
)
from cleansheet.functions.dates import calendar_age

CAPPED_RED_CARDS = f"if(red_cards > {RED_CARD_LIMIT}, {RED_CARD_LIMIT}, red_cards)"
"""A stats row's red cards, capped at the limit. Avoids ``least``, which would replace nulls with the limit."""


def total(expression: str) -> str:
    """Sum ``expression``, ignoring nulls and returning 0 if there are no non-null values."""
    return f"coalesce(sum({expression}), 0)"


def sum_columns(*columns: str) -> dict[str, str]:
    """Return a sum expression for each column, keyed by column name."""
    return {column: total(column) for column in columns}


def flag(condition: str) -> str:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def rounded_mean(expression: str) -> str:
    """Return the mean of integers, rounded half away from zero to two decimals, or 0 if there are no values.

    Uses integer arithmetic because floating-point error can round an exact half in either direction.
    """
    sum_expr = f"sum({expression})"
    count_expr = f"count({expression})"
    hundredths = f"(200 * {sum_expr} + if({sum_expr} < 0, -{count_expr}, {count_expr})) DIV (2 * greatest({count_expr}, 1))"
    return f"CAST(coalesce({hundredths}, 0) AS DOUBLE) / 100"


def per_90_minutes(metric: str, minutes: str) -> str:
    """Return ``metric`` per 90 minutes, or null if ``minutes`` is not positive."""
    return f"if({minutes} > 0, {MATCH_MINUTES} * CAST({metric} AS DOUBLE) / {minutes}, NULL)"


def format_playing_time(minutes: str) -> str:
    """Format playing time as full matches and remaining minutes: 301 becomes ``3 match 31 min``."""
    return f"concat({minutes} DIV {MATCH_MINUTES}, ' match ', {minutes} % {MATCH_MINUTES}, ' min')"


def is_regular_player(minutes: str) -> str:
    """Check whether a player's total minutes exceed the regular-player threshold."""
    return f"{minutes} > {REGULAR_PLAYER_MINUTES}"


def is_hat_trick(goals: str) -> str:
    """Check whether the goals in a single stats row count as a hat trick."""
    return f"{goals} >= {HAT_TRICK_GOALS}"


def is_prime_age(birth_date: str, as_of: str) -> str:
    """Check whether a player turns 25 to 30 in the calendar year of ``as_of``."""
    return (
        f"{calendar_age(birth_date, as_of)} BETWEEN {PRIME_AGE_FROM} AND {PRIME_AGE_TO}"
    )
