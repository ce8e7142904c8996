"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cleansheet.functions.sql import aliased_columns, quoted


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str, count_as: str | None = None
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value for each key. Null keys are treated as equal.

    This uses an aggregation, so a heavily duplicated key is reduced to one row per task before the
    shuffle, and columns that are unused downstream are pruned.

    Args:
        df: The DataFrame to deduplicate.
        keys: The columns that identify a record.
        order_by: An expression that is non-null and unique within a key.
        count_as: The name of an optional output column holding each key's input row count.
    """
    return _deduplicate(df, keys, "min_by", order_by, count_as)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` value for each key. See :func:`keep_first`."""
    return _deduplicate(df, keys, "max_by", order_by, None)


def filter_new_keys(
    df: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are not in ``history``. ``df`` must have one row per key.

    The history is first semi-joined to the keys of ``df``. As long as the batch is small, a history of
    any size is scanned without being shuffled.
    """
    existing_keys = history.select(*keys).join(
        df.select(*keys), list(keys), "left_semi"
    )
    return df.join(existing_keys, list(keys), "left_anti")


def find_duplicate_keys(df: DataFrame, key: str, position_col: str) -> DataFrame:
    """Summarize every key that appears in more than one row.

    Returns:
        ``key``, its row count as ``copies``, the number of distinct ``versions`` among those rows, and
        their ``first_position`` and ``last_position``.
    """
    versions = df.groupBy(
        *(quoted(column) for column in df.columns if column != position_col)
    ).agg(
        *aliased_columns(
            _copies="count(*)",
            _first=f"min({position_col})",
            _last=f"max({position_col})",
        )
    )
    return (
        versions.groupBy(key)
        .agg(
            *aliased_columns(
                copies="sum(_copies)",
                versions="count(*)",
                first_position="min(_first)",
                last_position="max(_last)",
            )
        )
        .filter("copies > 1")
    )


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order_by: str,
    count_as: str | None,
) -> DataFrame:
    value_aggs = {
        column: f"{agg_func}({quoted(column)}, {order_by})"
        for column in df.columns
        if column not in keys
    }
    count_agg = {count_as: "count(*)"} if count_as else {}
    deduplicated = df.groupBy(*keys).agg(*aliased_columns(**value_aggs, **count_agg))
    return deduplicated.selectExpr(*map(quoted, [*df.columns, *count_agg]))
