"""Change detection and upserts between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cleansheet.functions.sql import quoted, text_literal


def compare_versions(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Compare two tables with a full outer join on ``key``, which must be unique and non-null in each.

    A column missing from one side is treated as null on that side.

    Returns:
        ``key``; the structs ``old`` and ``new``, null where that side lacks the key; and
        ``changed_columns``, the comma-separated names of the columns that differ. Comparison is null-safe.
    """
    new_df = new_df.unionByName(old_df.limit(0), allowMissingColumns=True)
    old_df = new_df.limit(0).unionByName(old_df, allowMissingColumns=True)
    value_columns = [column for column in new_df.columns if column != key]
    value_struct = f"struct({', '.join(map(quoted, value_columns))})"
    diff_exprs = [
        f"if(old.{quoted(name)} <=> new.{quoted(name)}, NULL, {text_literal(name)})"
        for name in value_columns
    ]
    return (
        old_df.selectExpr(key, f"{value_struct} AS old")
        .join(new_df.selectExpr(key, f"{value_struct} AS new"), key, "full")
        .selectExpr("*", f"concat_ws(',', {', '.join(diff_exprs)}) AS changed_columns")
    )


def merge(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``new_df`` into ``old_df`` on ``key``, recording each row's ``merge_action``."""
    action_expr = """CASE WHEN old IS NULL THEN 'inserted'
                     WHEN new IS NULL THEN 'retained'
                     WHEN changed_columns != '' THEN 'updated'
                     ELSE 'unchanged' END"""
    return (
        compare_versions(old_df, new_df, key)
        .selectExpr(
            key, "coalesce(new, old) AS merged", f"{action_expr} AS merge_action"
        )
        .selectExpr(key, "merged.*", "merge_action")
    )
