"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MAX_UNHASHED_VARIANT_LENGTH = 48


def link_within_one_edit(
    df: DataFrame, blocking_key: str, text_col: str, key: str
) -> DataFrame:
    """Link rows that share a blocking key and whose strings differ by one insertion, deletion or substitution.

    Each string is indexed by itself and by every variant with one code point deleted. Two strings are
    one edit apart if and only if one is a variant of the other, or deleting the same position from both
    gives the same variant. Each row is linked to one representative per variant, so the edge count is
    linear in the total string length, while the connected components match those of an all-pairs comparison.

    Args:
        df: At most one row per blocking key and string, so the alphabet size bounds the rows per variant.
        blocking_key: A column that must match exactly.
        text_col: A non-null string column.
        key: A unique key column.

    Returns:
        Pairs of linked keys.
    """
    variant = f"if(gap = 0, {text_col}, overlay({text_col} PLACING '' FROM gap FOR 1))"
    variant_key = f"if(length(variant) > {_MAX_UNHASHED_VARIANT_LENGTH}, sha2(variant, 256), variant)"
    return (
        df.repartition(key)
        .selectExpr(
            key,
            blocking_key,
            text_col,
            f"explode(sequence(0, length({text_col}))) AS gap",
        )
        .selectExpr(key, blocking_key, "gap", f"{variant} AS variant")
        .selectExpr(key, blocking_key, "gap", f"{variant_key} AS variant")
        .selectExpr(
            key,
            f"""coalesce(min(if(gap = 0, {key}, NULL)) OVER (PARTITION BY {blocking_key}, variant ORDER BY gap),
                         min({key}) OVER (PARTITION BY {blocking_key}, variant ORDER BY gap RANGE CURRENT ROW)) AS leader""",
        )
        .filter(f"{key} != leader")
    )
