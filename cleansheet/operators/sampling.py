"""Deterministic fixed-size sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.skew import salted_join


def sample_per_group(
    df: DataFrame, group: str, key: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows from each group without replacement, adding ``group_size`` and ``weight``.

    Selects the rows with the lowest seeded hash of their unique ``key``, so the sample doesn't depend
    on partitioning or row order. Each task emits at most ``size`` rows per group.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {group} ORDER BY xxhash64({int(seed)}L, {key}), {key})"
    sample_df = (
        df.selectExpr("*", f"{rank_expr} AS _lot")
        .filter(f"_lot <= {size}")
        .drop("_lot")
    )
    sizes_df = df.groupBy(group).agg(
        *aliased_columns(
            group_size="count(*)", weight=f"count(*) / least(count(*), {size})"
        )
    )
    return salted_join(sample_df, sizes_df, [group], None, "inner", null_safe=True)
