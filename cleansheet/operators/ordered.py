"""Skew-resistant window functions for groups of any size.

A standard window sorts each group in a single task. This module splits hot-key groups into consecutive
blocks at sampled boundaries. Each block includes copies of the adjacent rows that its window frames need,
and running sums are offset by the total of the preceding blocks. Other groups stay in one block, and
without hot keys the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.skew import (
    HotKeys,
    hot_keys,
    lookup,
    salted_join,
    with_hot_key_columns,
)
from cleansheet.runtime import shuffle_partitions, create_small_df, stage, union_all

BLOCK = "_block"
IS_OVERLAP = "_borrowed"

_IS_SPLIT = "_is_split"
_SAMPLES_PER_BLOCK = 32


@dataclass(frozen=True)
class WindowColumn:
    """A window expression and the number of preceding and following rows it needs."""

    function: str
    frame: str = ""
    before: int = 0
    after: int = 0
    accumulates: str | None = None


def running_sum(value: str) -> WindowColumn:
    """Return the cumulative sum of a non-null ``value``, including the current row."""
    return WindowColumn(
        f"sum(if({IS_OVERLAP}, 0, {value}))",
        "ROWS UNBOUNDED PRECEDING",
        accumulates=value,
    )


def position() -> WindowColumn:
    """Return the 1-based row number within the group."""
    return running_sum("1")


def moving_sum(value: str, rows: int) -> WindowColumn:
    """Return the sum of ``value`` over the last ``rows`` rows, including the current row."""
    return WindowColumn(f"sum({value})", f"ROWS {rows - 1} PRECEDING", before=rows - 1)


def lag(value: str, offset: int = 1) -> WindowColumn:
    """Return ``value`` from ``offset`` rows before the current row, or null if there is no such row."""
    return WindowColumn(f"lag({value}, {offset})", before=offset)


def lead(value: str, offset: int = 1) -> WindowColumn:
    """Return ``value`` from ``offset`` rows after the current row, or null if there is no such row."""
    return WindowColumn(f"lead({value}, {offset})", after=offset)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    skew_of: DataFrame | None = None,
    tasks: int | None = None,
    **columns: WindowColumn,
) -> DataFrame:
    """Add window ``columns`` to ``rows``.

    Args:
        rows: The input DataFrame.
        keys: The columns to partition by. Null keys are treated as equal.
        order: Sort expressions, ascending with nulls first. There must be no ties within a group.
        skew_of: A DataFrame to use for hot key detection if ``rows`` is expensive to compute.
        tasks: The number of partitions for the sort. By default Spark chooses based on the shuffle size.
        columns: The columns to add, keyed by name.
    """
    hot = hot_keys(rows if skew_of is None else skew_of, keys)
    before = max(column.before for column in columns.values())
    after = max(column.after for column in columns.values())
    blocks = split_into_blocks(rows, keys, order, hot, before, after)

    partition_keys = [*keys, BLOCK] if hot else keys
    partitioned = blocks.repartition(tasks, *partition_keys) if tasks else blocks
    window = f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(order)}"
    window_exprs = (
        f"{column.function} OVER ({window} {column.frame}) AS {name}"
        for name, column in columns.items()
    )
    result = partitioned.selectExpr("*", *window_exprs).filter(f"NOT {IS_OVERLAP}")

    running_sums = {
        name: column.accumulates
        for name, column in columns.items()
        if column.accumulates
    }
    if hot and running_sums:
        result = _add_block_offsets(result, blocks, keys, running_sums)
    return result.drop(BLOCK, IS_OVERLAP, _IS_SPLIT)


def split_into_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot: HotKeys | None,
    before: int,
    after: int,
) -> DataFrame:
    """Split hot-key groups into consecutive blocks that overlap by ``before`` and ``after`` rows.

    Adds ``BLOCK``, which is 0 for unsplit groups, and ``IS_OVERLAP``, which flags rows copied from
    an adjacent block.
    """
    if hot is None:
        return rows.selectExpr("*", f"0 AS {BLOCK}", f"false AS {IS_OVERLAP}")

    rows = stage(rows)
    sort_key = f"struct({', '.join(f'{expr} AS term_{index}' for index, expr in enumerate(order))})"
    boundaries = _sample_block_boundaries(
        rows, keys, sort_key, hot, spacing=max(_SAMPLES_PER_BLOCK, before, after)
    )
    # Leave headroom, since sampling may produce more boundaries than intended.
    blocks = _with_block_id(
        with_hot_key_columns(rows, boundaries, keys),
        sort_key,
        most_cuts=2 * hot.most_pieces,
    )
    blocks = blocks.withColumn(IS_OVERLAP, lit(False))

    def get_overlap_rows(count: int, direction: str, offset: int) -> DataFrame:
        boundary_rank = f"row_number() OVER (PARTITION BY {', '.join(keys)}, {BLOCK} ORDER BY {sort_key} {direction})"
        ranked = blocks.filter(_IS_SPLIT).selectExpr(
            "*", f"{boundary_rank} AS _from_edge"
        )
        overlap_columns = {BLOCK: F.expr(f"{BLOCK} + {offset}"), IS_OVERLAP: lit(True)}
        return (
            ranked.filter(f"_from_edge <= {count}")
            .drop("_from_edge")
            .withColumns(overlap_columns)
        )

    overlaps = [(before, "DESC", 1), (after, "ASC", -1)]
    return union_all(
        [
            blocks,
            *(
                get_overlap_rows(count, direction, offset)
                for count, direction, offset in overlaps
                if count
            ),
        ]
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys | None, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row, using a window, or a salted join if there are ``hot`` keys."""
    if hot is None:
        window = f"PARTITION BY {', '.join(keys)}"
        return rows.selectExpr(
            "*",
            *(f"{expr} OVER ({window}) AS {name}" for name, expr in aggregates.items()),
        )
    rows = stage(rows)
    return salted_join(
        rows,
        rows.groupBy(*keys).agg(*aliased_columns(**aggregates)),
        keys,
        hot,
        "left",
        null_safe=True,
    )


def with_sequential_ids(
    rows: DataFrame, group: str, order: str, name: str, first: int = 1
) -> DataFrame:
    """Assign gapless ids starting at ``first``, so that each ``group`` gets consecutive ids sorted by ``order``.

    Groups are assumed to be small and are hashed into one bucket per shuffle partition. Each bucket's
    row numbers are offset by the row count of the preceding buckets. ``rows`` is read twice.
    """
    spark = rows.sparkSession
    bucketed = rows.selectExpr(
        "*", f"pmod(xxhash64({group}), {shuffle_partitions(spark)}) AS _bucket"
    )
    bucket_sizes = dict(sorted(bucketed.groupBy("_bucket").count().collect()))
    offsets = zip(bucket_sizes, accumulate(bucket_sizes.values(), initial=first - 1))
    id_expr = (
        f"_offset + row_number() OVER (PARTITION BY _bucket ORDER BY {group}, {order})"
    )
    return (
        lookup(
            bucketed,
            create_small_df(spark, offsets, "_bucket bigint, _offset bigint"),
            "_bucket",
        )
        .selectExpr("*", f"{id_expr} AS {name}")
        .drop("_bucket", "_offset")
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], scores: Sequence[str], name: str
) -> DataFrame:
    """Add each row's rank within its group by descending ``scores``, compared left to right, like SQL ``rank()``.

    Only a group's distinct scores are sorted, so large groups and large numbers of ties cost no more
    than small ones. ``rows`` is read twice.
    """
    counts = rows.groupBy(*keys, *scores).agg(*aliased_columns(_tied="count(*)"))
    cumulative = with_window_columns(
        stage(counts),
        keys,
        [f"-{score}" for score in scores],
        _through=running_sum("_tied"),
    )
    ranks = cumulative.selectExpr(*keys, *scores, f"_through - _tied + 1 AS {name}")
    return lookup(rows, ranks, [*keys, *scores], null_safe=True)


def lower_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute each group's exact median of a non-null ``value``, taking the lower middle value for even counts."""
    counts = stage(rows.groupBy(*keys, value).agg(*aliased_columns(_tied="count(*)")))
    midpoints = counts.groupBy(*keys).agg(
        *aliased_columns(_middle="(sum(_tied) + 1) DIV 2")
    )
    cumulative = with_window_columns(
        counts, keys, [value], _through=running_sum("_tied")
    )
    return (
        lookup(cumulative, midpoints, keys, null_safe=True, skew_of=counts)
        .filter("_through - _tied < _middle AND _middle <= _through")
        .selectExpr(*keys, f"{value} AS {name}")
    )


def _sample_block_boundaries(
    rows: DataFrame, keys: Sequence[str], sort_key: str, hot: HotKeys, spacing: int
) -> DataFrame:
    """Return each hot key's sorted block boundaries as ``_cuts``.

    About ``spacing`` rows are sampled per block, regardless of data size, and a boundary is placed after
    every ``spacing`` samples. A block between two boundaries therefore has at least that many rows available
    for overlap. The boundaries are staged because every downstream step must see the same ones.
    """
    sampled = (
        with_hot_key_columns(
            rows.sample(fraction=min(1.0, spacing / hot.piece_rows), seed=0),
            hot.table,
            keys,
        )
        .filter("_pieces IS NOT NULL")
        .groupBy(*keys)
    )
    boundaries = f"filter(sort_array(collect_list({sort_key})), (cut, n) -> n > 0 AND n % {spacing} = 0)"
    return stage(sampled.agg(*aliased_columns(_cuts=boundaries)))


def _with_block_id(rows: DataFrame, sort_key: str, most_cuts: int) -> DataFrame:
    """Replace ``_cuts`` with ``BLOCK``, the number of boundaries at or before ``sort_key``, using binary search.

    Do not filter on the resulting ``BLOCK``. Predicate pushdown would inline every step of the search,
    doubling the size of the filter expression each time.
    """
    rows = rows.selectExpr(
        "*",
        f"{sort_key} AS _place",
        f"_cuts IS NOT NULL AS {_IS_SPLIT}",
        f"0 AS {BLOCK}",
    )
    for bit in reversed(range(most_cuts.bit_length())):
        step = 1 << bit
        rows = rows.withColumn(
            BLOCK,
            F.expr(
                f"{BLOCK} + if(get(_cuts, {BLOCK} + {step - 1}) <= _place, {step}, 0)"
            ),
        )
    return rows.drop("_cuts", "_place")


def _add_block_offsets(
    result: DataFrame,
    blocks: DataFrame,
    keys: Sequence[str],
    running_sums: Mapping[str, str],
) -> DataFrame:
    """Convert per-block running sums to per-group running sums by adding the totals of the preceding blocks."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {BLOCK} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        blocks.filter(f"{_IS_SPLIT} AND NOT {IS_OVERLAP}")
        .groupBy(*keys, BLOCK)
        .agg(
            *aliased_columns(
                **{name: f"sum({value})" for name, value in running_sums.items()}
            )
        )
        .selectExpr(
            *keys,
            BLOCK,
            *(f"sum({name}) OVER ({window}) AS _start_{name}" for name in running_sums),
        )
    )
    return (
        with_hot_key_columns(result, offsets, [*keys, BLOCK])
        .withColumns(
            {
                name: F.expr(f"{name} + coalesce(_start_{name}, 0)")
                for name in running_sums
            }
        )
        .drop(*(f"_start_{name}" for name in running_sums))
    )
