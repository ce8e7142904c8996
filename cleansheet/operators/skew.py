"""Skew-aware joins for data in which a single key accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. Here the
parent side usually comes from a deduplication, so hot keys are detected and salted explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import IntegerType, StructField, StructType

from cleansheet.functions.sql import aliased_columns
from cleansheet.runtime import (
    broadcast_threshold,
    estimated_bytes,
    shuffle_partitions,
    create_small_df,
)

MIN_HOT_ROWS_SETTING = "spark.cleansheet.minHotKeyRows"
"""Session config for the minimum row count of a hot key. Smaller keys aren't salted, as one task handles them quickly."""

ROWS_PER_TASK_SETTING = "spark.cleansheet.rowsPerTask"
"""Session config for the target number of rows per :class:`SkewPartitioner` task."""

_DEFAULT_MIN_HOT_ROWS = 100_000
_DEFAULT_ROWS_PER_TASK = 600_000
_SAMPLES_PER_HOT_KEY = 100

# Salt buckets are hash partitioned, so they must be small enough that a task with several doesn't become a straggler.
_SPLITS_PER_TASK = 8

# Size estimates are based on compressed files, so use only this fraction of Spark's broadcast threshold.
_BROADCAST_SAFETY_FACTOR = 0.5


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than half the rows of an average task. There are at most two per shuffle partition.

    Attributes:
        table: One row per hot key: the key columns, followed by its salt bucket count in ``_pieces``.
        piece_rows: The target number of rows per salt bucket.
        most_pieces: The maximum salt bucket count of any key.
    """

    table: DataFrame
    piece_rows: float
    most_pieces: int


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys in ``rows`` that would overload a task, or None if there are none.

    Counts are estimated from a sample. They only affect partitioning, never results.
    """
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))
    keys_df = rows.selectExpr(*keys)
    # Skip the sampling job if the table's size in bytes is below the minimum row count of a hot key.
    if estimated_bytes(keys_df) < min_rows:
        return None

    num_partitions = shuffle_partitions(spark)
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    top_counts = (
        keys_df.sample(fraction=sample_fraction, seed=0)
        .groupingSets([list(keys), []], *keys)
        .agg(
            *aliased_columns(
                _rows=f"count(*) / {sample_fraction}D", _is_total="grouping_id() != 0"
            )
        )
        .filter(f"_rows >= {min_rows}")
        .orderBy(desc("_is_total"), desc("_rows"))
        .take(1 + 2 * num_partitions)
    )
    if not top_counts:
        return None
    total, *key_counts = top_counts
    rows_per_task = max(total["_rows"] / num_partitions, min_rows)
    bucket_size = rows_per_task / _SPLITS_PER_TASK
    hot = [
        (*row[: len(keys)], math.ceil(row["_rows"] / bucket_size))
        for row in key_counts
        if row["_rows"] > rows_per_task / 2
    ]
    if not hot:
        return None
    schema = StructType(
        [*keys_df.schema.toNullable(), StructField("_pieces", IntegerType())]
    )
    return HotKeys(create_small_df(spark, hot, schema), bucket_size, hot[0][-1])


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table's estimated size is well within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(table) <= _BROADCAST_SAFETY_FACTOR * broadcast_threshold(
        table.sparkSession
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per key.

    If the table's size is safely below ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast
    and ``rows`` is not shuffled. Otherwise hot keys are salted to distribute them across tasks.

    Args:
        rows: The left side, which may have any number of rows per key.
        table: The lookup table. Its non-key columns are added to ``rows``.
        on: The join keys, which must have the same names on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_safe: Whether null keys match each other.
        skew_of: A DataFrame to sample for hot keys if ``rows`` is expensive to compute, such as the
            raw table it derives from.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        # Without the hint, AQE may still choose a shuffle join, which would leave hot keys unsalted.
        return _join(rows, broadcast(table), keys, how, null_safe)
    hot = hot_keys(rows if skew_of is None else skew_of, keys)
    return salted_join(rows, table, keys, hot, how, null_safe=null_safe)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None,
    how: str,
    *,
    null_safe: bool = False,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join like :func:`lookup`, using precomputed hot keys. Only the hot key rows of ``table`` are replicated.

    The salt is based on the input partition id. Unlike a row hash it separates exact duplicates, and unlike a
    random number it is stable across task retries. If ``may_broadcast`` is False, both sides are shuffled
    regardless of size. A hint on ``table`` cannot do this, because the join to the hot keys would consume it.
    """
    salt_columns = ["_salt"] if hot else []
    if hot:
        rows = _add_salt(rows, keys, hot)
        table = _replicate_hot_keys(table, keys, hot)
    table = table if may_broadcast else table.hint("shuffle_hash")
    return _join(rows, table, [*keys, *salt_columns], how, null_safe).drop(
        *salt_columns
    )


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to stay within the rows-per-task target, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    return cores * max(1, math.ceil(row_count / (rows_per_task * cores)))


@dataclass(frozen=True)
class SkewPartitioner:
    """Partitions rows by ``keys`` into ``tasks`` partitions, salting only the ``hot`` keys.

    Spark sizes tasks by compressed bytes, so with narrow rows each task's sorts and hash tables hold millions of
    rows. This lets the caller size tasks by row count instead. If there are no hot keys, downstream aggregations
    and windows whose keys include ``keys`` need no further shuffle.
    """

    keys: Sequence[str]
    tasks: int
    hot: HotKeys | None = None

    @staticmethod
    def of(
        rows: DataFrame, keys: Sequence[str], num_partitions: int
    ) -> SkewPartitioner:
        """Create a partitioner that salts the hot keys detected in ``rows``."""
        return SkewPartitioner(keys, num_partitions, hot_keys(rows, keys))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by key, salting hot keys."""
        return self._dealt(rows, _add_salt).drop("_salt")

    def lookup(self, rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        """Repartition ``rows`` and shuffle hash join them to a ``table`` that has at most one row per key."""
        lookup_df = self._dealt(table, _replicate_hot_keys).hint("shuffle_hash")
        return _join(
            self._dealt(rows, _add_salt), lookup_df, self._columns, how, null_safe=False
        ).drop("_salt")

    @property
    def _columns(self) -> list[str]:
        return [*self.keys, "_salt"] if self.hot else [*self.keys]

    def _dealt(self, rows: DataFrame, add_salt: Callable[..., DataFrame]) -> DataFrame:
        return (add_salt(rows, self.keys, self.hot) if self.hot else rows).repartition(
            self.tasks, *self._columns
        )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Prevent broadcasting exploded ``rows`` in their next join, as Spark estimates them at their pre-explode size."""
    return rows.hint("merge")


def with_hot_key_columns(
    rows: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join metadata about hot keys or their salt buckets. The added columns are null for all other rows.

    ``hot_keys_df`` is broadcast, since its size is bounded by the shuffle partition count rather than the data volume.
    """
    return _join(rows, broadcast(hot_keys_df), keys, "left", null_safe=True)


def _add_salt(rows: DataFrame, keys: Sequence[str], hot: HotKeys) -> DataFrame:
    salt = expr("spark_partition_id() % coalesce(_pieces, 1)")
    return (
        with_hot_key_columns(rows, hot.table, keys)
        .withColumn("_salt", salt)
        .drop("_pieces")
    )


def _replicate_hot_keys(
    table: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    salts = expr("explode(sequence(0, coalesce(_pieces, 1) - 1))")
    return (
        with_hot_key_columns(table, hot.table, keys)
        .withColumn("_salt", salts)
        .drop("_pieces")
    )


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {key: f"_joined_{key}" for key in keys}
    return rows.join(
        table.withColumnsRenamed(aliases), _join_condition(aliases, null_safe), how
    ).drop(*aliases.values())


def _join_condition(key_pairs: dict[str, str], null_safe: bool) -> Column:
    operator = "<=>" if null_safe else "="
    return expr(
        " AND ".join(f"{left} {operator} {right}" for left, right in key_pairs.items())
    )
