"""A keyed table maintained by streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cleansheet.functions.sql import quoted
from cleansheet.operators.dedup import keep_last
from cleansheet.sinks.journals import BATCH, Journal
from cleansheet.sinks.target import Target

_REMOVED = "_removed"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a changelog.

    Write cost scales with the number of changes rather than the table size. To keep reads cheap, every
    ``FULL_EVERY``-th batch is a full snapshot, and readers start from the latest snapshot.
    """

    FULL_EVERY = 16

    def __init__(self, target: Target, name: str, keys: Sequence[str]):
        self._target = target
        self._name = name
        self._keys = list(keys)
        self._changes = Journal(target, f"{name}Changes")

    def exists(self) -> bool:
        """Return whether any batch has been published."""
        return self._changes.exists()

    def has_batch(self, batch: int) -> bool:
        """Return whether ``batch`` has been published."""
        return self._changes.has_batch(batch)

    def read(
        self, as_of_batch: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of an earlier batch.

        If ``only`` is given, the changelog is filtered to those distinct keys before deduplication.
        """
        batches = self._batches(as_of_batch)
        changes_df = self._changes.read(batches)
        if only is not None:
            changes_df = changes_df.join(only, self._keys, "left_semi")
        latest_df = (
            changes_df
            if len(batches) == 1
            else keep_last(changes_df, self._keys, BATCH)
        )
        return latest_df.filter(f"NOT {_REMOVED}").drop(_REMOVED, BATCH)

    def versions(self, as_of_batch: int) -> DataFrame:
        """Read the rows as of a batch, plus some superseded versions. Unlike :meth:`read`, this avoids a shuffle."""
        return (
            self._changes.read(self._batches(as_of_batch))
            .filter(f"NOT {_REMOVED}")
            .drop(_REMOVED, BATCH)
        )

    def upsert(self, df: DataFrame, batch: int, remove_if: str = "false") -> None:
        """Upsert one row per changed key. Replaying a published batch leaves the data unchanged.

        Args:
            df: The new row for each changed key.
            batch: The batch ID. IDs must be consecutive, starting at 0.
            remove_if: A SQL predicate marking rows whose key should be deleted instead.
        """
        changes_df = df.selectExpr("*", f"coalesce({remove_if}, false) AS {_REMOVED}")
        if batch > 0 and batch % self.FULL_EVERY == 0:
            existing_df = self.read(batch - 1).selectExpr(
                "*", f"false AS {_REMOVED}", "0 AS _age"
            )
            merged_df = keep_last(
                existing_df.unionByName(changes_df.selectExpr("*", "1 AS _age")),
                self._keys,
                "_age",
            )
            changes_df = merged_df.drop("_age")
        self._changes.append(changes_df, batch)

    def create_view(self) -> None:
        """Create a view of the current rows under the table's name. The view also reflects future batches."""
        self._changes.register()
        last_batch = max(self._changes.published())
        select_list = ", ".join(
            (
                quoted(column)
                if column in self._keys
                else f"max_by({quoted(column)}, {BATCH}) AS {quoted(column)}"
            )
            for column in self._changes.read([last_batch]).drop(_REMOVED, BATCH).columns
        )
        self._target.create_view(
            self._name,
            f"""SELECT {select_list}
                FROM {self._target.catalog_name(self._changes.name)}
                WHERE {BATCH} >= {self._batches(last_batch).start}
                GROUP BY {", ".join(self._keys)}
                HAVING NOT max_by({_REMOVED}, {BATCH})""",
        )

    def _batches(self, last_batch: int | None) -> range:
        last_batch = (
            max(self._changes.published()) if last_batch is None else last_batch
        )
        return range(last_batch - last_batch % self.FULL_EVERY, last_batch + 1)
