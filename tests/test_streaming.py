"""Tests that streaming results match batch results regardless of micro-batch boundaries or interruptions."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from cleansheet.plans.etl import publish_player_view
from cleansheet.sinks.journals import Journal
from cleansheet.sinks.keyed import KeyedTable
from cleansheet.sinks.target import Target
from cleansheet.streaming.stats import stream_clean_stats, stream_late_matches
from tests.support.frames import assert_same_rows, physical_plan

STREAMED_TABLES = {
    "stream_clean_stats": ["player_stats"],
    "stream_player_totals": ["player_stats"],
    "stream_late_matches": ["player_stats", "team_matches"],
    "stream_clean_transfers": ["player_transfers"],
    "stream_first_arrivals": ["player_transfers"],
    "stream_ledger_hourly": ["quality_errors"],
}


@contextmanager
def crash_after_storing(journal_name: str | None = None):
    """Simulate a crash after a micro-batch is published to a table but before it is committed to the checkpoint."""
    original_publish = Journal.publish

    def publish_and_crash(journal, draft):
        original_publish(journal, draft)
        if journal_name in (None, journal.name):
            raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Journal, "publish", publish_and_crash)
        yield


def test_keyed_table_filters_keys_before_shuffle(spark):
    table = KeyedTable(Target(spark), "Values", ["id"])
    for batch_id in range(2):
        table.upsert(
            spark.range(1000).selectExpr("id", f"{batch_id} AS value"), batch_id
        )

    filtered_df = table.read(only=spark.range(2))

    assert_same_rows(filtered_df, [(0, 1), (1, 1)])
    plan = physical_plan(filtered_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
