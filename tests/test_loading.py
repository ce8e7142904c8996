"""Tests for loading Parquet targets, including reloads, failures and retries."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error
from cleansheet.football import TABLES
from cleansheet.plans.etl import (
    cascade_cleanup,
    etl_run,
    load_players,
    load_teams,
    publish_player_view,
)
from cleansheet.plans.incremental import load_stats_by_season, upsert_players
from cleansheet.runtime import stage
from cleansheet.sinks.journals import PART, Journal, PartitionedJournal
from cleansheet.sinks.keyed import KeyedTable
from cleansheet.sinks.ledger import Ledger
from cleansheet.sinks.tables import Table
from cleansheet.sinks.target import Target
from cleansheet.sources.extract import read_table
from tests.support.extracts import make_rows
from tests.support.frames import assert_same_rows


@pytest.fixture
def target(spark, tmp_path) -> Target:
    return Target(spark, str(tmp_path / "the target"))


def read_source_tables(spark, source: str) -> dict:
    return {spec.source: read_table(spark, source, spec.source) for spec in TABLES}


def with_failing_column(df, column: str):
    """Return the DataFrame with a column that raises an error when evaluated."""
    return df.withColumn(
        column, raise_error(lit("made-up disk failure")).cast("string")
    )


def test_changed_extract_with_same_run_time_is_not_treated_as_retry(
    spark, tmp_path, target
):
    def write_teams_extract(*team_names: str | None) -> None:
        teams = make_rows(
            "team_id team_name country",
            *((team_id, name, "Wales") for team_id, name in enumerate(team_names)),
        )
        pq.write_table(pa.Table.from_pylist(teams), tmp_path / "teams.parquet")

    for team_names in (("Bala", None), ("Barry Town", None)):
        write_teams_extract(*team_names)
        load_teams(spark, str(tmp_path), target)
    load_teams(spark, str(tmp_path), target)

    assert_same_rows(
        Ledger(target).read().select("error_id", "affected_rows"), [(1, 1), (2, 1)]
    )


def test_draft_is_not_visible_until_published(spark, target):
    table = Table(target, "Numbers")
    table.replace(spark.range(2))

    draft = table.draft(spark.range(5))
    assert (table.read().count(), target.read("Numbers").count()) == (2, 2)

    table.publish(draft)
    assert (table.read().count(), target.read("Numbers").count()) == (5, 5)
    assert len(table.superseded()) == 1


def test_journal_append_is_idempotent_per_batch(spark, target):
    journal = Journal(target, "Numbers")
    journal.draft(spark.range(100), 0)
    for batch_id in (0, 0, 1):
        journal.append(spark.range(2), batch_id)

    assert_same_rows(journal.read(), [(0, 0), (1, 0), (0, 1), (1, 1)])
    assert_same_rows(target.read("Numbers"), journal.read())


def test_append_registers_only_partitions_missing_from_catalog(
    spark, target, monkeypatch
):
    original_add_partitions = Journal._add_partitions
    partition_counts = []

    def spy_add_partitions(journal, folders):
        partition_counts.append(len(folders))
        original_add_partitions(journal, folders)

    monkeypatch.setattr(Journal, "_add_partitions", spy_add_partitions)
    for _ in range(3):
        Journal(target, "Numbers").append(spark.range(1))
    with monkeypatch.context() as crash_before_register:
        crash_before_register.setattr(Journal, "register", lambda journal: None)
        Journal(target, "Numbers").append(spark.range(1))
    for _ in range(2):
        Journal(Target(spark, target.path), "Numbers").append(spark.range(1))

    assert partition_counts == [1, 1, 1, 2, 1]
    assert target.read("Numbers").count() == 6


def test_partitioned_journal_writes_all_partitions_in_one_batch(spark, target):
    journal = PartitionedJournal(
        target, "Numbers", "id bigint", ["Even", "Odd", "Neither"]
    )
    assert journal.read().isEmpty()

    for batch_id, row_count in [(0, 0), (1, 3), (1, 3), (2, 1)]:
        journal.append(
            spark.range(row_count).selectExpr(
                "id", f"if(id % 2 = 0, 'Even', 'Odd') AS {PART}"
            ),
            batch_id,
        )
        if batch_id == 0:
            journal.create_views()

    for partition, expected in {
        "Even": [(0,), (2,), (0,)],
        "Odd": [(1,)],
        "Neither": [],
    }.items():
        assert_same_rows(journal.part(partition), expected)
        assert_same_rows(target.read(partition), expected)


def test_replace_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.theirs")

    with pytest.raises(FileExistsError):
        Table(Target(spark, str(tmp_path), "default"), "theirs").replace(
            spark.range(1).toDF("other")
        )

    assert spark.table("default.theirs").count() == 3


def test_keyed_table_applies_upserts_and_deletes_across_full_snapshots(
    spark, target, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FULL_EVERY", 2)
    table, expected = KeyedTable(target, "Values", ["key"]), {}
    for batch_id, changes in enumerate(
        [{1: "a", 2: "b", None: "c"}, {1: None, 3: "d"}, {2: None, None: "e"}, {1: "f"}]
    ):
        table.upsert(
            spark.createDataFrame(list(changes.items()), "key int, value string"),
            batch_id,
            "value IS NULL",
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        if batch_id in (0, 3):
            table.create_view()

        assert_same_rows(table.read(), expected.items())
        assert_same_rows(target.read("Values"), expected.items())
