"""Streaming jobs for player stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cleansheet.football import MATCHES, PLAYERS, STATS
from cleansheet.functions.measures import (
    flag,
    is_hat_trick,
    is_regular_player,
    rounded_mean,
    total,
    sum_columns,
)
from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.rules import (
    apply_rules,
    check_references,
    is_broken,
    violation_column,
)
from cleansheet.operators.skew import SkewPartitioner, get_task_count
from cleansheet.runtime import stage, union_all
from cleansheet.sinks.journals import PART, PartitionedJournal
from cleansheet.sinks.tables import Table
from cleansheet.sinks.target import Destination, Target
from cleansheet.sources.extract import Extract
from cleansheet.streaming.runner import (
    run_available_now,
    upsert_aggregation,
    stream_table_from_spec,
)

CHECKED_STATS = "CheckedPlayerStats"
STREAMED_STATS = "StreamedPlayerStats"
QUARANTINED_STATS = "QuarantinedPlayerStats"

PLAYER_TOTALS = "PlayerTotals"

MATCH_CHECK = "MatchCheck"
ARRIVED_MATCHES = "ArrivedMatches"
RELEASED_STATS = "ReleasedPlayerStats"
WAITING_STATS = "WaitingPlayerStats"
MATCHLESS_STATS = "MatchlessPlayerStats"


def stream_clean_stats(
    spark: SparkSession, source: str, target: Destination = None
) -> DataFrame:
    """Repair and validate incoming stats rows, appending valid ones to PlayerStats and quarantining the rest.

    Rows get the same checks as in a full load, against the source's players and matches as of job start.
    As in a full load, assists defaults to 0 for files missing that column.

    ``PlayerStats``, and the player view built on it, includes the rows of the target's last full load and those
    streamed since. The next full load replaces both.

    Returns:
        The stored row count, repaired row count, total goals and total red cards for each outcome.
    """
    target = Target.of(spark, target)
    schema_ddl = (
        f"{STATS.raw_schema}, was_repaired boolean, outcome string, load_no int"
    )
    journal = PartitionedJournal(
        target, CHECKED_STATS, schema_ddl, [STREAMED_STATS, QUARANTINED_STATS]
    )
    stats_table = Table(target, STATS.name)
    load_no = stats_table.next_number()
    pipeline = Extract(spark, source).cleaning()
    parent_ids = {
        spec.name: pipeline.after_rules(spec).ids for spec in (PLAYERS, MATCHES)
    }

    (red_card_cap,) = STATS.rules
    invalid_player, invalid_match = map(is_broken, STATS.references)
    audit_columns = (
        f"{violation_column(red_card_cap.finding)} AS was_repaired",
        f"""CASE WHEN {invalid_player} AND {invalid_match} THEN 'invalid_both'
                 WHEN {invalid_player} THEN 'invalid_player'
                 WHEN {invalid_match} THEN 'invalid_match'
                 ELSE 'loaded' END AS outcome""",
        f"{load_no} AS load_no",
        f"if({invalid_player} OR {invalid_match}, '{QUARANTINED_STATS}', '{STREAMED_STATS}') AS {PART}",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_table = check_references(
            apply_rules(batch_df, STATS, run_time="NULL"), parent_ids
        )
        journal.append(
            checked_table.marked.selectExpr(
                *checked_table.repaired_columns, *audit_columns
            ),
            batch_id,
        )

    run_available_now(
        stream_table_from_spec(spark, source, STATS),
        target,
        CHECKED_STATS,
        process_batch,
    )
    if journal.exists():
        journal.create_views()
        columns = ", ".join(field.name for field in STATS.fields)
        stats_table.extend_with(
            f"SELECT {columns} FROM {target.catalog_name(STREAMED_STATS)} WHERE load_no = {load_no}"
        )
    measures = aliased_columns(
        stat_rows="count(*)",
        repaired_rows="count_if(was_repaired)",
        **sum_columns("goals", "red_cards"),
    )
    return journal.read().groupBy("outcome").agg(*measures)


def stream_player_totals(
    spark: SparkSession, source: str, target: Destination = None
) -> DataFrame:
    """Incrementally maintain the same per-player totals and flags as the player view, and return the stored table.

    There is no watermark, so every row with a player ID counts, however late. State holds a few sums per player.
    """
    player_totals_df = (
        stream_table_from_spec(spark, source, STATS)
        .filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(
            *aliased_columns(
                stat_rows="count(*)",
                total_goals=total("goals"),
                total_assists=total("assists"),
                total_minutes=total("minutes_played"),
                average_minutes_played=rounded_mean("minutes_played"),
                played_over_300_min=flag(is_regular_player("sum(minutes_played)")),
                scored_3_plus_goals_in_match=flag(is_hat_trick("max(goals)")),
            )
        )
    )
    return upsert_aggregation(
        player_totals_df, Target.of(spark, target), PLAYER_TOTALS, ["player_id"]
    )


def stream_late_matches(
    spark: SparkSession, source: str, target: Destination = None
) -> DataFrame:
    """Buffer stats rows until their match arrives, however late, instead of discarding them as orphans.

    A stream-stream join would keep every stats row in state indefinitely, with all rows of a match in
    one task. Here the only state is the IDs of arrived matches and the rows still waiting. Each batch scans
    those IDs once and carries unmatched rows forward. Released rows are never reprocessed.

    Returns:
        The status (released, waiting or rejected), row count and total goals for each match ID in the stats.
    """
    target = Target.of(spark, target)
    parts = [ARRIVED_MATCHES, RELEASED_STATS, WAITING_STATS, MATCHLESS_STATS]
    journal = PartitionedJournal(target, MATCH_CHECK, STATS.raw_schema, parts)

    stats_df = stream_table_from_spec(spark, source, STATS).selectExpr(
        "*", "false AS is_match"
    )
    matches_df = stream_table_from_spec(spark, source, MATCHES).selectExpr(
        "match_id", "true AS is_match"
    )
    events_df = union_all(
        [stats_df, matches_df.filter("match_id IS NOT NULL")], allow_missing=True
    )
    run_available_now(
        events_df,
        target,
        MATCH_CHECK,
        lambda df, batch_id: journal.append(
            _route_batch(df, journal, batch_id), batch_id
        ),
    )
    journal.create_views(latest_only=[WAITING_STATS])

    stats_by_status = {
        "released": journal.part(RELEASED_STATS),
        "waiting": journal.part(WAITING_STATS, [journal.next_number() - 1]),
        "rejected": journal.part(MATCHLESS_STATS),
    }
    return union_all(
        df.groupBy("match_id").agg(
            *aliased_columns(
                status=f"'{status}'", stat_rows="count(*)", goals=total("goals")
            )
        )
        for status, df in stats_by_status.items()
    )


def _route_batch(
    batch_df: DataFrame, journal: PartitionedJournal, batch_id: int
) -> DataFrame:
    """Route a batch's new match IDs, its stats rows and previously waiting rows to the parts of ``journal``."""
    stats_df = (
        batch_df.filter("NOT is_match")
        .drop("is_match")
        .unionByName(journal.part(WAITING_STATS, [batch_id - 1]))
    )
    match_refs_df = stats_df.selectExpr("match_id", "false AS is_match").union(
        batch_df.select("match_id", "is_match")
    )
    ids_df = stage(
        match_refs_df.groupBy("match_id").agg(
            *aliased_columns(arrives="bool_or(is_match)", mentions="count(*)")
        )
    )
    num_tasks = get_task_count(
        ids_df.sparkSession, ids_df.selectExpr(total("mentions")).first()[0]
    )
    previous_ids_df = journal.part(ARRIVED_MATCHES, range(batch_id)).join(
        ids_df, "match_id", "left_semi"
    )
    ids_df = ids_df.join(
        previous_ids_df.selectExpr("match_id", "true AS was_known"), "match_id", "left"
    )
    known_ids_df = stage(
        ids_df.filter("arrives OR was_known").selectExpr(
            "match_id", "was_known IS NULL AS is_new"
        )
    )

    part_expr = f"""CASE WHEN match_id IS NULL THEN '{MATCHLESS_STATS}'
                    WHEN is_new IS NULL THEN '{WAITING_STATS}'
                    ELSE '{RELEASED_STATS}' END AS {PART}"""
    routed_df = (
        SkewPartitioner.of(stats_df, ["match_id"], num_tasks)
        .lookup(stats_df, known_ids_df)
        .selectExpr(*stats_df.columns, part_expr)
    )
    new_ids_df = known_ids_df.filter("is_new").select(
        "match_id", lit(ARRIVED_MATCHES).alias(PART)
    )
    return union_all([routed_df, new_ids_df], allow_missing=True)
