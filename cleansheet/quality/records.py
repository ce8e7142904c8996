"""Audits of records that load successfully but are incomplete, stale or inconsistent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cleansheet.clock import resolve_run_time
from cleansheet.football import MATCHES, PLAYERS, TRANSFERS
from cleansheet.functions.measures import total
from cleansheet.functions.sql import date_literal, aliased_columns, timestamp_literal
from cleansheet.functions.text import normalise_nfc, normalise_name
from cleansheet.operators.components import connected_components
from cleansheet.operators.near_matches import link_within_one_edit
from cleansheet.operators.ordered import lead, with_window_columns, lag
from cleansheet.operators.skew import lookup
from cleansheet.relations import TRANSFER_ORDER, unpivot_matches_by_team, team_countries
from cleansheet.runtime import stage
from cleansheet.sources.extract import Extract, Source


def expired_contracts(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """List the players counted by the expired-contracts warning, with their team and the days since expiry.

    A contract has expired if it ends strictly before ``as_of``. Players of unknown teams are listed too,
    because the warning counts them.
    """
    extract = Extract(spark, source)
    players = extract.cleaning(as_of).after_rules(PLAYERS)
    expired_df = players.kept().filter(
        f"contract_until < {timestamp_literal(resolve_run_time(as_of))}"
    )
    return lookup(
        expired_df,
        extract.teams.select("team_id", "team_name"),
        "team_id",
        skew_of=players.raw,
    ).selectExpr(
        "player_id",
        "player_name",
        "team_id",
        "team_name",
        "contract_until",
        f"datediff({date_literal(resolve_run_time(as_of))}, CAST(contract_until AS DATE)) AS days_expired",
    )


def incomplete_teams(spark: SparkSession, source: Source) -> DataFrame:
    """List teams missing a name or country, with their player count and a suggested country.

    The suggestion is the most frequent country among the team's opponents.
    """
    extract = Extract(spark, source)
    raw_team_matches = unpivot_matches_by_team(extract.raw(MATCHES))
    teams_without_country = extract.teams.filter("country IS NULL").select("team_id")
    opponent_countries = team_countries(extract).dropna().toDF("opponent_id", "vote")
    team_matches = lookup(
        unpivot_matches_by_team(extract.fixtures),
        teams_without_country,
        "team_id",
        "left_semi",
        skew_of=raw_team_matches,
    )
    suggestions = (
        lookup(
            team_matches,
            opponent_countries,
            "opponent_id",
            "inner",
            skew_of=raw_team_matches,
        )
        .groupBy("team_id", "vote")
        .agg(*aliased_columns(votes="count(*)"))
        .groupBy("team_id")
        .agg(*aliased_columns(suggested_country="min_by(vote, struct(-votes, vote))"))
    )
    player_counts = extract.players.groupBy("team_id").agg(
        *aliased_columns(player_count="count(*)")
    )
    return (
        extract.teams.filter("team_name IS NULL OR country IS NULL")
        .join(player_counts, "team_id", "left")
        .join(suggestions, "team_id", "left")
        .selectExpr(
            "team_id",
            "team_name IS NULL AS lacks_name",
            "country IS NULL AS lacks_country",
            "coalesce(player_count, 0) AS player_count",
            "suggested_country",
        )
    )


def repeated_appearances(spark: SparkSession, source: Source) -> DataFrame:
    """Find players with multiple stats rows for one match. The load keeps these rows, inflating the view's totals.

    Returns:
        One row per such player and match, with its ``stat_rows``, the number of distinct ``versions`` of
        the stats, total goals and minutes, and whether more than one row has a red card.
    """
    return (
        Extract(spark, source)
        .stats.filter("player_id IS NOT NULL AND match_id IS NOT NULL")
        .groupBy(
            "player_id",
            "match_id",
            "goals",
            "assists",
            "yellow_cards",
            "red_cards",
            "minutes_played",
        )
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("player_id", "match_id")
        .agg(
            *aliased_columns(
                stat_rows="sum(copies)",
                versions="count(*)",
                goals=total("goals * copies"),
                minutes_played=total("minutes_played * copies"),
                breaks_red_limit="sum(if(red_cards > 0, copies, 0)) > 1",
            )
        )
        .filter("stat_rows > 1")
    )


def score_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile match scores with the goals in the player stats, and list the mismatches.

    Only matches that have both scores and at least one stats row can be compared.

    Returns:
        One row per match whose totals differ. ``difference`` is the player goal total minus the score total.
    """
    extract = Extract(spark, source)
    goal_totals = extract.stats.groupBy("match_id").agg(
        *aliased_columns(
            booked_goals=total("goals"),
            stat_rows="count(*)",
            null_goal_rows="count_if(goals IS NULL)",
        )
    )
    return (
        extract.fixtures.selectExpr(
            "match_id", "CAST(home_score AS BIGINT) + away_score AS score_goals"
        )
        .join(goal_totals, "match_id")
        .filter("booked_goals != score_goals")
        .selectExpr(
            "match_id",
            "score_goals",
            "booked_goals",
            "booked_goals - score_goals AS difference",
            "stat_rows",
            "null_goal_rows",
        )
    )


def transfer_chain_breaks(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Find discontinuities in each player's transfer history.

    An ``origin`` break is a transfer whose origin differs from the previous transfer's destination. A ``current``
    break means the latest transfer up to ``as_of`` has a destination other than the player's current team.
    """
    extract = Extract(spark, source)
    raw_transfers = extract.raw(TRANSFERS)
    transfers = extract.moves.filter(
        f"player_id IS NOT NULL AND transfer_date <= {date_literal(resolve_run_time(as_of))}"
    )
    transfer_history = with_window_columns(
        transfers.select("player_id", *TRANSFER_ORDER, "from_team_id", "to_team_id"),
        ["player_id"],
        TRANSFER_ORDER,
        skew_of=raw_transfers,
        previous_team_id=lag("to_team_id"),
        next_transfer_id=lead("transfer_id"),
    )
    checks_expr = """stack(2,
        'origin', previous_team_id, from_team_id, previous_team_id != from_team_id,
        'current', to_team_id, team_id, next_transfer_id IS NULL AND to_team_id IS DISTINCT FROM team_id
    ) AS (break_type, expected_team_id, found_team_id, is_broken)"""
    return (
        lookup(
            transfer_history,
            extract.players.select("player_id", "team_id"),
            "player_id",
            "inner",
            skew_of=raw_transfers,
        )
        .selectExpr("transfer_id", "player_id", checks_expr)
        .filter("is_broken")
        .select(
            "transfer_id",
            "break_type",
            "player_id",
            "expected_team_id",
            "found_team_id",
        )
    )


def duplicate_player_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find people registered under multiple player ids, which key-based deduplication misses.

    Players are linked if they share a birth date and their names are within edit distance 1, ignoring case,
    whitespace and Unicode form. Each connected component is one person, identified by its lowest player id.
    """
    key_columns = ["date_of_birth", "name"]
    players = stage(
        Extract(spark, source)
        .players.filter("date_of_birth IS NOT NULL AND trim(player_name) != ''")
        .withColumn("composed", normalise_nfc("player_name"))
        .selectExpr(
            "player_id", "date_of_birth", f"{normalise_name('composed')} AS name"
        )
    )
    # Collapse exact matches on name and birth date into one node first, so even large groups add no edges.
    nodes = players.groupBy(*key_columns).agg(
        *aliased_columns(node="min(player_id)", namesakes="count(*)")
    )
    components = connected_components(
        link_within_one_edit(nodes, "date_of_birth", "name", "node")
    )
    name_variants = stage(
        nodes.join(components, "node", "left")
        .filter("namesakes > 1 OR group_id IS NOT NULL")
        .selectExpr(*key_columns, "namesakes", "coalesce(group_id, node) AS person_id")
    )
    group_sizes = name_variants.groupBy("person_id").agg(
        *aliased_columns(group_size="sum(namesakes)")
    )
    duplicate_players = lookup(players, name_variants, key_columns, "inner")
    return lookup(duplicate_players, group_sizes, "person_id").select(
        "player_id", "person_id", "group_size"
    )
