"""Reports on matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleansheet.functions.measures import CAPPED_RED_CARDS, total, sum_columns
from cleansheet.functions.sql import aliased_columns
from cleansheet.functions.text import normalise_name
from cleansheet.operators.skew import SkewPartitioner
from cleansheet.relations import (
    HAS_SCORES,
    OUTCOME,
    unpivot_matches_by_team,
    matches_with_known_teams,
    get_stats_task_count,
)
from cleansheet.sinks.tables import Table
from cleansheet.sinks.target import Destination, Target
from cleansheet.sources.extract import Extract, Source

MATCH_SUMMARIES = "MatchSummaries"
MATCH_VIEW = "MatchDenormalizedView"


def publish_match_view(
    spark: SparkSession, source: Source, target: Destination = None
) -> DataFrame:
    """Publish a denormalised match view with both team names, the outcome and aggregated player stats.

    The view reads a materialised summary table, so queries don't have to re-aggregate the stats.
    """
    extract = Extract(spark, source)
    stats = extract.stats.filter("match_id IS NOT NULL")
    n_tasks = get_stats_task_count(extract)
    match_totals = (
        SkewPartitioner.of(stats, ["match_id"], n_tasks)
        .deal(stats)
        .groupBy("match_id", "player_id")
        .agg(*aliased_columns(goals=total("goals")))
        .groupBy("match_id", "goals")
        .agg(
            *aliased_columns(
                players="count(player_id)",
                booked="sum(goals)",
                lowest_id="min(player_id)",
            )
        )
        .groupBy("match_id")
        .agg(
            *aliased_columns(
                player_count="sum(players)",
                booked_goals="sum(booked)",
                top_scorer_id="max_by(lowest_id, goals) FILTER (WHERE goals > 0 AND lowest_id IS NOT NULL)",
            )
        )
    )
    matches = matches_with_known_teams(
        extract, extract.teams.selectExpr("team_id", "team_name AS team")
    ).selectExpr(
        "match_id", "match_date", "home_team", "away_team", f"{OUTCOME} AS outcome"
    )
    summaries = (
        SkewPartitioner(["match_id"], n_tasks)
        .lookup(matches, match_totals)
        .fillna(0, ["player_count", "booked_goals"])
    )
    target = Target.of(spark, target)
    Table(target, MATCH_SUMMARIES).replace(summaries)
    target.create_view(
        MATCH_VIEW, f"SELECT * FROM {target.catalog_name(MATCH_SUMMARIES)}"
    )
    return target.read(MATCH_VIEW)


def head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-time record of every pair of teams that have played each other. ``team_a`` has the lower id.

    Home and away matches are both counted. Matches missing either score are excluded.
    """
    return (
        unpivot_matches_by_team(Extract(spark, source).fixtures.filter(HAS_SCORES))
        .filter("team_id < opponent_id")
        .groupBy(*aliased_columns(team_a="team_id", team_b="opponent_id"))
        .agg(
            *aliased_columns(
                meetings="count(*)",
                a_wins="count_if(scored > conceded)",
                b_wins="count_if(scored < conceded)",
                draws="count_if(scored = conceded)",
                a_goals="sum(scored)",
                b_goals="sum(conceded)",
                last_meeting="max(match_date)",
            )
        )
    )


def referee_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate yellow and red cards by referee, normalising case and whitespace in referee names.

    Returns:
        One row per referee. ``cards_per_match`` is averaged over matches that have stats, so missing
        data doesn't understate a referee's card rate.
    """
    extract = Extract(spark, source)
    card_totals = extract.stats.groupBy("match_id").agg(
        *aliased_columns(
            yellow_cards=total("yellow_cards"), red_cards=total(CAPPED_RED_CARDS)
        )
    )
    return (
        extract.fixtures.selectExpr(
            "match_id", f"{normalise_name('referee')} AS referee"
        )
        .filter("referee != ''")
        .join(card_totals, "match_id", "left")
        .groupBy("referee")
        .agg(
            *aliased_columns(
                match_count="count(*)",
                matches_with_stats="count(red_cards)",
                **sum_columns("yellow_cards", "red_cards"),
            )
        )
        .selectExpr(
            "*",
            "try_divide(yellow_cards + red_cards, matches_with_stats) AS cards_per_match",
        )
    )
