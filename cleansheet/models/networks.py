"""Graph models with teams as nodes and matches or transfers as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleansheet.football import TEAMS
from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.components import connected_components
from cleansheet.operators.linear import pagerank, solve_symmetric
from cleansheet.relations import (
    HAS_SCORES,
    unpivot_matches_by_team,
    matches_with_known_teams,
    transfers_with_known_teams,
)
from cleansheet.runtime import stage
from cleansheet.sources.extract import Extract, Source


def league_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Infer competitions, which the source data does not record, as connected components of the match graph.

    Returns:
        One row per team, with the lowest team id in its component as ``group_id``. A team without matches
        forms its own group.
    """
    extract = Extract(spark, source)
    components = connected_components(
        matches_with_known_teams(extract).select("home_team_id", "away_team_id")
    )
    return (
        extract.ids(TEAMS)
        .join(components.withColumnRenamed("node", "team_id"), "team_id", "left")
        .selectExpr(
            "team_id",
            "coalesce(group_id, team_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def transfer_pagerank(spark: SparkSession, source: Source) -> DataFrame:
    """Score teams by transfer market attractiveness, giving more weight to signings from high-scoring teams.

    The score is PageRank over the transfer graph, scaled to a mean of 1.
    """
    extract = Extract(spark, source)
    edges = stage(
        transfers_with_known_teams(extract)
        .groupBy(*aliased_columns(source="from_team_id", destination="to_team_id"))
        .agg(*aliased_columns(weight="count(*)"))
    )
    transfer_counts = (
        edges.selectExpr(
            "stack(2, destination, weight, 0L, source, 0L, weight) AS (node, arrivals, departures)"
        )
        .groupBy("node")
        .agg(*aliased_columns(arrivals="sum(arrivals)", departures="sum(departures)"))
    )
    return (
        pagerank(extract.ids(TEAMS).toDF("node"), edges)
        .join(transfer_counts.hint("shuffle_hash"), "node", "left")
        .selectExpr("node AS team_id", "arrivals", "departures", "score")
        .fillna(0, ["arrivals", "departures"])
    )


def team_strength_ratings(
    spark: SparkSession, source: Source, tolerance: float = 0.004
) -> DataFrame:
    """Rate teams by results adjusted for the strength of their opponents.

    Solves the Colley system: for every team, ``(2 + played) * rating`` equals ``1 + (won - lost) / 2``
    plus the sum of the opponent's rating in each match. Each rating is guaranteed to be within the
    relative ``tolerance`` of the exact solution.
    """
    extract = Extract(spark, source)
    head_to_head = stage(
        unpivot_matches_by_team(matches_with_known_teams(extract).filter(HAS_SCORES))
        .groupBy("team_id", "opponent_id")
        .agg(
            *aliased_columns(
                played="count(*)",
                won="count_if(scored > conceded)",
                lost="count_if(scored < conceded)",
            )
        )
    )
    team_totals = head_to_head.groupBy("team_id").agg(
        *aliased_columns(played="sum(played)", won="sum(won)", lost="sum(lost)")
    )
    team_records = extract.ids(TEAMS).join(team_totals, "team_id", "left").fillna(0)
    ratings = solve_symmetric(
        team_records.selectExpr(
            "team_id AS node",
            "2 + played AS diagonal",
            "1 + (won - lost) / 2 AS target",
        ),
        head_to_head.filter("team_id < opponent_id").selectExpr(
            "team_id AS a", "opponent_id AS b", "-played AS weight"
        ),
        tolerance,
    )
    return team_records.join(ratings.toDF("team_id", "rating"), "team_id")
