"""Reports on players' career histories across teams."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cleansheet.clock import resolve_run_time
from cleansheet.football import TRANSFERS
from cleansheet.functions.measures import sum_columns
from cleansheet.functions.sql import date_literal, aliased_columns
from cleansheet.operators.ordered import lead, with_window_columns, position
from cleansheet.operators.skew import SkewPartitioner
from cleansheet.relations import (
    MATCH_ORDER,
    TRANSFER_ORDER,
    dated_stats,
    transfers_with_known_teams,
    transfers_by_day,
    players_with_country,
    get_stats_task_count,
    team_countries,
)
from cleansheet.sources.extract import Extract, Source


def player_country_history(spark: SparkSession, source: Source) -> DataFrame:
    """Report each player's current country and arrivals by country, generalising the view's French and German columns.

    Returns:
        One row per player and country that they play in now or were ever transferred to, with the number
        of ``arrivals`` and the first and last arrival dates.
    """
    extract = Extract(spark, source)
    arrivals = transfers_with_known_teams(extract, team_countries(extract)).selectExpr(
        "player_id", "to_country AS country", "0 AS plays_there", "transfer_date"
    )
    current_countries = players_with_country(extract, "inner").selectExpr(
        "player_id",
        "country",
        "1 AS plays_there",
        "CAST(NULL AS DATE) AS transfer_date",
    )
    return (
        arrivals.unionByName(current_countries)
        .filter("country IS NOT NULL")
        .groupBy("player_id", "country")
        .agg(
            *aliased_columns(
                plays_there="max(plays_there)",
                arrivals="count_if(plays_there = 0)",
                first_joined="min(transfer_date)",
                last_joined="max(transfer_date)",
            )
        )
        .join(extract.players, "player_id", "left_semi")
    )


def player_team_spells(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Derive each player's consecutive team spells from the transfer history. The last spell runs to ``as_of``.

    Each dated transfer starts a spell, and the player's next transfer ends it. Same-day transfers are
    ordered by id.
    """
    extract = Extract(spark, source)
    spells = with_window_columns(
        extract.moves.select("player_id", *TRANSFER_ORDER, "to_team_id").dropna(),
        ["player_id"],
        TRANSFER_ORDER,
        skew_of=extract.raw(TRANSFERS),
        spell_no=position(),
        left_on=lead("transfer_date"),
    )
    return spells.selectExpr(
        "player_id",
        "CAST(spell_no AS INT) AS spell_no",
        "to_team_id AS team_id",
        "transfer_date AS joined_on",
        "left_on",
        f"greatest(datediff(coalesce(left_on, {date_literal(resolve_run_time(as_of))}), transfer_date), 0) AS spell_days",
    )


def player_totals_by_club(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each player's stats by the team they belonged to as of the match date.

    That team is the destination of their latest transfer on or before the date, falling back to the origin of
    their first transfer, then to their current team. Match days and transfer days are unioned into one
    timeline per player, which avoids a range join between appearances and transfers.
    """
    extract = Extract(spark, source)
    measures = sum_columns("goals", "assists", "minutes_played")
    partitioner = SkewPartitioner(["player_id"], get_stats_task_count(extract))
    daily_stats = (
        dated_stats(extract, partitioner.tasks)
        .groupBy("player_id", *MATCH_ORDER)
        .agg(*aliased_columns(**measures))
        .groupBy("player_id", *aliased_columns(day="match_date"))
        .agg(*aliased_columns(appearances="count(*)", **measures))
    )
    player_window = "PARTITION BY player_id ORDER BY day"
    club_expr = f"""coalesce(
        last(joined) IGNORE NULLS OVER ({player_window}),
        first(left) IGNORE NULLS OVER ({player_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"""
    club_totals = (
        partitioner.deal(
            daily_stats.unionByName(transfers_by_day(extract), allowMissingColumns=True)
        )
        .selectExpr("*", f"{club_expr} AS club")
        .filter("appearances IS NOT NULL")
        .groupBy("player_id", "club")
        .agg(
            *aliased_columns(
                appearances="sum(appearances)",
                **measures,
                first_match="min(day)",
                last_match="max(day)",
            )
        )
    )
    return partitioner.lookup(
        club_totals, extract.players.select("player_id", "team_id"), "inner"
    ).selectExpr(
        "player_id",
        "coalesce(club, team_id) AS team_id",
        "appearances",
        *measures,
        "first_match",
        "last_match",
    )
