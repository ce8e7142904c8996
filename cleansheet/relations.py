"""Selections and joins shared by audits, reports and models."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from cleansheet.football import MATCHES, PLAYERS, TEAMS, TRANSFERS
from cleansheet.functions.measures import is_regular_player, sum_columns
from cleansheet.functions.sql import aliased_columns, text_literal
from cleansheet.functions.text import normalise_country
from cleansheet.operators.skew import (
    SkewPartitioner,
    fits_broadcast,
    lookup,
    get_task_count,
)
from cleansheet.runtime import union_all
from cleansheet.sources.extract import Extract
from cleansheet.specs import TableSpec

MATCH_ORDER = ("match_date", "match_id")
TRANSFER_ORDER = ("transfer_date", "transfer_id")

HAS_SCORES = "home_score IS NOT NULL AND away_score IS NOT NULL"
OUTCOME = """CASE WHEN home_score > away_score THEN 'home'
                  WHEN home_score < away_score THEN 'away'
                  WHEN home_score = away_score THEN 'draw' END"""


def career_totals(extract: Extract) -> DataFrame:
    """Sum the stats by player id. ``most_goals`` is the player's highest goal count in a single row."""
    measures = aliased_columns(
        **sum_columns("goals", "assists", "yellow_cards", "minutes_played"),
        most_goals="max(goals)",
    )
    return extract.stats.groupBy("player_id").agg(*measures)


def regular_players(extract: Extract) -> DataFrame:
    """Return players who have played more than 300 minutes, with their career totals."""
    return extract.players.join(
        career_totals(extract).filter(is_regular_player("minutes_played")), "player_id"
    )


def get_stats_task_count(extract: Extract) -> int:
    """Return the task count needed to bound the number of stats rows per task."""
    return get_task_count(extract.stats.sparkSession, extract.stats.count())


def dated_stats(extract: Extract, n_tasks: int | None = None) -> DataFrame:
    """Return stats rows that have a player id and a dated match between two teams, adding ``match_date``.

    Rows are repartitioned by match across ``n_tasks`` tasks, by default :func:`get_stats_task_count`. The shuffle is
    skipped if the task count is within the default parallelism and the dates can be broadcast.
    """
    match_dates = extract.fixtures.select("match_id", "match_date").dropna()
    stats = extract.stats.filter("player_id IS NOT NULL AND match_id IS NOT NULL")
    n_tasks = n_tasks or get_stats_task_count(extract)
    if (
        n_tasks <= stats.sparkSession.sparkContext.defaultParallelism
        and fits_broadcast(match_dates)
    ):
        return lookup(stats, match_dates, "match_id", "inner")
    return SkewPartitioner.of(stats, ["match_id"], n_tasks).lookup(
        stats, match_dates, "inner"
    )


def team_countries(extract: Extract) -> DataFrame:
    """Return each ``team_id`` with its ``country`` normalised for comparison."""
    return extract.teams.selectExpr(
        "team_id", f"{normalise_country('country')} AS country"
    )


def players_with_country(extract: Extract, how: str) -> DataFrame:
    """Join players to their team's ``country``. An ``inner`` join drops players of unknown teams."""
    return lookup(
        extract.players,
        team_countries(extract),
        "team_id",
        how,
        skew_of=extract.raw(PLAYERS),
    )


def matches_with_known_teams(
    extract: Extract, teams: DataFrame | None = None
) -> DataFrame:
    """Return matches between two different known teams. Columns of ``teams`` are added as ``home_*`` and ``away_*``."""
    teams = extract.ids(TEAMS) if teams is None else teams
    return _join_team_pair(
        teams, extract.fixtures, ("home", "away"), extract.raw(MATCHES)
    )


def transfers_with_known_teams(
    extract: Extract, teams: DataFrame | None = None
) -> DataFrame:
    """Return transfers between two different known teams. Columns of ``teams`` are added as ``from_*`` and ``to_*``."""
    teams = extract.ids(TEAMS) if teams is None else teams
    return _join_team_pair(teams, extract.moves, ("from", "to"), extract.raw(TRANSFERS))


def transfers_by_day(extract: Extract) -> DataFrame:
    """Aggregate transfers by player and ``day``, keeping the first team ``left`` and the last team ``joined``.

    Each player has at most one row per date, however many transfers they have, so window functions
    over the result need no skew handling.
    """
    return (
        extract.moves.filter("player_id IS NOT NULL AND transfer_date IS NOT NULL")
        .groupBy("player_id", *aliased_columns(day="transfer_date"))
        .agg(
            *aliased_columns(
                left="min_by(from_team_id, transfer_id)",
                joined="max_by(to_team_id, transfer_id)",
            )
        )
    )


def unpivot_matches_by_team(matches: DataFrame) -> DataFrame:
    """Unpivot each match into one row per ``team_id``, with its ``opponent_id`` and goals ``scored`` and ``conceded``."""
    return matches.selectExpr(
        *MATCH_ORDER,
        """stack(2, home_team_id, away_team_id, home_score, away_score,
                    away_team_id, home_team_id, away_score, home_score) AS (team_id, opponent_id, scored, conceded)""",
    )


def union_table_reports(
    specs: Iterable[TableSpec], build_report: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Build a report for each table and union the results, with ``table_name`` as the first column."""
    return union_all(
        build_report(spec).selectExpr(f"{text_literal(spec.name)} AS table_name", "*")
        for spec in specs
    )


def _join_team_pair(
    teams: DataFrame, df: DataFrame, prefixes: tuple[str, str], raw_df: DataFrame
) -> DataFrame:
    for prefix in prefixes:
        prefixed_teams = teams.toDF(*(f"{prefix}_{column}" for column in teams.columns))
        df = lookup(df, prefixed_teams, f"{prefix}_team_id", "inner", skew_of=raw_df)
    return df
