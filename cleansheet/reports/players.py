"""Player performance reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cleansheet.clock import resolve_run_time
from cleansheet.functions.dates import SEASON_FIRST_MONTH, season_start_year
from cleansheet.functions.measures import (
    CAPPED_RED_CARDS,
    is_hat_trick,
    is_prime_age,
    per_90_minutes,
    total,
    sum_columns,
)
from cleansheet.functions.sql import date_literal, aliased_columns, timestamp_literal
from cleansheet.operators.ordered import (
    with_window_columns,
    moving_sum,
    position,
    lag,
    running_sum,
    with_rank,
)
from cleansheet.operators.profile import DISTINCT_SKETCH_BITS
from cleansheet.operators.skew import lookup
from cleansheet.relations import (
    MATCH_ORDER,
    career_totals,
    dated_stats,
    players_with_country,
    regular_players,
    get_stats_task_count,
)
from cleansheet.runtime import stage
from cleansheet.sources.extract import Extract, Source

FORM_MATCHES = 5


def player_season_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate appearances, goals, assists, cards and minutes by player and season.

    A season runs from July to June and is identified by its start year. Duplicate stats rows count
    toward the sums but not toward appearances. Red cards are capped the same way as during a load.
    """
    measures = sum_columns(
        "goals", "assists", "yellow_cards", "red_cards", "minutes_played"
    )
    return (
        dated_stats(Extract(spark, source))
        .groupBy("player_id", *MATCH_ORDER)
        .agg(*aliased_columns(**measures | {"red_cards": total(CAPPED_RED_CARDS)}))
        .groupBy("player_id", *aliased_columns(season=season_start_year("match_date")))
        .agg(*aliased_columns(appearances="count(*)", **measures))
        .selectExpr("*", f"{per_90_minutes('goals', 'minutes_played')} AS goals_per_90")
    )


def player_rolling_form(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each player's rolling five-match totals, cumulative career goals and rest days.

    Matches are sorted by match date, so late-arriving rows are ordered correctly.

    Returns:
        One row per player and match, excluding matches without a date.
    """
    extract = Extract(spark, source)
    num_tasks = get_stats_task_count(extract)
    appearances_df = (
        dated_stats(extract, num_tasks)
        .groupBy("player_id", "match_id", "match_date")
        .agg(*aliased_columns(**sum_columns("goals", "minutes_played")))
    )
    form_df = with_window_columns(
        appearances_df,
        ["player_id"],
        MATCH_ORDER,
        skew_of=extract.stats,
        tasks=num_tasks,
        goals_last_5=moving_sum("goals", FORM_MATCHES),
        minutes_last_5=moving_sum("minutes_played", FORM_MATCHES),
        career_goals=running_sum("goals"),
        previous_date=lag("match_date"),
    )
    return form_df.selectExpr(
        "*", "datediff(match_date, previous_date) AS rest_days"
    ).drop("previous_date")


def hat_trick_matches(spark: SparkSession, source: Source) -> DataFrame:
    """List the matches that set the view's hat-trick flag, numbered chronologically per player.

    As with the flag, a single stats row must contain at least three goals. Null match dates sort last.
    """
    extract = Extract(spark, source)
    hat_tricks_df = extract.stats.filter(is_hat_trick("goals"))
    matches_df = extract.matches.filter(
        "(home_team_id = away_team_id) IS NOT TRUE"
    ).select(*MATCH_ORDER)
    max_goals_df = (
        lookup(hat_tricks_df, matches_df, "match_id", "inner")
        .groupBy("player_id", *MATCH_ORDER)
        .agg(*aliased_columns(goals="max(goals)"))
    )
    nulls_last_order = ["match_date IS NULL", *MATCH_ORDER]
    numbered_df = with_window_columns(
        max_goals_df,
        ["player_id"],
        nulls_last_order,
        skew_of=hat_tricks_df,
        hat_trick_no=position(),
    )
    player_names_df = extract.players.select("player_id", "player_name")
    return lookup(
        numbered_df, player_names_df, "player_id", "inner", skew_of=hat_tricks_df
    ).select(
        "player_id", "match_id", "player_name", "match_date", "goals", "hat_trick_no"
    )


def top_scorers_by_country(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Rank scorers within their current team's country by goals, then assists. Ties share a rank.

    Totals cover a player's entire career, including matches for teams in other countries.

    Returns:
        The players whose ``place`` is at most ``places``.
    """
    extract = Extract(spark, source)
    # Spark also applies the rank filter before the shuffle, so no task receives all of a country's rows.
    rank_expr = (
        "rank() OVER (PARTITION BY country ORDER BY goals DESC, assists DESC) AS place"
    )
    return (
        players_with_country(extract, "inner")
        .filter("country IS NOT NULL")
        .join(career_totals(extract).filter("goals > 0"), "player_id")
        .selectExpr(
            "player_id",
            "country",
            rank_expr,
            "player_name",
            "goals AS total_goals",
            "assists AS total_assists",
        )
        .filter(f"place <= {places}")
    )


def scouting_shortlist(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Find prime-age regulars whose contracts expire within a year, ranked among all regulars in their position.

    Regulars have played more than 300 minutes. Prime age is 25 to 30.

    Returns:
        One row per shortlisted player. ``position_rank`` is based on ``contributions``, the sum of
        goals and assists.
    """
    run_timestamp = timestamp_literal(resolve_run_time(as_of))
    is_contract_expiring = f"contract_until >= {run_timestamp} AND contract_until < {run_timestamp} + INTERVAL 1 YEAR"
    candidates_df = regular_players(Extract(spark, source)).selectExpr(
        "player_id",
        "player_name",
        "field_position",
        "contract_until",
        "minutes_played",
        "goals + assists AS contributions",
        f"{per_90_minutes('goals + assists', 'minutes_played')} AS contributions_per_90",
        f"{is_prime_age('date_of_birth', date_literal(resolve_run_time(as_of)))} AND {is_contract_expiring} AS is_listed",
    )
    ranked_df = with_rank(
        stage(candidates_df), ["field_position"], ["contributions"], "position_rank"
    )
    return ranked_df.filter("is_listed").drop("is_listed")


def approx_active_players(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct active players per month, per season and overall.

    HyperLogLog sketches are built once at the monthly grain, then merged for the season and overall counts.
    """
    monthly_df = (
        dated_stats(Extract(spark, source))
        .groupBy(*aliased_columns(month="trunc(match_date, 'month')"))
        .agg(
            *aliased_columns(
                stat_rows="count(*)",
                players=f"hll_sketch_agg(player_id, {DISTINCT_SKETCH_BITS})",
            )
        )
    )
    rollup_aggs = aliased_columns(
        stat_rows=total("stat_rows"),
        players_estimate="hll_sketch_estimate(hll_union_agg(players, true))",
    )
    season_start_expr = (
        f"make_date({season_start_year('month')}, {SEASON_FIRST_MONTH}, 1)"
    )
    periods_df = monthly_df.selectExpr(
        "*",
        f"stack(2, 'month', month, 'season', {season_start_expr}) AS (grain, period_start)",
    )
    grand_total_df = monthly_df.agg(
        *aliased_columns(grain="'total'", period_start="CAST(NULL AS DATE)"),
        *rollup_aggs,
    )
    return (
        periods_df.groupBy("grain", "period_start")
        .agg(*rollup_aggs)
        .unionByName(grand_total_df)
    )
