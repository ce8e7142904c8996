"""Reports on squads and team results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cleansheet.clock import resolve_run_time
from cleansheet.football import MATCHES, PRIME_AGE_FROM, PRIME_AGE_TO
from cleansheet.functions.dates import calendar_age, season_start_year
from cleansheet.functions.measures import (
    is_hat_trick,
    is_prime_age,
    is_regular_player,
    total,
    sum_columns,
)
from cleansheet.functions.sql import date_literal, aliased_columns, timestamp_literal
from cleansheet.operators.ordered import (
    with_window_columns,
    position,
    lag,
    running_sum,
    with_rank,
)
from cleansheet.relations import (
    HAS_SCORES,
    MATCH_ORDER,
    unpivot_matches_by_team,
    career_totals,
    matches_with_known_teams,
    players_with_country,
    team_countries,
)
from cleansheet.runtime import stage
from cleansheet.sources.extract import Extract, Source

POINTS_PER_WIN = 3
POINTS_PER_DRAW = 1
RECENT_RESULTS = 5


def squad_summary(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Summarise each team's current squad: size, prime-age players, regulars, expired contracts, goals and value.

    Goals and minutes are the players' career totals. Teams without players are included with zero
    counts.
    """
    extract = Extract(spark, source)
    count_exprs = {
        "squad_size": "count(*)",
        "aged_25_to_30": f"count_if({is_prime_age('date_of_birth', date_literal(resolve_run_time(as_of)))})",
        "regulars": f"count_if({is_regular_player('minutes_played')})",
        "expired_contracts": f"count_if(contract_until < {timestamp_literal(resolve_run_time(as_of))})",
        "total_goals": total("goals"),
    }
    squads_df = (
        extract.players.join(career_totals(extract), "player_id", "left")
        .groupBy("team_id")
        .agg(*aliased_columns(**count_exprs, squad_value="sum(market_value)"))
    )
    return (
        extract.teams.select("team_id", "team_name")
        .join(squads_df, "team_id", "left")
        .fillna(0, list(count_exprs))
    )


def country_age_rollup(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate player counts, goals and minutes by country and age band, with country subtotals and a grand total.

    The country comes from the player's current team, so players with no matching team are excluded.

    Returns:
        Rows at three aggregation levels, identified by ``grain``. Each level sums to the same totals.
    """
    extract = Extract(spark, source)
    age_expr = calendar_age("date_of_birth", date_literal(resolve_run_time(as_of)))
    age_band_expr = f"""CASE WHEN date_of_birth IS NULL THEN 'unknown'
                        WHEN {age_expr} < {PRIME_AGE_FROM} THEN 'under_{PRIME_AGE_FROM}'
                        WHEN {age_expr} > {PRIME_AGE_TO} THEN 'over_{PRIME_AGE_TO}'
                        ELSE '{PRIME_AGE_FROM}_to_{PRIME_AGE_TO}' END"""
    measures = {
        "player_count": "count(*)",
        **sum_columns("goals", "minutes_played"),
        "hat_trick_players": f"count_if({is_hat_trick('most_goals')})",
    }
    age_bands_df = (
        players_with_country(extract, "inner")
        .join(career_totals(extract), "player_id", "left")
        .groupBy("country", *aliased_columns(band=age_band_expr))
        .agg(*aliased_columns(**measures))
    )
    # Aggregate the grand total separately because a rollup returns no total row for empty input.
    rollup_aggs = aliased_columns(**sum_columns(*measures))
    grains_df = age_bands_df.selectExpr(
        "*", "stack(2, 'band', band, 'country', NULL) AS (grain, age_band)"
    )
    grand_total_df = age_bands_df.agg(
        *aliased_columns(
            grain="'total'", country="string(NULL)", age_band="string(NULL)"
        ),
        *rollup_aggs,
    )
    return (
        grains_df.groupBy("grain", "country", "age_band")
        .agg(*rollup_aggs)
        .unionByName(grand_total_df)
    )


def season_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's season record and its rank within its country.

    Teams are ranked by points, then goal difference, then goals scored. Teams tied on all three share a rank.
    """
    extract = Extract(spark, source)
    measures = {
        "played": "count(*)",
        "won": "count_if(scored > conceded)",
        "drawn": "count_if(scored = conceded)",
        "lost": "count_if(scored < conceded)",
        "goals_for": "sum(scored)",
        "goals_against": "sum(conceded)",
    }
    season_totals_df = (
        unpivot_matches_by_team(
            matches_with_known_teams(extract).filter(
                f"match_date IS NOT NULL AND {HAS_SCORES}"
            )
        )
        .groupBy("team_id", *aliased_columns(season=season_start_year("match_date")))
        .agg(*aliased_columns(**measures))
        .join(team_countries(extract), "team_id")
        .selectExpr(
            "team_id",
            "season",
            "country",
            *measures,
            f"{POINTS_PER_WIN} * won + {POINTS_PER_DRAW} * drawn AS points",
            "goals_for - goals_against AS difference",
        )
    )
    ranked_df = with_rank(
        stage(season_totals_df),
        ["season", "country"],
        ["points", "difference", "goals_for"],
        "place",
    )
    return ranked_df.drop("difference")


def unbeaten_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find each team's longest unbeaten run (the earliest if tied), current unbeaten run and last five results.

    Runs can span seasons. Only matches with a date and both scores are included.

    Returns:
        One row per team. ``recent_form`` encodes the latest results as W, D and L, oldest first.
    """
    extract = Extract(spark, source)
    results_df = unpivot_matches_by_team(
        extract.fixtures.filter(f"match_date IS NOT NULL AND {HAS_SCORES}")
    ).selectExpr(
        "team_id",
        *MATCH_ORDER,
        "CASE WHEN scored > conceded THEN 'W' WHEN scored = conceded THEN 'D' ELSE 'L' END AS result",
    )
    lag_columns = {
        f"result_{offset}": lag("result", offset)
        for offset in range(RECENT_RESULTS - 1, 0, -1)
    }
    # Gaps and islands: group by cumulative loss count. Each group includes the loss that ended the previous run.
    runs_df = (
        with_window_columns(
            results_df,
            ["team_id"],
            MATCH_ORDER,
            skew_of=unpivot_matches_by_team(extract.raw(MATCHES)),
            losses=running_sum("if(result = 'L', 1, 0)"),
            match_no=position(),
            **lag_columns,
        )
        .groupBy("team_id", "losses")
        .agg(
            *aliased_columns(
                matches="count_if(result != 'L')",
                first_day="min(if(result != 'L', match_date, NULL))",
                last_day="max(if(result != 'L', match_date, NULL))",
                form=f"max_by(concat_ws('', {', '.join(lag_columns)}, result), match_no)",
            )
        )
    )
    return runs_df.groupBy("team_id").agg(
        *aliased_columns(
            longest_run="max(matches)",
            run_start="max_by(first_day, struct(matches, -losses))",
            run_end="max_by(last_day, struct(matches, -losses))",
            current_run="max_by(matches, losses)",
            recent_form="max_by(form, losses)",
        )
    )
