"""Detect stats rows that pass rule-based validation but look like data entry errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleansheet.football import MATCH_MINUTES, STATS
from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.dedup import keep_last
from cleansheet.operators.ordered import with_rank
from cleansheet.operators.skew import lookup
from cleansheet.runtime import run_concurrently, stage
from cleansheet.sources.extract import Extract, Source

COUNTS = ("goals", "assists", "yellow_cards")
MEASURES = (*COUNTS, "red_cards", "minutes_played")

IMPOSSIBLE_SCORE = 30
"""Anomaly score for the impossible value -1. Each further order of magnitude adds 1."""

# Weight, in appearances, of the position mean used as the prior for a player's baseline.
_PRIOR_APPEARANCES = 10
_MIN_MEAN = 0.002
# Added to the anomaly score when a player has more goals or assists than either team scored in the match.
_CONTRADICTS_SCORE = 4
# Quantile that bounds the normal range of minutes played. Twice that bound gets the anomaly score below.
_USUAL_QUANTILE = 0.99
_DOUBLED_MINUTES = 10
_MINUTES_PER_DAY = 24 * 60

_STATS_COLUMNS = ("stat_id", "player_id", "match_id", "field_position", *MEASURES)

# Negative log10 of the Poisson probability of a count, using Stirling's approximation.
_POISSON_SURPRISAL = (
    "(usual - value + value * ln(value / usual) + ln(2 * pi() * value) / 2) / ln(10)"
)
_SURPRISAL = f"""
    CASE WHEN value < 0 THEN {IMPOSSIBLE_SCORE} + log10(-double(value))
         WHEN suspect_column = 'red_cards' THEN 0
         WHEN suspect_column = 'minutes_played' THEN {_DOUBLED_MINUTES} * (value - most) / most
         ELSE if(value > usual, {_POISSON_SURPRISAL}, 0) + if(value > most, {_CONTRADICTS_SCORE}, 0) END"""


def suspicious_stat_rows(
    spark: SparkSession, source: Source, min_surprise: float = 5.0
) -> DataFrame:
    """Rank stats rows that pass validation but are outliers for the player and position.

    A row's anomaly score, ``surprise``, is that of its least likely value, on a log10 scale: 5 means
    one in 100,000. Goals, assists and yellow cards are modelled as Poisson counts around the player's
    leave-one-out mean, shrunk towards the position mean. Minutes are scored by how far they exceed
    the normal range. Negative values are treated as impossible, and zeros are never flagged.

    Returns:
        One row per distinct stats row scoring at least ``min_surprise``, with its number of ``copies``, the
        ``suspect_column``, that column's ``usual_value``, and its ``suspicion_rank``. Ties share a rank.
    """
    suspect_values = (
        _unpivot_with_baselines(Extract(spark, source))
        .selectExpr("*", f"{_SURPRISAL} AS surprise")
        .filter(f"surprise >= {min_surprise}")
        .groupBy(
            *_STATS_COLUMNS,
            "suspect_column",
            *aliased_columns(usual_value="usual"),
            "surprise",
        )
        .agg(*aliased_columns(copies="count(*)"))
    )
    suspect_rows = stage(
        keep_last(suspect_values, _STATS_COLUMNS, "struct(surprise, suspect_column)")
    )
    return with_rank(
        suspect_rows.selectExpr("*", "0 AS _all"),
        ["_all"],
        ["surprise"],
        "suspicion_rank",
    ).drop("_all")


def _unpivot_with_baselines(extract: Extract) -> DataFrame:
    """Unpivot stats to one row per non-zero ``value``, with its baseline (``usual``) and plausible maximum (``most``)."""
    stats = extract.stats
    valid_stats, baselines, (median_minutes, max_minutes) = run_concurrently(
        stats.sparkSession,
        [
            lambda: extract.cleaning().table(STATS).kept(),
            lambda: _compute_player_baselines(extract),
            lambda: _compute_minutes_baseline(stats),
        ],
    )
    match_scores = extract.matches.selectExpr(
        "match_id",
        "double(if(home_score >= 0 AND away_score >= 0, greatest(home_score, away_score), NULL)) AS score",
    )
    # Most appearances have zero counts and normal minutes, so filter them out before the joins.
    has_counts = " OR ".join(f"{column} != 0" for column in COUNTS)
    candidates = valid_stats.filter(
        f"{has_counts} OR red_cards < 0 OR minutes_played NOT BETWEEN 0 AND {max_minutes}"
    )
    with_scores = lookup(candidates, match_scores, "match_id", skew_of=stats)
    with_baselines = lookup(
        with_scores, baselines, "player_id", null_safe=True, skew_of=stats
    )

    unpivot_expr = f"""stack(5,
        'goals', goals, {_leave_one_out_mean("goals")}, score,
        'assists', assists, {_leave_one_out_mean("assists")}, score,
        'yellow_cards', yellow_cards, {_leave_one_out_mean("yellow_cards")}, NULL,
        'red_cards', red_cards, 0D, NULL,
        'minutes_played', minutes_played, double({median_minutes}), double({max_minutes})
    ) AS (suspect_column, value, usual, most)"""
    return with_baselines.selectExpr(*_STATS_COLUMNS, unpivot_expr).filter("value != 0")


def _compute_minutes_baseline(stats: DataFrame) -> tuple[float, float]:
    """Return the median minutes played and the upper bound of the normal range, using a bounded-size histogram."""
    histogram = (
        stats.filter(f"minutes_played BETWEEN 1 AND {_MINUTES_PER_DAY}")
        .groupBy("minutes_played")
        .count()
    )
    (quantiles,) = histogram.selectExpr(
        f"percentile(minutes_played, array(0.5, {_USUAL_QUANTILE}), count)"
    ).first()
    return tuple(quantiles or (MATCH_MINUTES, MATCH_MINUTES))


def _compute_player_baselines(extract: Extract) -> DataFrame:
    """Compute each count column's sum, valid row count and position mean per player id in the stats, including null.

    Players with an unknown position fall back to the overall mean.
    """
    player_aggs = {f"{column}_sum": f"sum(greatest({column}, 0))" for column in COUNTS}
    player_aggs |= {f"{column}_rows": f"count_if({column} >= 0)" for column in COUNTS}
    positions = extract.players.select("player_id", "field_position")
    players = stage(
        extract.stats.groupBy("player_id")
        .agg(*aliased_columns(**player_aggs))
        .join(positions, "player_id", "left")
    )

    mean_aggs = {
        f"{column}_norm": f"try_divide(sum({column}_sum), sum({column}_rows))"
        for column in COUNTS
    }
    by_position = players.rollup("field_position").agg(
        *aliased_columns(**mean_aggs, is_overall="grouping_id() != 0")
    )
    by_position = by_position.filter("is_overall OR field_position IS NOT NULL").drop(
        "is_overall"
    )
    return stage(lookup(players, by_position, "field_position", null_safe=True))


def _leave_one_out_mean(column: str) -> str:
    smoothed_sum = (
        f"{column}_sum - greatest({column}, 0) + {_PRIOR_APPEARANCES} * {column}_norm"
    )
    smoothed_count = f"{column}_rows - if({column} >= 0, 1, 0) + {_PRIOR_APPEARANCES}"
    return f"greatest(({smoothed_sum}) / ({smoothed_count}), {_MIN_MEAN})"
