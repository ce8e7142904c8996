"""Estimate player market values from age, position, performance and team."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from cleansheet.clock import resolve_run_time
from cleansheet.football import MATCH_MINUTES
from cleansheet.functions.dates import calendar_age
from cleansheet.functions.sql import date_literal, aliased_columns
from cleansheet.operators.skew import lookup
from cleansheet.relations import career_totals
from cleansheet.runtime import stage
from cleansheet.sources.extract import Extract, Source

_PLAUSIBLE_AGES = (14, 45)
_PEAK_AGE = 26

# Smoothing priors: goalless minutes added to each player's rates, and average players added to each team's premium.
_PRIOR_MINUTES = 450
_PRIOR_PLAYERS = 10


def market_value_model(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Train a market value model and estimate values for all players, including those without one.

    A ridge regression predicts the log value, then a per-team premium is added from the residuals of
    that team's training players. Players born in November or December form a holdout set, so that the
    estimates can be evaluated on unseen data.
    """
    extract = Extract(spark, source)
    has_valid_value = "market_value > 0 AND market_value < double('inf')"
    role_expr = f"""CASE WHEN ({has_valid_value}) IS NOT TRUE THEN 'unvalued'
                    WHEN month(date_of_birth) >= 11 THEN 'held_out'
                    ELSE 'train' END"""
    features = _build_features(as_of)
    players = stage(
        extract.players.join(career_totals(extract), "player_id", "left").select(
            "player_id",
            "team_id",
            "field_position",
            *aliased_columns(
                data_role=role_expr,
                market_value=f"if({has_valid_value}, market_value, NULL)",
                **features,
            ),
        )
    )
    training = players.filter("data_role = 'train'").selectExpr(
        "*", "ln(market_value) AS label"
    )
    min_label, max_label = training.selectExpr(
        "coalesce(min(label), 0)", "coalesce(max(label), 0)"
    ).first()
    if min_label == max_label:
        return players.selectExpr(
            "player_id",
            "data_role",
            "market_value",
            f"exp({min_label!r}D) AS estimated_value",
        )

    model = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["field_position"], outputCol="position", numFeatures=61
            ),
            VectorAssembler(inputCols=[*features, "position"], outputCol="features"),
            LinearRegression(regParam=0.001, solver="normal"),
        ]
    ).fit(training)
    team_premiums = (
        model.transform(training)
        .groupBy("team_id")
        .agg(
            *aliased_columns(
                premium=f"sum(label - prediction) / (count(*) + {_PRIOR_PLAYERS})"
            )
        )
    )
    # Clip estimates to the training range. Rounding to six decimals hides floating-point noise from summation order.
    log_value = f"least(greatest(prediction + coalesce(premium, 0), {min_label!r}D), {max_label!r}D)"
    return lookup(
        model.transform(players), team_premiums, "team_id", skew_of=players
    ).selectExpr(
        "player_id",
        "data_role",
        "market_value",
        f"exp(round({log_value}, 6)) AS estimated_value",
    )


def _build_features(as_of: datetime) -> dict[str, str]:
    """Build feature expressions that are finite for every player. ``greatest`` also maps nulls from missing stats to 0."""
    age = calendar_age("date_of_birth", date_literal(resolve_run_time(as_of)))
    has_valid_age = f"{age} BETWEEN {_PLAUSIBLE_AGES[0]} AND {_PLAUSIBLE_AGES[1]}"
    years_from_peak = f"if({has_valid_age}, {age} - {_PEAK_AGE}, 0)"
    smoothed_matches = (
        f"((greatest(minutes_played, 0) + {_PRIOR_MINUTES}) / {MATCH_MINUTES})"
    )
    features = {
        "lacks_age": f"if({has_valid_age}, 0, 1)",
        "from_peak": years_from_peak,
        "from_peak_squared": f"pow({years_from_peak}, 2)",
        "years_past_peak": f"greatest({years_from_peak}, 0)",
        "inexperience": f"{_PRIOR_MINUTES / MATCH_MINUTES}D / {smoothed_matches}",
    }
    for measure in ("goals", "assists"):
        rate = f"least(greatest({measure}, 0) / {smoothed_matches}, 2)"
        features |= {f"{measure}_rate": rate, f"{measure}_rate_root": f"sqrt({rate})"}
    return features
