"""Forecast match outcomes from teams' historical results."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.skew import lookup
from cleansheet.relations import MATCH_ORDER, OUTCOME
from cleansheet.runtime import stage
from cleansheet.sources.extract import Extract, Source

OUTCOMES = ("home", "draw", "away")

# Cap on goal margins: larger wins say no more about strength, and clipping limits the impact of typos.
_MAX_MARGIN = 5
# Team strength is smoothed with a prior of this many draws.
_PRIOR_MATCHES = 6
_STEPS_PER_GOAL = 20
_L2_PENALTY = 1.0


def match_outcome_model(
    spark: SparkSession, source: Source, split: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on matches before ``split`` and predict home win, draw and away win probabilities from that date on.

    A team's strength is its mean goal margin shrunk towards zero, or 0 if it has never played. A multinomial
    logistic regression maps the strength difference to probabilities. Training uses leave-one-out strengths
    to avoid target leakage, since a match's own result is not available at prediction time either.
    """
    margin = f"least(greatest(double(home_score) - away_score, -{_MAX_MARGIN}), {_MAX_MARGIN})"
    matches = stage(
        Extract(spark, source)
        .fixtures.filter("match_date IS NOT NULL")
        .selectExpr(
            *MATCH_ORDER,
            "home_team_id",
            "away_team_id",
            f"{OUTCOME} AS outcome",
            f"{margin} AS margin",
        )
    )
    training = matches.filter(f"match_date < DATE'{split}' AND outcome IS NOT NULL")
    team_stats = (
        training.selectExpr(
            "stack(2, home_team_id, margin, away_team_id, -margin) AS (team_id, margin)"
        )
        .groupBy("team_id")
        .agg(
            *aliased_columns(
                margins="sum(margin)", weight=f"count(*) + {_PRIOR_MATCHES}"
            )
        )
    )

    def join_team_stats(df: DataFrame) -> DataFrame:
        for side in ("home", "away"):
            df = lookup(
                df,
                team_stats.toDF(*(f"{side}_{c}" for c in team_stats.columns)),
                f"{side}_team_id",
                skew_of=matches,
            )
        return df

    leave_one_out_diff = "(home_margins - margin) / (home_weight - 1) - (away_margins + margin) / (away_weight - 1)"
    # Safe to collect: the margin cap bounds the differences, giving at most about 1,200 rows for any number of matches.
    counts = (
        join_team_stats(training)
        .groupBy(
            *aliased_columns(step=f"rint(({leave_one_out_diff}) * {_STEPS_PER_GOAL})"),
            "outcome",
        )
        .count()
    )
    coefficients = _fit_outcome_model(sorted(counts.collect()))

    strength_diff = "coalesce(home_margins / home_weight, 0) - coalesce(away_margins / away_weight, 0)"
    exp_logits = {
        outcome: f"exp(least(greatest({intercept!r}D + {slope!r}D * ({strength_diff}), -8), 8))"
        for outcome, (intercept, slope) in zip(OUTCOMES, coefficients.tolist())
    }
    return (
        join_team_stats(matches.filter(f"match_date >= DATE'{split}'"))
        .select("match_id", "outcome", *aliased_columns(**exp_logits))
        .selectExpr(
            "match_id",
            "outcome",
            *(
                f"{outcome} / ({' + '.join(exp_logits)}) AS p_{outcome}"
                for outcome in exp_logits
            ),
        )
    )


def _fit_outcome_model(counts: list[tuple[float, str, int]]) -> np.ndarray:
    """Fit an intercept and a slope per outcome by gradient ascent, using a fixed Hessian bound to prevent overshooting."""
    features = np.array(
        [(1.0, step / _STEPS_PER_GOAL) for step, _, _ in counts]
    ).reshape(-1, 2)
    labels = np.array(
        [[outcome == label for label in OUTCOMES] for _, outcome, _ in counts]
    ).reshape(-1, len(OUTCOMES))
    weighted_features = features * np.array(
        [match_count for _, _, match_count in counts]
    ).reshape(-1, 1)
    preconditioner = np.linalg.inv(
        weighted_features.T @ features / 2 + _L2_PENALTY * np.eye(2)
    )

    coefficients = np.zeros((len(OUTCOMES), 2))
    for _ in range(200):
        logits = features @ coefficients.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        coefficients += (
            (labels - probabilities).T @ weighted_features - _L2_PENALTY * coefficients
        ) @ preconditioner
    return coefficients
