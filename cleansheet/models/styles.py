"""Clustering and similarity search over regular players' goal, assist and yellow card rates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cleansheet.functions.measures import per_90_minutes
from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.neighbours import nearest_neighbours
from cleansheet.relations import regular_players
from cleansheet.runtime import stage
from cleansheet.sources.extract import Extract, Source

RATES = {
    "goals_per_90": per_90_minutes("goals", "minutes_played"),
    "assists_per_90": per_90_minutes("assists", "minutes_played"),
    "yellows_per_90": per_90_minutes("yellow_cards", "minutes_played"),
}

# K-means is rerun with a new seed until the clusters explain this fraction of the variance, for up to _N_STARTS runs.
_EXPLAINED_VARIANCE_RATIO = 0.5
_N_STARTS = 8
_SPREAD_EPSILON = 1e-12


def player_style_clusters(
    spark: SparkSession, source: Source, styles: int = 5
) -> DataFrame:
    """Cluster regular players into playing styles using k-means on their standardised rates.

    Each rate is divided by its standard deviation so that no single feature dominates.

    Returns:
        One row per regular player, with their goals, assists and yellow cards per 90 minutes and their
        ``style``.
    """
    rates = _compute_player_rates(spark, source).drop("field_position")
    player_count, *stddevs = rates.selectExpr(
        "count(*)", *(f"stddev_pop({rate})" for rate in RATES)
    ).first()
    scaled_rates = [
        f"{rate} / {stddev!r}D"
        for rate, stddev in zip(RATES, stddevs)
        if (stddev or 0) > _SPREAD_EPSILON
    ]
    if not scaled_rates:
        return rates.selectExpr("*", "0 AS style")

    features = rates.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_rates)})"))
    )
    max_cost = (1 - _EXPLAINED_VARIANCE_RATIO) * player_count * len(scaled_rates)
    fits = []
    for seed in range(_N_STARTS):
        model = KMeans(
            k=styles, seed=seed, maxIter=50, tol=0.01, predictionCol="style"
        ).fit(features)
        empty_clusters = model.summary.clusterSizes.count(0)
        cost = model.summary.trainingCost
        fits.append((empty_clusters, cost, seed, model))
        if not empty_clusters and cost <= max_cost:
            break
    return min(fits)[-1].transform(features).drop("features")


def similar_players(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Find possible replacements for each regular player: those in the same position with the most similar rates.

    The nearest-neighbour search is exact. Ties are broken by lowest player id.

    Returns:
        Up to ``count`` rows per regular player, ranked by ascending Euclidean ``distance`` between the two
        players' goals, assists and yellow cards per 90 minutes.
    """
    rates = _compute_player_rates(spark, source).filter("field_position IS NOT NULL")
    neighbours = nearest_neighbours(
        rates, "player_id", "field_position", list(RATES), count
    )
    return neighbours.withColumnRenamed("neighbour", "similar_player_id")


def _compute_player_rates(spark: SparkSession, source: Source) -> DataFrame:
    return stage(
        regular_players(Extract(spark, source)).select(
            "player_id", "field_position", *aliased_columns(**RATES)
        )
    )
