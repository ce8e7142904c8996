"""Transfer market reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleansheet.functions.measures import total
from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.ordered import lower_median
from cleansheet.relations import transfers_with_known_teams, team_countries
from cleansheet.runtime import stage
from cleansheet.sources.extract import Extract, Source

# Accuracy for percentile_approx. The maximum rank error is the group's row count divided by this value.
_QUANTILE_ACCURACY = 2_000


def team_transfer_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's yearly transfer spending, income and cumulative net spend.

    Only dated transfers between two known teams are included. Undisclosed (null) fees are counted
    separately and excluded from the sums, so total spending across teams equals total income each year.
    """
    net_spend_expr = (
        "sum(spent - received) OVER (PARTITION BY team_id ORDER BY transfer_year)"
    )
    return (
        transfers_with_known_teams(Extract(spark, source))
        .filter("transfer_date IS NOT NULL")
        .selectExpr(
            "*",
            "stack(2, to_team_id, true, from_team_id, false) AS (team_id, is_arrival)",
        )
        .groupBy("team_id", *aliased_columns(transfer_year="year(transfer_date)"))
        .agg(
            *aliased_columns(
                arrivals="count_if(is_arrival)",
                departures="count_if(NOT is_arrival)",
                undisclosed="count_if(transfer_fee IS NULL)",
                spent=_cast_to_money(total("if(is_arrival, transfer_fee, NULL)")),
                received=_cast_to_money(total("if(is_arrival, NULL, transfer_fee)")),
            )
        )
        .selectExpr("*", f"{_cast_to_money(net_spend_expr)} AS net_spend_to_date")
    )


def country_transfer_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate transfers and fees between countries, including the exact lower median of paid fees.

    Returns:
        One row per origin and destination country pair, including domestic transfers, with the
        pair's share of all departures from the origin country.
    """
    extract = Extract(spark, source)
    route_keys = ["from_country", "to_country"]
    transfers_df = stage(
        transfers_with_known_teams(extract, team_countries(extract).dropna()).select(
            *route_keys, "player_id", "transfer_fee"
        )
    )
    medians_df = lower_median(
        transfers_df.filter("transfer_fee > 0"),
        route_keys,
        "transfer_fee",
        "median_paid_fee",
    )
    return (
        transfers_df.groupBy(*route_keys)
        .agg(
            *aliased_columns(
                transfer_count="count(*)",
                player_count="count(DISTINCT player_id)",
                total_fees=_cast_to_money(total("transfer_fee")),
            )
        )
        .join(medians_df, route_keys, "left")
        .selectExpr(
            "*",
            "transfer_count / sum(transfer_count) OVER (PARTITION BY from_country) AS share_of_departures",
        )
    )


def approx_fee_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of paid transfer fees per destination country and year.

    Free transfers and undisclosed fees are excluded. Each estimate is an actual fee from the data, with a
    rank error of at most 0.05% of the group's row count.
    """
    extract = Extract(spark, source)
    quantiles_expr = (
        f"percentile_approx(transfer_fee, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        transfers_with_known_teams(extract, team_countries(extract))
        .filter("transfer_date IS NOT NULL AND transfer_fee > 0")
        .groupBy(
            *aliased_columns(country="to_country", transfer_year="year(transfer_date)")
        )
        .agg(*aliased_columns(paid_transfers="count(*)", fees=quantiles_expr))
        .selectExpr(
            "*", "fees[0] AS fee_p50", "fees[1] AS fee_p90", "fees[2] AS fee_p99"
        )
        .drop("fees")
    )


def _cast_to_money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(24, 2))"
