"""Streaming jobs for transfer records, which may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cleansheet.football import TRANSFERS
from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.dedup import keep_first
from cleansheet.operators.skew import lookup
from cleansheet.plans.player_view import COUNTRIES, Country, first_arrivals
from cleansheet.runtime import create_small_df, stage, union_all
from cleansheet.sinks.keyed import KeyedTable
from cleansheet.sinks.target import Destination, Target
from cleansheet.sources.extract import Extract
from cleansheet.specs import ROW_NO
from cleansheet.streaming.runner import (
    run_available_now,
    upsert_aggregation,
    stream_table_from_spec,
)

CURRENT_TRANSFERS = "CurrentTransfers"
ARRIVALS = "Arrivals"
FIRST_ARRIVALS = "FirstArrivals"


def stream_clean_transfers(
    spark: SparkSession, source: str, target: Destination = None
) -> DataFrame:
    """Incrementally update the deduplicated transfers table and return it.

    For each transfer id, keep the row with the lowest source row number, regardless of arrival order.
    If that row has the same origin and destination team, the transfer is excluded from the table.
    """
    (same_team_rule,) = TRANSFERS.rules
    deduplicated = _stream_deduplicated_transfers(
        spark,
        source,
        [field.name for field in TRANSFERS.fields if field.name != TRANSFERS.id],
    )
    return upsert_aggregation(
        deduplicated,
        Target.of(spark, target),
        CURRENT_TRANSFERS,
        [TRANSFERS.id],
        same_team_rule.violation,
    )


def stream_first_arrivals(
    spark: SparkSession,
    source: str,
    target: Destination = None,
    countries: Sequence[Country] = COUNTRIES,
) -> DataFrame:
    """Incrementally update each player's first arrival date per country and return the stored table.

    ``countries`` defaults to France and Germany. A late row can supersede the transfer that set a player's
    date, so a running minimum would be incorrect. Qualifying transfers are stored in a separate table,
    from which the dates are recomputed for players who gain or lose an arrival in a micro-batch.
    """
    target = Target.of(spark, target)
    arrivals_table = KeyedTable(target, ARRIVALS, [TRANSFERS.id])
    first_arrivals_table = KeyedTable(target, FIRST_ARRIVALS, ["player_id"])
    teams = Extract(spark, source).teams
    date_exprs = first_arrivals(countries)
    all_dates_null = " AND ".join(f"{column} IS NULL" for column in date_exprs)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = stage(batch_df.filter("transfer_id IS NOT NULL"))
        updates = _as_arrivals(batch_df, teams, countries)
        arrivals_table.upsert(updates, batch_id, remove_if="player_id IS NULL")

        affected_arrivals = (
            _arrivals_of_affected_players(arrivals_table, updates, batch_id)
            if batch_id
            else arrivals_table.read(batch_id)
        )
        first_arrivals_table.upsert(
            affected_arrivals.groupBy("player_id").agg(*aliased_columns(**date_exprs)),
            batch_id,
            remove_if=all_dates_null,
        )

    deduplicated = _stream_deduplicated_transfers(
        spark, source, ["player_id", "from_team_id", "to_team_id", "transfer_date"]
    )
    run_available_now(deduplicated, target, FIRST_ARRIVALS, upsert_batch)
    if not first_arrivals_table.exists():
        return create_small_df(
            spark,
            [],
            ", ".join(
                ["player_id bigint", *(f"{column} date" for column in date_exprs)]
            ),
        )
    first_arrivals_table.create_view()
    return first_arrivals_table.read()


def _arrivals_of_affected_players(
    arrivals_table: KeyedTable, updates: DataFrame, batch_id: int
) -> DataFrame:
    """Return the current arrivals of the players who gain or lose an arrival through ``updates``.

    The stored table is scanned and filtered to the relevant transfers before any rows are shuffled.
    """
    updates = stage(updates.select("transfer_id", "player_id"))
    superseded = arrivals_table.read(batch_id - 1, only=updates.select("transfer_id"))
    affected_players = stage(
        updates.select("player_id")
        .union(superseded.select("player_id"))
        .dropna()
        .distinct()
    )
    candidate_ids = (
        lookup(
            arrivals_table.versions(batch_id),
            affected_players,
            "player_id",
            "left_semi",
        )
        .select("transfer_id")
        .distinct()
    )
    current_arrivals = lookup(
        arrivals_table.read(batch_id, only=stage(candidate_ids)),
        affected_players,
        "player_id",
        "left_semi",
    )
    # Emit a row even for players with no remaining arrivals, so that the upsert deletes them.
    return union_all([current_arrivals, affected_players], allow_missing=True)


def _as_arrivals(
    transfers: DataFrame, teams: DataFrame, countries: Sequence[Country]
) -> DataFrame:
    """Add each transfer's destination ``country``, and null ``player_id`` unless it is an arrival in ``countries``."""
    origins = teams.selectExpr("team_id AS from_team_id", "true AS has_origin")
    destinations = teams.selectExpr("team_id AS to_team_id", "country")
    is_arrival = f"""transfer_date IS NOT NULL AND from_team_id != to_team_id AND has_origin
                     AND ({" OR ".join(country.matches("country") for country in countries)})"""
    enriched = lookup(
        lookup(transfers, origins, "from_team_id"),
        destinations,
        "to_team_id",
        skew_of=transfers,
    )
    return enriched.selectExpr(
        "transfer_id",
        f"if({is_arrival}, player_id, NULL) AS player_id",
        "country",
        "transfer_date",
    )


def _stream_deduplicated_transfers(
    spark: SparkSession, source: str, value_columns: Sequence[str]
) -> DataFrame:
    """Stream the lowest-numbered row so far per transfer id. No watermark is set, as late rows must never be dropped."""
    transfers = stream_table_from_spec(spark, source, TRANSFERS)
    return keep_first(
        transfers.select(TRANSFERS.id, ROW_NO, *value_columns), [TRANSFERS.id], ROW_NO
    )
