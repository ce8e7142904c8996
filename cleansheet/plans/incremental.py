"""Incremental loads, and a dry-run diff for a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cleansheet.football import PLAYERS
from cleansheet.functions.dates import season_start_year
from cleansheet.functions.measures import sum_columns
from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.changes import compare_versions, merge
from cleansheet.operators.columns import normalise
from cleansheet.operators.skew import lookup
from cleansheet.plans.loading import log_lost_dates
from cleansheet.sinks.tables import PartitionedTable, Table
from cleansheet.sinks.target import Destination, Target
from cleansheet.sources.extract import Extract, Source, read_table
from cleansheet.specs import ROW_NO

PRIOR_PLAYERS = "prior_players"
STATS_BY_SEASON = "PlayerStatsBySeason"


def load_stats_by_season(
    spark: SparkSession, source: Source, target: Destination = None
) -> DataFrame:
    """Incrementally load stats into a table partitioned by season.

    Missing partitions are backfilled first, then the latest season is overwritten, so source rows are skipped only
    if their partition already exists. Stats of unknown or undated matches have a null season.

    Returns:
        One row per stored season, with its row count, match count, total goals and total minutes.
    """
    extract = Extract(spark, source)
    match_seasons = extract.matches.selectExpr(
        "match_id", f"{season_start_year('match_date')} AS season"
    )
    schema = StructType([*extract.stats.schema, match_seasons.schema["season"]])
    table = PartitionedTable(Target.of(spark, target), STATS_BY_SEASON, schema)
    stats_with_season = lookup(extract.stats, match_seasons, "match_id")
    matches_with_stats = (
        extract.stats.select("match_id")
        .distinct()
        .join(match_seasons, "match_id", "left")
    )
    source_seasons = {
        season for (season,) in matches_with_stats.select("season").distinct().collect()
    }

    missing_seasons = source_seasons - {
        value and int(value) for value in table.values()
    }
    if missing_seasons or not table.exists():
        season = col("season")
        table.replace_partitions(
            stats_with_season.filter(
                season.isin(missing_seasons)
                | season.isNull() & lit(None in missing_seasons)
            )
        )
    if (latest_season := max(source_seasons - {None}, default=None)) is not None:
        table.replace_partitions(
            lookup(
                extract.stats,
                match_seasons.filter(f"season = {latest_season}"),
                "match_id",
                "inner",
            )
        )

    measures = aliased_columns(
        stat_rows="count(*)",
        match_count="count(DISTINCT match_id)",
        **sum_columns("goals", "minutes_played"),
    )
    return table.read().groupBy("season").agg(*measures)


def upsert_players(
    spark: SparkSession, source: Source, target: Destination = None
) -> DataFrame:
    """Upsert a players extract into the Players table.

    If the table doesn't exist, it is initialised from the source's ``prior_players``. Matched rows are
    updated in every column, new ids are inserted, and other rows are unchanged. A failed merge leaves the
    existing data intact. Unparseable contract dates are logged as an error and merged as null.

    Returns:
        The stored table. ``merge_action`` records what the latest merge did to each row.
    """
    extract = Extract(spark, source)
    table = Table(Target.of(spark, target), PLAYERS.name)
    log_lost_dates([extract.cleaning().after_rules(PLAYERS)])
    existing_players = (
        table.read().drop("merge_action")
        if table.exists()
        else table.replace(_read_prior_players(spark, source))
    )
    return table.replace(
        merge(existing_players, extract.players.drop(ROW_NO), PLAYERS.id)
    )


def players_refresh_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Show which players a full refresh would add, remove or change, compared with ``prior_players``.

    Nothing is written, so this can be reviewed before the refresh overwrites the table.

    Returns:
        One row per differing player, with the ``change_type``, the names of the ``changed_columns``, and
        the old and new team ids.
    """
    refreshed_players = (
        Extract(spark, source)
        .cleaning()
        .table(PLAYERS)
        .kept()
        .filter("player_id IS NOT NULL")
    )
    return (
        compare_versions(
            _read_prior_players(spark, source), refreshed_players, PLAYERS.id
        )
        .filter("old IS NULL OR new IS NULL OR changed_columns != ''")
        .selectExpr(
            "player_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            "if(old IS NULL OR new IS NULL, NULL, changed_columns) AS changed_columns",
            "old.team_id AS old_team_id",
            "new.team_id AS new_team_id",
        )
    )


def _read_prior_players(spark: SparkSession, source: Source) -> DataFrame:
    return normalise(read_table(spark, source, PRIOR_PLAYERS), PLAYERS)
