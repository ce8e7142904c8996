"""Profile the raw extract's columns before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleansheet.football import PLAYERS, TABLES
from cleansheet.functions.dates import is_unparseable_date, parse_date_text
from cleansheet.functions.sql import aliased_columns
from cleansheet.functions.text import normalise_nfc, normalise_name
from cleansheet.operators.dedup import keep_first
from cleansheet.operators.profile import (
    estimate_distinct,
    frequent_values,
    profile_columns,
)
from cleansheet.operators.sampling import sample_per_group
from cleansheet.relations import union_table_reports, players_with_country
from cleansheet.sources.extract import Extract, Source
from cleansheet.specs import ROW_NO


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the raw extract for missing, blank, distinct and overlong values.

    Null and NaN count as missing. Distinct values are counted exactly.

    Returns:
        One row per table and column.
    """
    tables = Extract(spark, source).raw_tables()
    return union_table_reports(
        TABLES, lambda spec: profile_columns(tables[spec.name].drop(ROW_NO))
    )


def approx_key_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of each primary and foreign key column.

    To stay cheap on large extracts, each table is scanned once into fixed-size sketches with about 1% error.

    Returns:
        One row per table and column, with its exact ``filled_rows`` and its ``distinct_estimate``.
    """
    tables = Extract(spark, source).raw_tables()
    return union_table_reports(
        TABLES,
        lambda spec: estimate_distinct(
            tables[spec.name], [spec.id, *spec.reference_columns]
        ),
    )


def heavy_reference_keys(
    spark: SparkSession, source: Source, share: float = 0.015
) -> DataFrame:
    """Detect placeholder ids: foreign key values that account for at least ``share`` of their column.

    These ids pass the referential integrity check but distort any aggregate that includes them.

    Returns:
        One row per foreign key and value, with a ``rows_estimate`` whose error is under 0.1% of the column's size.
    """
    extract = Extract(spark, source)
    child_specs = [spec for spec in TABLES if spec.references]
    return union_table_reports(
        child_specs,
        lambda spec: frequent_values(extract.raw(spec), spec.reference_columns, share),
    )


def parse_contract_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Parse contract end date strings into timestamps, and flag the values that would abort a run.

    An unparseable value blocks a run only if it is in the player's first row.
    """
    players = Extract(spark, source).raw(PLAYERS)
    parsed_df = players.selectExpr(
        ROW_NO,
        "player_id",
        f"{parse_date_text('contract_until')} AS contract_end",
        f"{is_unparseable_date('contract_until')} AS is_unreadable",
    )
    blocking_df = (
        keep_first(parsed_df, ["player_id"], ROW_NO)
        .filter("is_unreadable")
        .selectExpr(ROW_NO, "true AS blocks")
    )
    return parsed_df.join(blocking_df, ROW_NO, "left").selectExpr(
        ROW_NO,
        "player_id",
        "contract_end",
        """CASE WHEN is_unreadable THEN 'unreadable'
                WHEN contract_end IS NULL THEN 'missing'
                ELSE 'parsed' END AS outcome""",
        "blocks IS NOT NULL AS blocks_run",
    )


def country_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Map each spelling of a country or nationality to its most frequent form.

    Spellings are grouped if they differ only in case, whitespace or Unicode form.
    """
    extract = Extract(spark, source)
    spellings = (
        extract.teams.select("country")
        .union(extract.players.select("nationality"))
        .toDF("spelling")
        .dropna()
    )
    preferred_expr = f"first(spelling) OVER (PARTITION BY {normalise_name('composed')} ORDER BY uses DESC, spelling)"
    return (
        spellings.groupBy("spelling")
        .agg(*aliased_columns(uses="count(*)"))
        .withColumn("composed", normalise_nfc("spelling"))
        .selectExpr("spelling", "uses", f"{preferred_expr} AS preferred")
        .selectExpr("*", "spelling != preferred AS is_variant")
    )


def audit_sample(
    spark: SparkSession, source: Source, size: int = 25, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of players, stratified by country, for manual review.

    The sample weights sum to the number of players. Players without a country form their own group.
    """
    players = players_with_country(Extract(spark, source), "left").select(
        "player_id", "player_name", "country"
    )
    return sample_per_group(players, "country", "player_id", size, seed)
