"""Track data quality over time using the error ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleansheet.functions.sql import aliased_columns
from cleansheet.functions.text import extract_leading_count
from cleansheet.sinks.ledger import LEDGER_SOURCE
from cleansheet.sinks.tables import Table
from cleansheet.sinks.target import Destination, Target
from cleansheet.sources.extract import Source, read_table

LEDGER_EPISODES = "DataQualityEpisodes"


def ledger_daily_trend(
    spark: SparkSession, source: Source, days: int = 7, spike_factor: int = 5
) -> DataFrame:
    """Aggregate each rule's findings by day, and flag spikes in the number of affected rows.

    A finding's size is the leading count in its description. A day is a spike if its mean size
    is more than ``spike_factor`` times the mean over the preceding ``days`` calendar days.
    """
    baseline_window = f"""OVER (PARTITION BY table_name, error_type ORDER BY unix_date(log_date)
                        RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"""
    # Compare the means by cross-multiplying to avoid rounding errors.
    is_spike = f"""CAST(affected_rows AS DECIMAL(19)) * earlier_findings
                   > CAST(earlier_rows AS DECIMAL(19)) * findings * {spike_factor}"""
    return (
        _read_dated_entries(spark, source)
        .selectExpr("*", f"{extract_leading_count('error_description')} AS size")
        .filter("size IS NOT NULL")
        .groupBy("log_date", "table_name", "error_type")
        .agg(
            *aliased_columns(
                findings="count(*)",
                affected_rows="sum(size)",
                mean_size="sum(size) / count(*)",
            )
        )
        .select(
            "*",
            *aliased_columns(
                earlier_findings=f"sum(findings) {baseline_window}",
                earlier_rows=f"sum(affected_rows) {baseline_window}",
            ),
        )
        .select(
            "*",
            *aliased_columns(
                baseline="earlier_rows / earlier_findings",
                is_spike=f"coalesce({is_spike}, false)",
            ),
        )
        .drop("earlier_findings", "earlier_rows")
    )


def ledger_compaction(
    spark: SparkSession, source: Source, target: Destination = None
) -> DataFrame:
    """Collapse identical findings logged on consecutive days into episodes, and store the episodes.

    A day without the finding ends its episode. The ledger itself is not changed.
    """
    key_columns = ["table_name", "error_type", "error_description"]
    # Aggregating by day first limits each window partition to one row per date, however often the finding was logged.
    day_no_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY log_date)"
    )
    episodes = (
        _read_dated_entries(spark, source)
        .groupBy(*key_columns, "log_date")
        .agg(
            *aliased_columns(
                id="min(error_id)",
                first="min(error_datetime)",
                last="max(error_datetime)",
                copies="count(*)",
            )
        )
        .selectExpr("*", f"unix_date(log_date) - {day_no_expr} AS episode")
        .groupBy(*key_columns, "episode")
        .agg(
            *aliased_columns(
                first_error_id="min(id)",
                first_seen="min(first)",
                last_seen="max(last)",
                copies="sum(copies)",
                days_seen="CAST(count(*) AS INT)",
            )
        )
        .select(
            "first_error_id",
            *key_columns,
            "first_seen",
            "last_seen",
            "copies",
            "days_seen",
        )
    )
    return Table(Target.of(spark, target), LEDGER_EPISODES).replace(episodes)


def _read_dated_entries(spark: SparkSession, source: Source) -> DataFrame:
    entries = read_table(spark, source, LEDGER_SOURCE).filter(
        "error_datetime IS NOT NULL"
    )
    return entries.selectExpr("*", "CAST(error_datetime AS DATE) AS log_date")
