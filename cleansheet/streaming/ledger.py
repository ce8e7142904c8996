"""Streaming aggregation over the findings ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleansheet.football import INVALID_FOREIGN_KEY
from cleansheet.functions.measures import total
from cleansheet.functions.sql import aliased_columns, text_literal
from cleansheet.functions.text import extract_leading_count
from cleansheet.sinks.ledger import ENTRY_SCHEMA, LEDGER_SOURCE
from cleansheet.sinks.target import Destination, Target
from cleansheet.streaming.runner import upsert_aggregation, stream_table

HOURLY_FINDINGS = "HourlyFindings"


def stream_ledger_hourly(
    spark: SparkSession, source: str, target: Destination = None
) -> DataFrame:
    """Incrementally aggregate ledger findings by table and wall-clock hour, and return the stored totals.

    There is no watermark, so entries that arrive days late still count toward their event-time hour.
    State grows with the number of hours, not the number of entries.
    """
    # date_trunc would convert through the session time zone, where some wall-clock hours don't exist.
    hour_start = "CAST(CAST(error_datetime AS DATE) AS TIMESTAMP_NTZ) + INTERVAL '1' HOUR * hour(error_datetime)"
    hourly_df = (
        stream_table(spark, source, LEDGER_SOURCE, ENTRY_SCHEMA)
        .filter("error_datetime IS NOT NULL")
        .groupBy(*aliased_columns(hour_start=hour_start), "table_name")
        .agg(
            *aliased_columns(
                findings="count(*)",
                affected_rows=total(extract_leading_count("error_description")),
                reference_findings=f"count_if(error_type = {text_literal(INVALID_FOREIGN_KEY)})",
            )
        )
    )
    return upsert_aggregation(
        hourly_df,
        Target.of(spark, target),
        HOURLY_FINDINGS,
        ["hour_start", "table_name"],
    )
