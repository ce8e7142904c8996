"""Tests for data cleaning and the player view against manually computed expected results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from cleansheet.football import STATS
from cleansheet.functions.dates import is_unparseable_date, parse_date_text
from cleansheet.functions.measures import format_playing_time, rounded_mean
from cleansheet.operators.integrity import CleaningPipeline
from cleansheet.operators.rules import extract_findings, union_tallies
from cleansheet.plans.findings import quality_findings
from cleansheet.quality.keys import integrity_audit
from cleansheet.runtime import create_small_df
from cleansheet.sources.extract import Extract
from cleansheet.specs import Field, Finding, Reference, TableSpec, cap
from tests.support.frames import assert_same_rows, settings, count_shuffles


def test_pipeline_supports_custom_table_specs(spark):
    shops_spec = TableSpec("Shops", "shops", "shop", (Field("shop", "string"),))
    sales_spec = TableSpec(
        "Sales",
        "sales",
        "sale",
        (Field("sale", "int"), Field("at", "string"), Field("discount", "int")),
        rules=(cap(Finding(1, "Discount", "discounts above 100%"), "discount", 100),),
        references=(Reference("at", "Shops"),),
        reference_finding=Finding(2, "Shop", "sales in unknown shops"),
    )
    rows = {
        shops_spec: [(1, "a")],
        sales_spec: [(1, 7, "a", 150), (2, 7, "a", 0), (3, 8, "b", 5)],
    }

    pipeline = CleaningPipeline(
        [shops_spec, sales_spec],
        lambda spec: create_small_df(spark, rows[spec], spec.raw_schema),
        run_time="NULL",
    )

    assert_same_rows(pipeline.table(sales_spec).kept(), [(7, "a", 100)])
    findings_df = extract_findings(union_tallies(pipeline.tables())).select(
        "error_description"
    )
    assert_same_rows(
        findings_df, [("1 discounts above 100%",), ("1 sales in unknown shops",)]
    )


def test_date_parsing_handles_valid_missing_and_invalid_values(spark):
    valid_dates = {
        "2024-02-29": datetime(2024, 2, 29),
        "  02/03/2026 ": datetime(2026, 2, 3),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    missing = [None, "", "   "]
    out_of_range = [
        "2026-02-30",
        "13/01/2026",
        "0000-01-01",
        "01/01/0000",
        "2026-06-30 24:00:00",
        "2026-06-30 10:00:60",
    ]
    malformed = [
        "soon",
        "2026-6-30",
        "2026-06-30T10:00:00",
        "2026-06-30\n",
        "\t2026-06-30",
        "２026-06-30",
        "2026",
    ]
    input_df = create_small_df(
        spark,
        [(text,) for text in (*valid_dates, *missing, *out_of_range, *malformed)],
        "text string",
    )

    assert_same_rows(
        input_df.selectExpr(
            "text", parse_date_text("text"), is_unparseable_date("text")
        ),
        [(text, valid_dates.get(text), False) for text in (*valid_dates, *missing)]
        + [(text, None, True) for text in (*out_of_range, *malformed)],
    )


def test_rounded_mean_rounds_half_away_from_zero(spark):
    cases = [
        (1.03, [41] + [0] * 39),
        (-1.03, [-41] + [0] * 39),
        (10.67, [10, 10, 12, None]),
        (0.0, [None]),
    ]
    input_df = create_small_df(
        spark, cases, "wanted double, minutes array<int>"
    ).selectExpr("wanted", "explode(minutes) AS m")

    means_df = input_df.groupBy("wanted").agg(expr(rounded_mean("m")))

    assert sorted(map(tuple, means_df.collect())) == sorted(
        (expected, expected) for expected, _ in cases
    )


def test_negative_playing_time_is_truncated_towards_zero(spark):
    assert (
        spark.range(-100, -99).selectExpr(format_playing_time("id")).first()[0]
        == "-1 match -10 min"
    )


def test_stats_are_not_shuffled_with_large_parent_tables_and_few_orphan_keys(
    spark, tmp_path
):
    ids_df = spark.range(40_000).selectExpr("id AS row_no", "xxhash64(id) AS id")
    tables = {
        "players": ids_df.selectExpr(
            "row_no", "id AS player_id", "1L AS team_id", "'' AS contract_until"
        ),
        "team_matches": ids_df.selectExpr(
            "row_no", "id AS match_id", "1L AS home_team_id", "2L AS away_team_id"
        ),
        "player_stats": ids_df.selectExpr(
            "if(row_no < 7, NULL, id) AS player_id", "id AS match_id", "0 AS red_cards"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        valid_df = Extract(spark, str(tmp_path)).cleaning().table(STATS).kept()

        assert count_shuffles(valid_df, "red_cards") == 0
        assert valid_df.count() == 39_993
