"""Tests that compare job results with their DuckDB reference queries."""

from __future__ import annotations

import pytest

from cleansheet.crosscheck import load_duckdb_queries
from cleansheet.jobs import JOBS
from tests.support.frames import assert_matches_sql

JOBS_WITH_REFERENCE_SQL = sorted(load_duckdb_queries())
CORE_JOBS = [
    "etl_run",
    "quality_findings",
    "publish_player_view",
    "load_players",
    "integrity_audit",
]


@pytest.mark.parametrize("name", CORE_JOBS)
def test_job_matches_reference_sql_on_sample_extract(spark, samples, name):
    assert_matches_sql(
        JOBS[name](spark, str(samples / "sf0.001")), name, samples / "sf0.001"
    )
