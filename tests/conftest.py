"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cleansheet.clock import RUN_TIME_ENV_VAR
from cleansheet.operators.skew import MIN_HOT_ROWS_SETTING
from cleansheet.session import build_session
from tests.support.extracts import REPORTING_TIME
from tests.support.frames import settings


@pytest.fixture(scope="session", autouse=True)
def pinned_time():
    """Pin the run time of all jobs to the reporting time of the test data."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_TIME_ENV_VAR, REPORTING_TIME.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            # Use four cores and retry a failed task once.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            # The test tables are too small to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose unintended time zone conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths: disable automatic broadcast joins and partition coalescing, and split hot keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        MIN_HOT_ROWS_SETTING: "20",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the path to the sample extracts."""
    return Path(os.environ["TEST_DATA_DIR"])
