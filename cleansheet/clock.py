"""Resolve a job's logical run time from an explicit argument, the environment or the system clock, in that order."""

from __future__ import annotations

import os
from datetime import datetime

RUN_TIME_ENV_VAR = "CLEANSHEET_RUN_TIME"
"""Environment variable that overrides the run time of all jobs with an ISO timestamp, for backfills and tests."""


def get_run_time_override(as_of: datetime | None = None) -> datetime | None:
    """Return ``as_of``, falling back to the environment override. None means the job uses the system clock."""
    env_value = os.environ.get(RUN_TIME_ENV_VAR)
    return as_of or (datetime.fromisoformat(env_value) if env_value else None)


def resolve_run_time(as_of: datetime | None = None) -> datetime:
    """Return :func:`get_run_time_override` if set, otherwise the current local time truncated to seconds."""
    return get_run_time_override(as_of) or datetime.now().replace(microsecond=0)
