"""DuckDB reference queries for cross-checking job output against a second engine.

Each query lives in a ``sql`` folder next to its job and reads the source tables through views of the
same name. The queries are written for clarity and share no code with the jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_DEFINITIONS_PATH = _PACKAGE_DIR / "sources" / "definitions.sql"


def load_duckdb_queries() -> dict[str, str]:
    """Return all reference queries, keyed by name and ready to run."""
    return {
        path.stem: prepend_definitions(path.read_text())
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def prepend_definitions(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on."""
    ctes: list[str] = []
    for name, body in reversed(
        re.findall(
            r"^(\w+) AS \((.*?)^\)", _DEFINITIONS_PATH.read_text(), flags=re.M | re.S
        )
    ):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(0, f"{name} AS ({body})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
