"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/NAME.sql`` file beside this module states, in DuckDB's dialect over
views named after the landed tables, what job ``NAME`` returns.  The test suite
runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
