"""DuckDB reference SQL for the jobs whose result a plain query can state.

Each ``sql/<job>.sql`` file computes, over the tables registered as views
under their own names, what the job of the same name returns. Tests run both
and compare them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL, one entry per ``sql/*.sql`` file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
