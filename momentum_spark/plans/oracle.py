"""Check SQL of the named queries, kept as ``.sql`` files beside this module.

Each file states in plain SQL (DuckDB dialect, over views named like the
stored tables) what its query returns, independently of the Spark plan.
The tests compare every query that has such a file with it.
"""

from __future__ import annotations

import pathlib

SQL_DIR = pathlib.Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name to check SQL, for every ``.sql`` file present."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
