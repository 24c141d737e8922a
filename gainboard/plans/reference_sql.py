"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file in the ``sql`` folder beside the plans computes
the same result as the Spark job of that name, in DuckDB syntax over views
named after the tables.  The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
