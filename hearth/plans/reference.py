"""Reference SQL for the jobs: DuckDB statements over the same tables, used to test the Spark plans.

Each ``sql/NAME.sql`` states, as plain SQL over views named after the tables,
what the job ``NAME`` returns with its default parameters.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """The reference statement of a job, or None when the job has none."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_reference_sql() -> dict[str, str]:
    """Every job name with a reference statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
