"""Reference SQL stating what a job returns, used to test the jobs.

Each ``sql/<name>.sql`` file is standard SQL over the source tables
(registered as views under their own names) that computes, without Spark,
the rows a job must return.  The test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
