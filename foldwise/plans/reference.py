"""Reference SQL (DuckDB dialect) that recomputes the exact jobs from the raw tables.

Each ``sql/<job>.sql`` file states what one job returns, independently of the
Spark code: validation, dictionaries, key-hash splits and closed-form naive
Bayes written directly in SQL. Tests run them on DuckDB over the same parquet
tables (registered as views under their table names) and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    return (SQL_DIR / f"{job}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
