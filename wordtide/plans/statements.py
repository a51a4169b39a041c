"""Reference DuckDB SQL queries for the jobs, written for clarity rather than scale.

Each query defines a job's expected output with default parameters, and the tests compare the jobs against them.
Any query may use the common table expressions (CTEs) in `sql/_definitions.sql`.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("[!_]*.sql"))


def build_statement(job_name: str) -> str:
    """Build a job's self-contained reference query over views named after the input tables."""
    return with_shared_ctes(_read_sql(job_name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    return f"{_read_sql('_definitions')}SELECT * FROM (\n{query})"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
