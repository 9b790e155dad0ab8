"""Reference SQL queries, stored alongside each job that has an exact result.

A query defines its job's expected output and is not optimized for scale. It runs on DuckDB over
views named after the tables, and the tests compare the Spark job's output against it.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PACKAGE.rglob("*.sql"))


def load_job_sql(job_name: str) -> str:
    """Load the reference query for a job."""
    for path in _PACKAGE.rglob(f"{job_name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL statement for {job_name}")
