"""Reference SQL that defines each job's expected output.

A job's definition is stored in its package's `sql` directory. The definitions target DuckDB and
favour clarity over scalability; the tests compare job output against them.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path


def sql_definition(job: Callable) -> str | None:
    """Return the job's reference query over the input tables, or None if it has no fixed result."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.is_file() else None
    )


def with_shared_views(query: str) -> str:
    """Prepend the shared views of readings, cities and API responses to a query."""
    views = (files("skymart") / "readings.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{query})"
