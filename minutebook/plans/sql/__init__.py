"""Reference implementations of the jobs in plain DuckDB SQL. The tests compare each job's output with its query's.

`NAME.sql` is the query for the job `NAME`. A `{{part}}` placeholder expands to another job's query or to one in
`shared/`. The queries expect the input tables to be registered as views of the same name and the time zone to be UTC.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def render_sql(name: str) -> str:
    """Load the named query and recursively expand its placeholders."""
    job_path = files(__name__) / f"{name}.sql"
    shared_path = files(__name__) / "shared" / f"{name}.sql"
    template = (job_path if job_path.is_file() else shared_path).read_text(
        encoding="utf-8"
    )
    return re.sub(r"\{\{(\w+)}}", lambda match: f"(\n{render_sql(match[1])})", template)
