"""Reference SQL queries for independently validating job results.

Each query is stored next to its job's module as ``<job name>.sql``, in the DuckDB dialect, and is
written for clarity rather than scale. Shared definitions, such as the current rows of each table,
are stored in ``views/`` and prepended as CTEs to the queries that reference them.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).with_name("views")


def get_sql_path(job: Callable) -> Path:
    """Return the path of a job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def build_job_sql(job: Callable) -> str:
    """Build a self-contained query that computes the job's default result from the input tables."""
    return prepend_view_ctes(get_sql_path(job).read_text())


def prepend_view_ctes(query: str) -> str:
    """Prepend the shared views that a query depends on as CTEs, in dependency order."""
    unvisited_views = {path.stem: path for path in _VIEWS_DIR.glob("*.sql")}
    required_views: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", re.sub(r"--.*", "", sql)):
            if token in unvisited_views:
                body = unvisited_views.pop(token).read_text()
                collect_dependencies(body)
                required_views[token] = body

    collect_dependencies(query)
    if not required_views:
        return query
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in required_views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"
