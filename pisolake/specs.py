"""Reference SQL for validating job output with DuckDB on a sample of a lake.

The queries live in the `sql` folder next to the jobs and expect each table as a view of the same
name. They favour clarity over speed and share no code with the jobs. A `{{name}}` placeholder
expands to another file's query in parentheses.
"""

import re
from importlib.resources import files

_SQL_DIRS = (files("pisolake.plans") / "sql", files("pisolake.streaming") / "sql")


def load_spec_sql(name: str) -> str:
    """Load the named query and recursively expand its placeholders."""
    for sql_dir in _SQL_DIRS:
        path = sql_dir / f"{name}.sql"
        if path.is_file():
            template = path.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_spec_sql(match[1])})",
                template,
            )
    raise KeyError(f"No SQL is named {name}.")


def list_spec_names() -> list[str]:
    """Return the names of all queries, including subqueries shared between jobs."""
    return [
        path.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for path in sql_dir.iterdir()
    ]
