"""Reference implementations of the exact queries in DuckDB SQL.

The files in ``sql/`` are written for clarity rather than scale, and the tests compare each query
against its file. They expect the input tables as views and a UTC session. A ``{{name}}``
placeholder expands to the named file's SQL as a parenthesized subquery.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_cross_check(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def cross_check_sql(name: str) -> str:
    """Return the named query's reference SQL with all placeholders expanded recursively."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{cross_check_sql(match[1])})", template
    )
