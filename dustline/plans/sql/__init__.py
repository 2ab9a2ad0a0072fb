"""Independent reference implementations of the queries, in DuckDB SQL over the input tables.

Tests compare each query with the SQL file of the same name. ``{{name}}`` includes another file's query.
"""

import re
from importlib import resources


def equivalent_sql(name: str, **overrides: str) -> str:
    """Return the fully expanded SQL for ``name``. ``overrides`` maps query names to replacement SQL."""
    template = overrides.get(name) or (
        resources.files(__name__) / f"{name}.sql"
    ).read_text("utf-8")
    return expand_sql(template, **overrides)


def expand_sql(template: str, **overrides: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``template`` with that query as a parenthesized subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{equivalent_sql(match[1], **overrides)})",
        template,
    )
