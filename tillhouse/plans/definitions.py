"""Reference SQL definitions of the queries, run in DuckDB over views named after the input tables.

They are written for clarity rather than scale, and are used to validate job results against a second engine. In a
definition, ``${name}`` expands to the definition of that name as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def read_sql_definition(name: str) -> str:
    """Return a query's SQL with all ``${name}`` references expanded recursively."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"({read_sql_definition(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
