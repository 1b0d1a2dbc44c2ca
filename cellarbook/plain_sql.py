"""Reference implementations of the queries in plain SQL (DuckDB dialect).

The files live in the ``sql`` directories next to the Spark code, are not written for scale, and
read the shop's tables as views. The tests compare each Spark query with its reference SQL.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load ``<name>.sql``, replacing each ``$other`` placeholder with ``other.sql`` as a subquery."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        placeholder: f"({load_plain_sql(placeholder)})"
        for placeholder in template.get_identifiers()
    }
    return template.substitute(subqueries)
