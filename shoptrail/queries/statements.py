"""Reference DuckDB SQL statements, used to verify query results independently.

They favour simplicity (windows over an entire key, range joins) over scalability. Within a
statement, ``${name}`` expands to the named statement as a subquery, and ``${name:text}`` expands
to the named expression with ``text`` substituted for ``$1``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("shoptrail.queries") / "sql"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?::([^{}]*))?\}")


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def expand_includes(text: str, **overrides: str) -> str:
    """Expand a statement's includes recursively; ``overrides`` maps include names to others."""

    def expand_match(match: re.Match) -> str:
        name, argument = match.groups()
        body = _read_sql_file(overrides.get(name, name))
        if argument is not None:
            body = body.replace("$1", argument)
        return f"(\n{expand_includes(body, **overrides)})"

    return _INCLUDE_PATTERN.sub(expand_match, text)


def load_statement(name: str) -> str:
    """Load a statement as a self-contained SELECT over views named after the input tables."""
    text = _read_sql_file(name)
    overrides = dict(re.findall(r"^-- with (\w+) = (\w+)$", text, flags=re.MULTILINE))
    return expand_includes(text, **overrides)


def _read_sql_file(name: str) -> str:
    directory = _SQL_DIR if has_statement(name) else _SQL_DIR / "parts"
    return (directory / f"{name}.sql").read_text(encoding="utf-8")
