"""Reference SQL definitions for validating job output with DuckDB.

Each definition is a file in the ``sql`` folder next to its job. ``@name`` inlines another
definition as a subquery, and ``@name(rows)`` also substitutes ``rows`` for its ``input_rows``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_REFERENCE_PATTERN = re.compile(r"@(\w+)(?:\((\w+)\))?")


def load_sql_definition(name: str) -> str:
    """Load the named definition as a self-contained query over the input tables."""
    paths = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"found {len(paths)} definitions named {name}")
    return expand_references(paths[0].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Recursively expand each ``@name`` reference in ``sql`` into a subquery."""

    def build_subquery(match: re.Match) -> str:
        name, input_table = match.groups(default="input_rows")
        return f"(\n{load_sql_definition(name).replace('input_rows', input_table)})"

    return _REFERENCE_PATTERN.sub(build_subquery, sql)
