"""Reference SQL definitions of the reports, in the DuckDB dialect.

A ``.sql`` file next to a report's code defines its expected output as simply as possible, without
optimising for scale. Tests validate the Spark jobs against these queries. Within a file, ``$name``
references the result of ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def is_defined(name: str) -> bool:
    return name in _find_sql_files()


def expand_references(statement: str) -> str:
    """Replace each ``$name`` in ``statement`` with its definition as a subquery."""
    return re.sub(
        r"\$([a-z]\w*)", lambda match: f"(\n{load_definition(match[1])})", statement
    )


def load_definition(name: str) -> str:
    """Load the named definition as a self-contained query over the input tables."""
    return expand_references(_find_sql_files()[name].read_text(encoding="utf-8"))
