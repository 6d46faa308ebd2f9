"""Reference SQL definitions of the expected query results.

Each definition is stored in the `sql` directory next to its query's code. They run on DuckDB against views
named after the landed tables and favour clarity over speed; the tests validate the Spark jobs against them.
A `{{name}}` placeholder expands to another definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _find_sql_files()


def sql_definition(name: str) -> str:
    """Return the named SQL definition with all placeholders recursively expanded."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{sql_definition(match[1])})", template
    )
