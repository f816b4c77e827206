"""Reference SQL statements for validating query results against another engine.

Statements are stored in each package's `sql` directory, target DuckDB views named after the input
tables, and favour readability over speed. A `-- uses: a, b=c` directive prepends other statements as
common table expressions: `a` under its own name, and `c` aliased as `b`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _get_dependencies(name: str) -> dict[str, str]:
    dependencies = {}
    for directive in re.findall(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE):
        for entry in directive.split(", "):
            alias, _, source = entry.rpartition("=")
            dependencies |= _get_dependencies(source) | {
                alias or source: _read_sql(source)
            }
    return dependencies


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _get_dependencies(name).items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )
