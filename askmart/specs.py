"""Reference SQL queries for validating job output against an independent engine.

Each ``sql/<name>.sql`` next to a job is a DuckDB query over the raw tables, run in a UTC session.
Specs favour readability over speed. A ``-- uses: a, b`` line includes other specs as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_spec(name: str) -> str:
    """Load the named spec as a self-contained query, with its dependencies inlined as CTEs."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise LookupError(f"no SQL statement is named {name!r}")
    query = path.read_text(encoding="utf-8")
    dependencies = [
        dep for line in _USES_PATTERN.findall(query) for dep in line.split(", ")
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(f"{dep} AS (\n{load_sql_spec(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
