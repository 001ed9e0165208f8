"""Reference SQL definitions of the expected output of each exact (non-approximate) job.

Each package stores these queries in its `sql` directory. They use the DuckDB dialect, run against
the raw tables and favor obvious correctness over scalability. The tests compare each job's output
with its reference query.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_definition(name: str) -> str:
    """Load a SQL definition and its `-- uses:` dependencies as one self-contained query."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return with_definitions(path.read_text())


def with_definitions(sql: str) -> str:
    """Prepend the definitions listed in the query's `-- uses:` lines as CTEs."""
    dependencies = [
        name.strip() for line in _USES_PATTERN.findall(sql) for name in line.split(",")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{load_definition(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
