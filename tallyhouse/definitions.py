"""Reference SQL definitions of the query results over the source tables.

Each package stores its definitions in its ``sql`` folder. They are written for DuckDB and are not meant to scale;
the tests validate the Spark jobs against them. A ``-- uses: a, b`` line includes other definitions as named CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_definition_names() -> list[str]:
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_definition(name: str) -> str:
    """Return the SQL for ``name`` with all its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)
