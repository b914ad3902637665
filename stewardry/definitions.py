"""Reference definitions of each job and report, as plain DuckDB SQL over the source tables.

The definitions are written for clarity, not speed; the tests validate the Spark code against them.
A definition can depend on another by referencing its name in `FROM` or `JOIN`.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

# Packages that keep their jobs' definitions in a `sql` subdirectory.
_SQL_PACKAGES = ("stewardry.plans", "stewardry.streaming")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for package in _SQL_PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's direct and transitive dependencies in topological order."""
    references = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    direct_deps = [
        ref for ref in references if ref in _load_sql_files() and ref != name
    ]
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]}\n)"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
