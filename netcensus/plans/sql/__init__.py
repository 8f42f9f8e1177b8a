"""Reference SQL definitions, in DuckDB's dialect, for the jobs that have one exact result.

Each `<name>.sql` defines the expected contents of the job or intermediate table of that name for
the default study, favouring readability over scalability. Tests compare job output against them.
A file may reference the input tables and any table defined by another file.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_definitions() -> list[str]:
    """Return the sorted names of the jobs and intermediate tables that have a SQL definition."""
    filenames = [file.name for file in files(__name__).iterdir()]
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def read_statement(name: str) -> str:
    """Return the SQL text of the definition `name`."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(query: str) -> list[str]:
    """Return the definitions that `query` transitively depends on, in topological order."""
    direct_deps = sorted(
        set(re.findall(r"\w+", query)).intersection(list_definitions())
    )
    all_deps = [
        dep
        for name in direct_deps
        for dep in (*resolve_dependencies(read_statement(name)), name)
    ]
    return list(dict.fromkeys(all_deps))


def inline_dependencies(query: str) -> str:
    """Prepend the dependencies of `query` as CTEs so that it references only input tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{read_statement(name)})"
        for name in resolve_dependencies(query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def build_query(name: str) -> str:
    """Return the definition `name` as a single query over the input tables."""
    return inline_dependencies(read_statement(name))
