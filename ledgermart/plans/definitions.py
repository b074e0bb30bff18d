"""Reference SQL definitions that the tests use to validate the Spark results.

Each definition lives in `sql/<name>.sql` next to its Spark implementation. The queries target
DuckDB, favor readability over scalability, and may reference input tables and other definitions.
A `{{name}}` placeholder inlines a complete definition, so it can run against different data under
the same table names.
"""

import re
from functools import cache
from importlib.resources import files

_SQL_PACKAGES = ("queries", "jobs", "streaming")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_files())


def get_sql(name: str) -> str:
    """Return a definition's SQL with placeholders expanded.

    The query may still reference other definitions; see `resolve_dependencies`.
    """
    return _INCLUDE_PATTERN.sub(
        lambda match: build_standalone_sql(match[1]), _load_sql_files()[name]
    )


def resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    dependencies = []
    for table_name in _TABLE_REFERENCE_PATTERN.findall(_load_sql_files()[name]):
        if table_name in _load_sql_files():
            dependencies += [*resolve_dependencies(table_name), table_name]
    return list(dict.fromkeys(dependencies))


def build_standalone_sql(name: str) -> str:
    """Build a single query over the input tables, with dependencies inlined as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{get_sql(cte_name)})"
        for cte_name in [*resolve_dependencies(name), name]
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for file in (files("ledgermart") / package / "sql").iterdir()
    }
