"""Reference SQL definitions of the queries.

Each package stores its definitions in ``sql/<name>.sql``. They target DuckDB and favor
readability over scalability. The tests validate the Spark implementations against them.

A file declares its dependencies with ``-- uses: first, second``. Writing ``variant AS name``
overrides ``name`` with another file, including for the dependencies listed after it.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _files()


def build_sql_definition(name: str, existing_views: Collection[str] = ()) -> str:
    """Build one SQL statement for the query, reading from the input table views and ``existing_views``."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, alias: str) -> None:
        if alias in ctes or alias in existing_views:
            return
        sql = _files()[file_stem].read_text(encoding="utf-8")
        for line in USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                dependency_file, _, dependency_alias = dependency.partition(" AS ")
                add_cte(dependency_file, dependency_alias or dependency_file)
        ctes[alias] = sql

    add_cte(name, name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
