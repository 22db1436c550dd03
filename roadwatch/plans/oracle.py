"""DuckDB reference SQL for the queries that have an exact SQL statement.

Each ``sql/<query>.sql`` file states the query's result over views named
after the tables; tests compare the Spark query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files("roadwatch.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries with a reference SQL file."""
    folder = resources.files("roadwatch.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
