"""DuckDB-dialect SQL that computes the same result as a query, for testing.

Each ``<query>.sql`` file beside the plan modules states one query's result
declaratively over the tables registered as views under their own names
(``landed_files``, ``score_lines``, ``documents``, ...). The tests run both and
compare the rows; the Spark plans never use these files.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have an equivalent SQL statement."""
    files = resources.files(__package__).iterdir()
    return sorted(f.name[: -len(".sql")] for f in files if f.name.endswith(".sql"))


def equivalent_sql(name: str) -> str:
    """The SQL statement for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
