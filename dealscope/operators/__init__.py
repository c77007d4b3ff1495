"""DataFrame operators: pure functions from DataFrames to a DataFrame, over all keys.

``sql/`` holds reference SQL for many operators, written against the stored tables by
name with default parameters; it states independently what an operator returns and
is used by the test suite to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL for the named computation."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all computations with reference SQL."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
