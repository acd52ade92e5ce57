"""Expected-result SQL of the jobs whose result SQL can state, keyed by job name.

Each statement runs in DuckDB over the source tables registered as views
under their own names; tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The statement of a job; those over the mart share the tables that build it."""
    folder = resources.files("rosterhouse.operators.sql")
    text = folder.joinpath(f"{name}.sql").read_text()
    return text.replace("{published_mart}\n", folder.joinpath("_published_mart.sql").read_text())


def oracle_names() -> list[str]:
    folder = resources.files("rosterhouse.operators.sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


ORACLE_SQL = {name: load_sql(name) for name in oracle_names()}
