"""End-to-end jobs: each reads the tables in a folder and returns its result.

Next to the jobs lie ``<job>.sql`` files: DuckDB SQL stating what a job
returns, over views named like the tables. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement of what job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
