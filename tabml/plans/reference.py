"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` computes the same table as the job of that name, in
DuckDB dialect, over the input tables registered as views under their names.
The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib.resources import files


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in files(__package__).joinpath("sql").iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text()
