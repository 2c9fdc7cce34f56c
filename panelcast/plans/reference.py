"""Reference SQL of the jobs, for testing them against another engine.

Each ``<job>.sql`` beside the job code states in DuckDB SQL what the job
returns, over views named like the stored tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None if it has none."""
    path = resources.files("panelcast.plans").joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("panelcast.plans").iterdir() if p.name.endswith(".sql"))
