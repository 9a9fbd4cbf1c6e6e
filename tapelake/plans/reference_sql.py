"""DuckDB SQL that states what a job returns, one ``<job>.sql`` file per job.

The statements are independent formulations over the same tables, registered
as views under their table names; the tests run them next to the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of jobs that have a reference statement."""
    folder = resources.files("tapelake.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference statement for ``name``."""
    return (resources.files("tapelake.plans") / "sql" / f"{name}.sql").read_text()
