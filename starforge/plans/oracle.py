"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file beside the job modules is DuckDB SQL over the
source tables registered as views under their table names; tests run it
and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("starforge.plans").joinpath("sql")
    out = {}
    if folder.is_dir():
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
