"""Reference SQL kept beside the jobs: plain, grid-free statements of what some jobs return.

Each ``<name>.sql`` file in this folder is written for DuckDB over the input
tables registered as views under their own names. Tests run it and compare
the job's result with it; it shares none of the jobs' grid or ordinal logic.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map job name to its reference SQL text, for every ``.sql`` file present."""
    out = {}
    for entry in resources.files("tessera.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
