"""Reference SQL for checking the queries with an independent engine.

Each `plans/sql/<query>.sql` file states, in portable SQL over the raw tables
(views named after the tables), what the query of that name returns. Tests
run it with DuckDB and compare the results with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    folder = resources.files("wardstar.plans") / "sql"
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
