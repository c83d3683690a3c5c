"""Reference SQL of the jobs, for DuckDB over the raw tables as views.

Each ``sql/<name>.sql`` file is a final SELECT, after more common-table
expressions where it starts with a comma, that may use the shared
common-table expressions of ``sql/_base.sql`` (cleaned tables, capped orders,
marts and the wide session table).  ``oracle_queries`` returns complete
statements keyed by job name.  The statements describe results; they are used
to test the Spark jobs, not to run them.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("checkoutlens.plans").joinpath("sql", name).read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    base = _read("_base.sql").strip().rstrip(",")
    out = {}
    for entry in sorted(resources.files("checkoutlens.plans").joinpath("sql").iterdir()):
        fname = entry.name
        if not fname.endswith(".sql") or fname.startswith("_"):
            continue
        body = entry.read_text(encoding="utf-8").strip().rstrip(";")
        out[fname[:-4]] = f"WITH {base}\n{body}"
    return out
