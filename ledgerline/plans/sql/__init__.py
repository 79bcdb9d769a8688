"""Reference SQL of the jobs whose result can be stated in plain SQL.

Each file ``<job>.sql`` computes, over the raw tables registered as views
under their table names, the same rows as the job of that name.  Tests run
them with an embedded SQL engine and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text for every reference query shipped with the package."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
