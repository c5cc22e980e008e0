"""Reference SQL (DuckDB dialect) stating what several jobs return, used as their tests.

Each ``sql/<name>.sql`` file beside a job's code (``loanbook/plans/sql`` for
batch jobs, ``loanbook/streaming/sql`` for streaming jobs) holds the query the
job of that name must equal, over views named after the delivered tables.  ``base_views.sql`` defines current loans as a common table expression that the
query files refer to.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("loanbook.plans").joinpath("sql", name).read_text()


def compose(body: str) -> str:
    """Prefix a query with the shared stage definitions."""
    base = _read("base_views.sql").strip().rstrip(",")
    lines = [ln for ln in body.strip().splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    if body[:4].upper() == "WITH":
        return f"{base},\n{body[4:].lstrip()}"
    return f"{base}\n{body}"


SQL_PACKAGES = ("loanbook.plans", "loanbook.streaming")


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB SQL."""
    out = {}
    for package in SQL_PACKAGES:
        folder = resources.files(package).joinpath("sql")
        for entry in sorted(folder.iterdir(), key=lambda p: p.name):
            if entry.name.endswith(".sql") and entry.name != "base_views.sql":
                out[entry.name[:-4]] = compose(entry.read_text())
    return out
