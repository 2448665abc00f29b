"""SQL kept beside the jobs as an independent statement of their results.

Each ``<job>.sql`` file in this folder states, in plain SQL over the same
tables registered as views under their own names, what the job of that name
returns with its default parameters. The test-suite runs the SQL on DuckDB and
compares it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Jobs with expected-result SQL; files starting with '_' are shared parts used by others."""
    folder = resources.files("settlekit.plans")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    """SQL text of ``name``; a first line ``-- uses: a, b`` makes those queries CTEs named a and b."""
    text = resources.files("settlekit.plans").joinpath(f"{name}.sql").read_text()
    lines = text.splitlines()
    uses = []
    for line in lines:
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
            break
    if not uses:
        return text
    body = "\n".join(l for l in lines if not l.startswith("--")).strip()
    ctes = ", ".join(f"{u} AS ({load(u)})" for u in uses)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes}, {body[4:].lstrip()}"
    return f"WITH {ctes} {body}"
