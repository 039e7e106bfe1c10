"""Reference SQL of the jobs, for checking them with an independent engine.

Each ``sql/<query>.sql`` file states in plain SQL (DuckDB dialect, raw tables
as views under their names) what the job of the same name returns. A file may
build on other files named in a leading ``-- uses: a, b`` line; those are
prepended as common table expressions, in dependency order.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

SQL_PACKAGE = "shelfwise.plans.sql"


def _read(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(_read(name)):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


@cache
def sql_for(name: str) -> str:
    """The self-contained SQL of query ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = _body(_read(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_read(d))}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def oracle_queries() -> dict[str, str]:
    """SQL of every query that has a reference file."""
    names = sorted(p.name[:-4] for p in resources.files(SQL_PACKAGE).iterdir() if p.name.endswith(".sql"))
    return {n: sql_for(n) for n in names}
