"""Reference SQL: an independent, plain-SQL statement of what each query returns.

Each ``<query>.sql`` file beside the query's code holds one SELECT over the
seven raw tables (by their table names) or over other queries' SQL by name.
``reference_sql(name)`` inlines the queries it refers to as a ``WITH`` chain,
giving one self-contained statement for DuckDB. The tests run it against the
same tables to check the Spark jobs.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ["operators", "plans", "streaming", "sources"]


@lru_cache(maxsize=1)
def _bodies() -> dict[str, str]:
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            out[path.stem] = path.read_text().strip().rstrip(";")
    return out


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_bodies())


def _deps(name: str, bodies: dict[str, str]) -> list[str]:
    text = re.sub(r"--[^\n]*", "", bodies[name])
    return [other for other in bodies if other != name and re.search(rf"\b{other}\b", text)]


def reference_sql(name: str) -> str:
    """One self-contained statement for query ``name``."""
    return compose_sql(_bodies()[name], name)


def compose_sql(body: str, name: str | None = None) -> str:
    """Make ``body`` self-contained by inlining the queries it names as a
    ``WITH`` chain, dependencies first."""
    bodies = dict(_bodies())
    name = name or "_statement"
    bodies[name] = body.strip().rstrip(";")
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cyclic reference through {n}")
        for d in _deps(n, bodies):
            visit(d, stack + (n,))
        order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{bodies[n]}\n)" for n in order[:-1]]
    body = bodies[name]
    code = re.sub(r"^(\s*--[^\n]*\n)*", "", body)
    if not ctes:
        return body
    if re.match(r"(?i)with\s", code):
        return "WITH " + ",\n".join(ctes) + ",\n" + code[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body
