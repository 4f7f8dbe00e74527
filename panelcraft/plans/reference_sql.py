"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``sql/<name>.sql`` file holds one SELECT over the input tables and over
other queries by name. ``reference_sql`` prefixes every file with the
queries it uses as common table expressions, so each text runs on its own
against the input tables registered as views.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _bodies() -> dict[str, str]:
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(SQL_DIR.glob("*.sql"))}


def _uses(name: str, bodies: dict[str, str]) -> list[str]:
    words = set(re.findall(r"[a-z_0-9]+", re.sub(r"--[^\n]*", "", bodies[name])))
    return [other for other in bodies if other != name and other in words]


def composed(name: str) -> str:
    """The SQL of ``name`` with the queries it uses inlined as CTEs, in dependency order."""
    bodies = _bodies()
    order: list[str] = []

    def visit(n: str, trail: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in trail:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(trail + (n,))}")
        for dep in _uses(n, bodies):
            visit(dep, trail + (n,))
        order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{bodies[n]}\n)" for n in order[:-1]]
    # In brackets, as some bodies begin with common table expressions of their own.
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{bodies[name]}\n)" if ctes else bodies[name]


def reference_sql() -> dict[str, str]:
    """Query name -> self-contained reference SQL."""
    return {name: composed(name) for name in _bodies()}
