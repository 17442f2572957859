"""Reference SQL for selected queries: plain SQL over the input tables, stating what each query returns.

Each ``<query>.sql`` file sits beside the module that implements the query on Spark and is written for DuckDB,
independently of the Spark plan, so the two can be compared on the same tables. A file may read another
query's result by its name; :func:`reference_sql` inlines those as common table expressions, so every
statement it returns needs only the input tables registered as views under their table names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(_files())


def _text(name: str) -> str:
    return _files()[name].read_text().strip().rstrip(";")


def _deps(name: str) -> list[str]:
    text = re.sub(r"--[^\n]*", "", _text(name))
    return [other for other in _files() if other != name and re.search(rf"\b{other}\b", text)]


def _ordered(name: str, seen: dict[str, None]) -> None:
    for dep in _deps(name):
        if dep not in seen:
            _ordered(dep, seen)
    seen.setdefault(name, None)


def reference_sql(name: str) -> str:
    """One self-contained statement for ``name`` over the input tables."""
    order: dict[str, None] = {}
    _ordered(name, order)
    parts = [f"{dep} AS (\n{_text(dep)}\n)" for dep in order if dep != name]
    if not parts:
        return _text(name)
    return "WITH " + ",\n".join(parts) + f",\n_result AS (\n{_text(name)}\n)\nSELECT * FROM _result"
