"""Reference statements in DuckDB SQL for cross-checking the Spark jobs.

Each ``<job>.sql`` states what the job of the same name returns, over the
source tables registered as views under their names. A statement may read
another statement's name in its FROM or JOIN clauses as if it were a table;
``statement`` then prefixes the statements it reads as common table
expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    """Every statement, helpers (names starting with ``_``) included."""
    return sorted(p.stem for p in HERE.glob("*.sql"))


def public_names() -> list[str]:
    """Statements that state what a job of the same name returns."""
    return [n for n in names() if not n.startswith("_")]


def _uses(text: str) -> list[str]:
    """Other statements a statement reads in its FROM or JOIN clauses."""
    return [n for n in names() if re.search(rf"(?:FROM|JOIN)\s+{n}\b", text)]


def statement(name: str) -> str:
    """The statement, preceded by the statements it reads as common table expressions."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _uses((HERE / f"{n}.sql").read_text()):
            if d != n and d not in order:
                visit(d)
                order.append(d)

    visit(name)
    text = (HERE / f"{name}.sql").read_text()
    if not order:
        return text
    ctes = [f"{d} AS (\n{(HERE / f'{d}.sql').read_text()}\n)" for d in order]
    return "WITH " + ",\n".join(ctes) + "\n" + text
