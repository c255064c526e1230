"""Composition of the SQL that states what each job returns.

Each job module has a sibling ``*_sql`` module whose constants are standalone
SQL over the input tables, registered as views under their own names. Tests
run them in DuckDB and compare the rows with the Spark job's.
"""

from __future__ import annotations

from collections.abc import Sequence


def with_ctes(ctes: Sequence[tuple[str, str]], body: str) -> str:
    """``WITH name AS (query), ... body``, keeping the first definition of a repeated name."""
    seen: dict[str, str] = {}
    for name, query in ctes:
        seen.setdefault(name, query)
    parts = ",\n".join(f"{name} AS (\n{query.strip()}\n)" for name, query in seen.items())
    return f"WITH {parts}\n{body.strip()}\n"
