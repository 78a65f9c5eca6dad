"""Reference implementations of the queries in DuckDB SQL.

Tests compare the Spark jobs against these statements, which share no code with them and reference
the data folder's tables by name. A file in ``sql/`` may select from another file by name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared subqueries."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies as common table expressions."""
    known_names = set(list_statement_names())
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", body):
            if dependency in known_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = body

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
