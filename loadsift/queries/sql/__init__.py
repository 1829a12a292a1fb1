"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favor clarity over scalability. Tests compare each query with the statement of the same name.
Each file declares its dependencies on other statements in a `-- uses:` line.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, including those used only as dependencies."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SELECT with the named statement and its transitive dependencies as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        sql_by_name[cte_name] = (files(__name__) / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        uses_match = re.search(r"^-- uses: (.+)$", sql_by_name[cte_name], re.MULTILINE)
        dependencies[cte_name] = uses_match.group(1).split(", ") if uses_match else []
        pending += [
            dependency
            for dependency in dependencies[cte_name]
            if dependency not in sql_by_name
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
