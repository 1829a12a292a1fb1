"""Helpers for writing Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods that don't accept them as strings, such as `agg` and `groupBy`."""
    return [F.expr(expression) for expression in expressions]


def literal(text: str) -> str:
    """Quote `text` as a SQL string literal. Also escape `${` to prevent Spark's variable substitution."""
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", text) + "'"


def literals(texts: Iterable[str]) -> str:
    """Build a comma-separated list of string literals for `IN (...)` or `array(...)`."""
    return ", ".join(map(literal, texts))


def stack_rows(rows: Sequence[Sequence[object]]) -> str:
    """Build a `stack` select expression that expands each input row into the given rows of expressions."""
    return f"stack({len(rows)}, {', '.join(str(expression) for row in rows for expression in row)})"


def case_when(key: str, cases: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that maps the string value of `key` to the matching expression in `cases`."""
    branches = " ".join(
        f"WHEN {literal(value)} THEN {result}" for value, result in cases.items()
    )
    return f"CASE {key} {branches} ELSE {default} END"


def map_lookup(key: str, texts: Mapping[str, str], default: str | None = None) -> str:
    """Build a CASE expression that maps the string value of `key` to the matching string in `texts`."""
    fallback = "NULL" if default is None else literal(default)
    return case_when(
        key, {name: literal(text) for name, text in texts.items()}, fallback
    )


def template(text: str, /, **values: str) -> str:
    """Replace each `${name}` placeholder in `text` with the given expression, defaulting to the column of that name.

    The result is null if any substituted value is null.
    """
    parts = [
        f"CAST({values.get(part, part)} AS STRING)" if position % 2 else literal(part)
        for position, part in enumerate(re.split(r"\$\{(\w+)\}", text))
        if part
    ]
    return f"concat({', '.join(parts)})"


def concat_templates(texts: Iterable[str], /, **values: str) -> str:
    """Render and concatenate templates, skipping any that substitute a null value."""
    return f"concat_ws('', {', '.join(template(text, **values) for text in texts)})"


def evaluate_once(expression: str) -> str:
    """Wrap a select expression so that it is evaluated exactly once per row.

    Catalyst inlines a regular column's expression into every filter on it, which would repeat expensive parsing.
    """
    return f"explode(array({expression}))"
