"""Parser for CSV result files (JTL).

Each line is parsed independently, so that a truncated line or an unclosed quote can't corrupt subsequent lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.numbers import parse_strict_integer
from loadsift.functions.sql import literal, evaluate_once
from loadsift.schemas import GENERATOR_KEYS

# The 17 fields of a line, in file order.
FIELDS = (
    "time_ms",
    "response_time",
    "request_name",
    "status_code",
    "response_message",
    "thread_name",
    "data_type",
    "success",
    "failure_message",
    "bytes",
    "sent_bytes",
    "group_threads",
    "all_threads",
    "url",
    "latency",
    "idle_time",
    "connect_time",
)
INTEGER_FIELDS = {
    "time_ms",
    "response_time",
    "bytes",
    "sent_bytes",
    "group_threads",
    "all_threads",
    "latency",
    "idle_time",
    "connect_time",
}
MISSING = "not_found"

_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = f',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'
_QUOTED_FIELD = f'(?s)"({_INSIDE_QUOTES})"?(.*)'
# Redirects and sub-samples are logged under their parent's label with a numeric suffix.
_CHILD_LABEL = r"-[0-9]+\z"


def parse_results(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns, plus `ok` and `kind`. Supports streaming DataFrames.

    `kind` is 'blank', 'header', 'child', 'sample' or, if the timestamp or response time is invalid, 'unparsed'. Only
    unparsed lines retain their raw text, in `unparsed_text`.
    """
    field_exprs = {
        name: f"coalesce(get(cells, {index}), '{MISSING}')"
        for index, name in enumerate(FIELDS)
    }
    typed_exprs = [
        f"{parse_strict_integer(expr) if name in INTEGER_FIELDS else expr} AS {name}"
        for name, expr in field_exprs.items()
    ]
    kind = f"""CASE WHEN line = '' THEN 'blank'
                    WHEN request_name = 'label' THEN 'header'
                    WHEN request_name RLIKE {literal(_CHILD_LABEL)} THEN 'child'
                    WHEN time_ms IS NULL OR response_time IS NULL THEN 'unparsed'
                    ELSE 'sample' END"""
    return (
        lines.selectExpr("*", f"{evaluate_once(_split_fields('line'))} AS cells")
        .selectExpr(*GENERATOR_KEYS, "line_no", "line", *typed_exprs)
        .selectExpr("*", "success = 'true' AS ok", f"{kind} AS kind")
        .selectExpr(
            "* EXCEPT (line)", "IF(kind = 'unparsed', line, NULL) AS unparsed_text"
        )
    )


def samples(records: DataFrame) -> DataFrame:
    """Return the parsed records that are top-level samples."""
    return records.filter("kind = 'sample'")


def get_unparsed_lines(records: DataFrame) -> DataFrame:
    """Return the sample lines that failed to parse, with their raw text."""
    return records.filter("kind = 'unparsed'").selectExpr(
        *GENERATOR_KEYS, "line_no", "unparsed_text AS line"
    )


def _split_fields(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields. Most lines have no quotes and use a plain split."""
    quoted_text, suffix = (
        f"regexp_extract(cell, {literal(_QUOTED_FIELD)}, {group})" for group in (1, 2)
    )
    unquoted = f"""IF(startswith(cell, '"'), concat(replace({quoted_text}, '""', '"'), {suffix}), cell)"""
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), {literal(_FIELD_AFTER_COMMA)})"
    )
    return f"""IF(contains({line}, '"'), transform({raw_fields}, cell -> {unquoted}), split({line}, ','))"""
