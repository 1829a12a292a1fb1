"""Parser for tab-separated error logs, in which load generators write one line per failed request."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.sql import literal, evaluate_once
from loadsift.schemas import GENERATOR_KEYS
from loadsift.sources.jtl import MISSING

# The fields of a line in file order, mapped to their label prefixes.
FIELD_LABELS = {
    "error_key": "Error key: ",
    "request_name": "Request name: ",
    "method": "Method: ",
    "response_code": "Response code: ",
    "url": "URL: ",
    "message": "Error message: ",
    "params": "Request params: ",
    "headers": "Headers: ",
    "body": "Response body: ",
}


def parse_error_logs(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line into a row, stripping the field labels. Supports streaming DataFrames.

    Missing fields default to 'not_found', and `complete` indicates whether all fields were present.
    """
    field_exprs = [
        f"replace(coalesce(get(cells, {index}), '{MISSING}'), {literal(label)}, '') AS {name}"
        for index, (name, label) in enumerate(FIELD_LABELS.items())
    ]
    split_expr = evaluate_once("split(line, '\t')")
    return (
        lines.filter("line <> ''")
        .selectExpr(*GENERATOR_KEYS, "line_no", f"{split_expr} AS cells")
        .selectExpr(
            *GENERATOR_KEYS,
            "line_no",
            *field_exprs,
            f"size(cells) >= {len(FIELD_LABELS)} AS complete",
        )
    )
