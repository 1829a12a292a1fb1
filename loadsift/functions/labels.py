"""Expressions that classify statuses, status codes and build ids, and parse boolean strings."""

from loadsift.functions.sql import literals

# Accepted values for a boolean setting (case-insensitive).
TRUE_VALUES = ("yes", "true", "t", "y", "1")
FALSE_VALUES = ("no", "false", "f", "n", "0")

# Dashboards treat any status other than exactly OK as a failure, while summaries count only an exact KO.
FAILED = "NOT (status <=> 'OK')"
DASHBOARD_STATUS = "IF(status = 'OK', 'OK', 'KO')"

# Audit builds are one-off checks, so they are excluded from trends and never used as a baseline.
IS_AUDIT_BUILD = "contains(build_id, concat('audit_', simulation, '_'))"

# Status code classes, in the same order as the counters `code_1xx` to `code_nan`.
CODE_CLASSES = ("1xx", "2xx", "3xx", "4xx", "5xx", "NaN")
_NAN_CLASS_INDEX = CODE_CLASSES.index("NaN")


def dashboard_class_index(code: str) -> str:
    """Map a status code to its `CODE_CLASSES` index by first character (1 to 5), defaulting to the 'NaN' class."""
    return _class_index_by_first_digit(code, otherwise=str(_NAN_CLASS_INDEX))


def summary_class_index(code: str) -> str:
    """Like `dashboard_class_index`, but null if a digit 1 to 5 appears only after the first character, as in '603'."""
    return _class_index_by_first_digit(
        code, otherwise=f"IF({code} RLIKE '[1-5]', NULL, {_NAN_CLASS_INDEX})"
    )


def dashboard_class(code: str) -> str:
    """Map a status code to its dashboard class label."""
    return f"elt({dashboard_class_index(code)} + 1, {literals(CODE_CLASSES)})"


def summary_class(code: str) -> str:
    """Map a status code to its summary class label, or null if it has none."""
    return f"elt({summary_class_index(code)} + 1, {literals(CODE_CLASSES)})"


def _class_index_by_first_digit(code: str, otherwise: str) -> str:
    return (
        f"IF({code} >= '1' AND {code} < '6', ascii({code}) - ascii('1'), {otherwise})"
    )


def parse_boolean(text: str) -> str:
    """Parse a string as a boolean. Null input gives false, and an unrecognized value gives null."""
    return f"""CASE WHEN lower({text}) IN ({literals(TRUE_VALUES)}) THEN true
                    WHEN {text} IS NULL OR lower({text}) IN ({literals(FALSE_VALUES)}) THEN false END"""
