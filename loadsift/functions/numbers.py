"""Exact rounding, strict parsing and decimal formatting of numbers."""

from loadsift.functions.sql import literal

# Upper bound on the decimal places needed to format a double without scientific notation.
_MAX_DECIMALS = 340


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide two integers and round half away from zero to `scale` decimal places; null for a zero denominator."""
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(20, 0)), CAST({denominator} AS DECIMAL(20, 0)))"
    return f"CAST(round({quotient}, {scale}) AS DOUBLE)"


def percent(part: str, total: str) -> str:
    """Compute `part` as a percentage of `total`, rounded to two decimal places; null if `total` is zero."""
    return ratio(f"100 * ({part})", total, 2)


def parse_strict_integer(text: str) -> str:
    """Parse ASCII digits as a bigint, allowing a sign and surrounding spaces; null for anything else."""
    pattern = literal(r"\A *[+-]?[0-9]+ *\z")
    return f"IF({text} RLIKE {pattern}, try_cast({text} AS BIGINT), NULL)"


def format_decimal(number: str) -> str:
    """Format a double in plain notation with as few decimal places as needed, but at least one: 12.5, 20.0."""
    return f"format_number({number}, '0.0' || repeat('#', {_MAX_DECIMALS}))"


def format_compact_number(number: str) -> str:
    """Like `format_decimal`, but omit the fractional part of whole numbers: 12.5, 20."""
    return f"format_number({number}, '0.' || repeat('#', {_MAX_DECIMALS}))"
