"""String cleaning, escaping and formatting for issues and reports."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from functools import cache, reduce
from itertools import groupby

from loadsift.functions.sql import literal

# U+3000 is the highest whitespace code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Escape sequences decoded for report logs, applied in order; the last pair escapes double quotes instead.
LOG_DECODING = (
    ("&#39;", "'"),
    ("&#47;", "/"),
    ("&quot;", '"'),
    ("%3A", ":"),
    ("%2F", "/"),
    ("%2E", "."),
    ("&amp;", "&"),
    ("&gt;", ">"),
    ("%7C", "|"),
    ("&lt;", "<"),
    ('"', '\\"'),
)

_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,99}\z"
# Fast path: most strings are printable ASCII, so one anchored match avoids a scan for each kind of control character.
_PRINTABLE_ASCII = r"\A[ -~]*\z"
_XML_MARKUP = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"))
_XML_ENTITIES = (*_XML_MARKUP, ("\t", "&#9;"), ("\n", "&#10;"), ("\r", "&#13;"))
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_BACKSLASH = ("\\", "\\\\")
_SHORT_ESCAPES = (_BACKSLASH, ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def apply_replacements(text: str, pairs: Iterable[tuple[str, str]]) -> str:
    """Apply literal string replacements in order."""
    return reduce(
        lambda acc, pair: f"replace({acc}, {literal(pair[0])}, {literal(pair[1])})",
        pairs,
        text,
    )


def strip(text: str) -> str:
    """Strip all leading and trailing Unicode whitespace; SQL's `trim` removes only ASCII spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def split_comma_list(text: str) -> str:
    """Split a comma-separated string into stripped items. Null or empty input gives an empty array."""
    return f"IF({text} <> '', transform(split({text}, ','), piece -> {strip('piece')}), array())"


def decode_for_log(text: str) -> str:
    """Decode the HTML entities and percent-encoded characters in `LOG_DECODING` and escape double quotes."""

    def decode_except(*prefixes: str) -> str:
        """Skip escapes starting with `prefixes`. No replacement introduces a prefix that is absent from the input."""
        return apply_replacements(
            text, (pair for pair in LOG_DECODING if not pair[0].startswith(prefixes))
        )

    return f"""CASE WHEN contains({text}, '%') THEN {decode_except()}
                    WHEN contains({text}, '&') THEN {decode_except("%")} ELSE {decode_except("%", "&")} END"""


def xml_escape(text: str) -> str:
    """Escape `text` as a single line for XML attributes and elements, replacing invalid XML characters with U+FFFD."""
    slow_path = apply_replacements(
        f"regexp_replace({text}, {literal(_INVALID_XML_CHARS)}, '�')", _XML_ENTITIES
    )
    return f"IF(({text}) RLIKE {literal(_PRINTABLE_ASCII)}, {apply_replacements(text, _XML_MARKUP)}, {slow_path})"


def python_list_repr(texts: str) -> str:
    """Format an array of strings like Python's `repr`: ['a', "it's", None].

    The hashes of existing tracker issues were computed from this format, so the output must match exactly.
    """
    slow_path = f"transform(array({apply_replacements('raw', _SHORT_ESCAPES)}), escaped -> {_hex_escape('escaped')})[0]"
    escaped = f"IF(raw RLIKE {literal(_PRINTABLE_ASCII)}, {apply_replacements('raw', [_BACKSLASH])}, {slow_path})"
    escaped_items = f"transform({texts}, raw -> {escaped})"
    quoted_items = f"transform({escaped_items}, visible -> {_quote_string('visible')})"
    return f"concat('[', array_join({quoted_items}, ', ', 'None'), ']')"


def python_list_repr_inner(texts: str) -> str:
    """Like `python_list_repr`, but without the bracket and quote at each end."""
    inner_pattern = literal(r"(?s)\A..(.*)..\z")
    return f"regexp_extract({python_list_repr(texts)}, {inner_pattern})"


def _quote_string(text: str) -> str:
    single, double = literal("'"), literal('"')
    escaped = apply_replacements(text, [("'", "\\'")])
    return f"""IF(contains({text}, {single}) AND NOT contains({text}, {double}),
                  concat({double}, {text}, {double}), concat({single}, {escaped}, {single}))"""


def _hex_escape(text: str) -> str:
    """Hex-escape non-printable characters.

    `text` must not contain tabs: they are used as delimiters, so splitting puts those characters at the odd indices.
    """
    parts = f"split(regexp_replace({text}, {literal(_unprintable_pattern())}, '\t$0\t'), '\t')"
    digits = "lower(hex(ascii(piece)))"
    escape = f"""CASE WHEN place % 2 = 0 THEN piece
                      WHEN ascii(piece) <= 255 THEN concat(r'\\x', lpad({digits}, 2, '0'))
                      WHEN ascii(piece) <= 65535 THEN concat(r'\\u', lpad({digits}, 4, '0'))
                      ELSE concat(r'\\U', lpad({digits}, 8, '0')) END"""
    return f"IF({text} RLIKE '[^ -~]', array_join(transform({parts}, (piece, place) -> {escape}), ''), {text})"


@cache
def _unprintable_pattern() -> str:
    """Build a regex matching one character in the Unicode categories Other and Separator, except the ASCII space.

    The JVM's Unicode tables can be older than Python's and treat recent emoji as unassigned, so its matches are also
    checked against Python's printable ranges.
    """
    runs = groupby(map(chr, range(0x80, sys.maxunicode + 1)), str.isprintable)
    printable = ["".join(run) for is_printable, run in runs if is_printable]
    return (
        r"(?=[^ -~])(?=[\p{C}\p{Z}])[^"
        + "".join(f"{run[0]}-{run[-1]}" for run in printable)
        + "]"
    )


def safe_file_name(columns: Sequence[str]) -> str:
    """Build a file name by joining the values with dots, falling back to `~` plus a hash if any is unsafe or long."""
    values = ", ".join(columns)
    is_safe = " AND ".join(
        f"{column} RLIKE {literal(_SAFE_NAME_PATTERN)}" for column in columns
    )
    return f"IF({is_safe}, concat_ws('.', {values}), concat('~', sha2(to_json(array({values})), 256)))"
