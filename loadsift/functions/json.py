"""Strict JSON parsing. By default, `from_json` ignores trailing content and conflates strings with other types."""

from loadsift.functions.sql import literal

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647')"
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'


def parse(text: str, schema: str) -> str:
    """Build a `from_json` expression with strict parser options."""
    return f"from_json({text}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"


def masked_json_values(text: str) -> str:
    """Extract a JSON object's values in order with all strings emptied, or null unless `text` is exactly one object.

    After masking, an object starts with a brace and a string never does. The input is wrapped in an array that ends
    with a sentinel, which forces the parser to consume all of it.
    """
    masked = f"""regexp_replace({text}, {literal(_STRING_LITERAL)}, '""')"""
    parsed = parse(
        f"""concat('[', {masked}, ',{{"end": "end"}}]')""", "ARRAY<MAP<STRING, STRING>>"
    )
    validated = "IF(size(parsed) = 2 AND map_contains_key(get(parsed, 1), 'end'), map_values(parsed[0]), NULL)"
    return f"transform(array({parsed}), parsed -> {validated})[0]"


def mask_string_values(text: str) -> str:
    """Empty all string values in a JSON object, preserving its keys; null unless `text` is exactly one object."""
    key_or_value_pattern = literal(
        rf'({_STRING_LITERAL}\s*+:)|(")(?:[^"\\]++|\\.)*+(")'
    )
    is_object = f"{masked_json_values(text)} IS NOT NULL AND {parse(text, 'MAP<STRING, STRING>')} IS NOT NULL"
    return f"IF({is_object}, regexp_replace({text}, {key_or_value_pattern}, '$1$2$3'), NULL)"


def extract_json_path(text: str, path: str) -> str:
    """Extract the JSON at a dotted `path` from the output of `mask_string_values`.

    String values are returned empty. For duplicate keys, the last value is used.
    """
    for key in path.split("."):
        text = f"{parse(text, f'`{key}` STRING')}.`{key}`"
    return text


def count(variant: str) -> str:
    """Cast a JSON integer or a string of ASCII digits to bigint; null for anything else, including 1.0."""
    digits_pattern = literal(r'\A"[0-9]+"\z')
    is_count = f"schema_of_variant({variant}) = 'BIGINT' OR to_json({variant}) RLIKE {digits_pattern}"
    return f"IF({is_count}, try_cast(CAST({variant} AS STRING) AS BIGINT), NULL)"
