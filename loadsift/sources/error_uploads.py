"""JSON error summaries uploaded by load generators. Each upload is an object mapping error keys to entries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions import json
from loadsift.functions.sql import literal, evaluate_once
from loadsift.schemas import ERROR_DETAIL_COLUMNS, ERROR_EXAMPLE_COLUMNS, GENERATOR_KEYS

# Maps each column name to its JSON field name in an entry.
ENTRY_FIELDS = {
    "request_name": "Request name",
    "method": "Method",
    "headers": "Request headers",
    "error_count": "Error count",
    "response_code": "Response code",
    "url": "Request URL",
    "params": "Request_params",
    "bodies": "Response",
    "messages": "Error_message",
}
# Counts and lists are read as VARIANT, so that a type mismatch affects only that field.
ENTRY_SCHEMA = ", ".join(
    f"`{field}` {'STRING' if column in ERROR_DETAIL_COLUMNS else 'VARIANT'}"
    for column, field in ENTRY_FIELDS.items()
)
CONTENT_SCHEMA = "MAP<STRING, STRING>"

_IS_READABLE = "upload.shapes IS NOT NULL AND upload.members IS NOT NULL"


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per upload and error key, keeping the last entry for duplicate keys. Skip unreadable uploads."""
    deduplicated_objects = """filter(members, (member, place) ->
        startswith(member.shape, '{') AND NOT (get(members, place + 1).key <=> member.key))"""
    sorted_members = """sort_array(transform(upload.members, (member, place) ->
        struct(member.key AS key, place AS place, get(upload.shapes, place) AS shape, member.value AS entry)))"""
    field_exprs = {column: f"entry.`{name}`" for column, name in ENTRY_FIELDS.items()}
    return (
        _with_parsed_upload(uploads)
        .filter(_IS_READABLE)
        .selectExpr(
            "upload_id", *GENERATOR_KEYS, f"{evaluate_once(sorted_members)} AS members"
        )
        .selectExpr("upload_id", *GENERATOR_KEYS, f"inline({deduplicated_objects})")
        .selectExpr(
            "upload_id",
            "key AS error_key",
            *GENERATOR_KEYS,
            f"{json.parse('entry', ENTRY_SCHEMA)} AS entry",
        )
        .selectExpr(
            "upload_id",
            "error_key",
            *GENERATOR_KEYS,
            *(f"{field_exprs[column]} AS {column}" for column in ERROR_DETAIL_COLUMNS),
            f"{json.count(field_exprs['error_count'])} AS error_count",
            *(
                f"try_variant_get({field_exprs[column]}, '$', 'ARRAY<STRING>') AS {column}"
                for column in ERROR_EXAMPLE_COLUMNS
            ),
        )
    )


def get_unreadable_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads whose content is missing, malformed or not a JSON object."""
    return _with_parsed_upload(uploads).filter(f"NOT ({_IS_READABLE})").drop("upload")


def format_upload_entry() -> str:
    """Return SQL that serializes an error summary row as the `"key": {entry}` JSON fragment of an upload."""
    struct_args = ", ".join(
        f"{literal(field)}, {column}" for column, field in ENTRY_FIELDS.items()
    )
    outer_braces = literal(r"\A\{|\}\z")
    return f"regexp_replace(to_json(map(error_key, named_struct({struct_args}))), {outer_braces}, '')"


def _with_parsed_upload(uploads: DataFrame) -> DataFrame:
    members_expr = f"map_entries({json.parse('content', CONTENT_SCHEMA)})"
    upload_expr = f"struct({json.masked_json_values('content')} AS shapes, {members_expr} AS members)"
    return uploads.selectExpr("*", f"{evaluate_once(upload_expr)} AS upload")
