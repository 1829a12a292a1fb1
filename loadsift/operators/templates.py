"""Extract templates from logged response bodies to group many error keys into a few distinct error pages.

1. IDs and URLs are masked, since they are inherently variable.
2. Each body is split on its markers: tags, JSON keys and value terminators, stack frames and colons. Its distinct
   markers, in order, form its layout, and each marker starts a field.
3. A text is classified as static if it is its field's only value, or if it occurs in that field under enough distinct
   error keys. Counting keys rather than lines prevents a burst of duplicates from being mistaken for boilerplate.
   Stack frames are never static, as that would split one page into a template per call path.
4. All other texts become `{{field}}` placeholders, and repeated paragraphs, items or frames are collapsed into one.

Only aggregations and joins are used; bodies are never compared pairwise.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsift.functions.sql import exprs, literal
from loadsift.operators.ranking import with_group_aggregates
from loadsift.operators.skew import join_skewed_groups
from loadsift.schemas import ERROR
from loadsift.scratch import materialize

_MASKS = {
    "url": r"""\bhttps?://[^\s"'<>]++""",
    "id": r"\b(?=[a-fA-F-]*+[0-9])[0-9a-fA-F][0-9a-fA-F-]{5,}+\b",
}
_MARKER_PATTERN = "|".join(
    [
        r"</?[A-Za-z][\w-]*+>?",
        r'"[\w -]++" *+: *+"?',
        r'" *+[,}\]]',
        r" at (?=[\w.$/{}]++\()",
        r": ",
    ]
)
_IS_STACK_FRAME = "marker = ' at '"
_REPEAT_PATTERN = re.compile(r"(.+?)\1+", re.DOTALL)
_PLACEHOLDER_PATTERN = r"\{\{([\w-]+)\}\}"


def extract_body_templates(
    error_logs: DataFrame, min_share: float = 0.01, min_keys: int = 2
) -> DataFrame:
    """Return one row per template with its variable fields, its line, body, key and build counts, and an example."""
    bodies = materialize(with_templates(error_logs, min_share, min_keys))
    templates = bodies.groupBy("template").agg(
        *exprs("sum(lines) AS lines", "min(body) AS example")
    )
    occurrences = bodies.selectExpr(
        "sha2(template, 256) AS template_id", "md5(body) AS body_id", *ERROR
    )
    counts = occurrences.groupBy("template_id").agg(
        *exprs(
            "count(DISTINCT body_id) AS distinct_bodies",
            "count(DISTINCT error_key) AS error_keys",
            "count(DISTINCT build_id) AS builds",
        )
    )
    return (
        templates.selectExpr("*", "sha2(template, 256) AS template_id")
        .join(counts, "template_id")
        .selectExpr(
            "template_id",
            "template",
            f"array_distinct(regexp_extract_all(template, {literal(_PLACEHOLDER_PATTERN)})) AS fields",
            "lines",
            "distinct_bodies",
            "error_keys",
            "builds",
            "example",
        )
    )


def with_templates(
    error_logs: DataFrame, min_share: float = 0.01, min_keys: int = 2
) -> DataFrame:
    """Return the distinct bodies per build and error key, each with its `lines` count and its `template`.

    A text needs `min_keys` error keys and `min_share` of its field's support to be static, so a field has at most
    1 / `min_share` static texts.
    """
    masked_body = "body"
    for name, pattern in _MASKS.items():
        masked_body = (
            f"regexp_replace({masked_body}, {literal(pattern)}, '{{{{{name}}}}}')"
        )
    bodies = materialize(
        error_logs.groupBy(*ERROR, "body")
        .agg(*exprs("count(*) AS lines"))
        .selectExpr("*", f"{masked_body} AS masked")
        .selectExpr(
            *ERROR,
            "body",
            "lines",
            f"md5(to_json(array({', '.join(ERROR)}, body))) AS body_id",
            f"array_prepend(regexp_extract_all(masked, {literal(_MARKER_PATTERN)}, 0), '') AS markers",
            f"split(masked, {literal(_MARKER_PATTERN)}) AS texts",
            "xxhash64(array_distinct(markers)) AS layout",
        )
    )
    word_pattern = literal(r"[\w-]+")
    field_name = f"IF({_IS_STACK_FRAME}, 'frame', coalesce(nullif(regexp_extract(marker, {word_pattern}, 0), ''), 'text'))"
    is_static = "trim(texts[place]) = '' OR array_contains(fixed, xxhash64(layout, marker, texts[place]))"
    token_expr = f"concat(marker, IF({is_static}, texts[place], concat('{{{{', {field_name}, '}}}}')))"
    tokens = F.expr(f"transform(markers, (marker, place) -> {token_expr})")
    with_static_texts = bodies.join(
        _find_static_texts(bodies, min_share, min_keys), "body_id", "left"
    )
    return with_static_texts.select(
        *ERROR, "body", "lines", _collapse_repeats(tokens).alias("template")
    )


def _find_static_texts(bodies: DataFrame, min_share: float, min_keys: int) -> DataFrame:
    """Return the hashes of each body's static (marker, text) pairs."""
    fields = """array_distinct(zip_with(markers, texts, (marker, text) ->
        struct(marker AS marker, xxhash64(layout, marker, text) AS text_id)))"""
    occurrences = bodies.selectExpr(
        "body_id", "layout", "error_key", f"inline({fields})"
    ).filter(f"NOT {_IS_STACK_FRAME}")
    text_counts = occurrences.groupBy("layout", "marker", "text_id").agg(
        *exprs("count(DISTINCT error_key) AS support", "count(*) AS uses")
    )
    static_texts = with_group_aggregates(
        text_counts, ["layout", "marker"], "sum(support) AS field_support"
    ).filter(
        f"support = field_support OR support >= greatest({min_keys}, {min_share} * field_support)"
    )
    static_occurrences = join_skewed_groups(
        occurrences.select("body_id", "text_id"),
        static_texts.select("text_id", "uses"),
        ["text_id"],
        "uses",
    )
    return static_occurrences.groupBy("body_id").agg(
        *exprs("collect_list(text_id) AS fixed")
    )


def _collapse_repeats(tokens: Column) -> Column:
    """Concatenate the tokens, collapsing consecutive repeats of any token sequence into a single occurrence."""

    def collapse(tokens: list[str]) -> str:
        token_to_char = {
            token: chr(index) for index, token in enumerate(dict.fromkeys(tokens))
        }
        encoded = "".join(map(token_to_char.get, tokens))
        num_repeats = len(tokens) - len(token_to_char)
        while num_repeats:
            encoded, num_repeats = _REPEAT_PATTERN.subn(r"\1", encoded)
        return encoded.translate(list(token_to_char))

    @F.arrow_udf("STRING")
    def collapse_batch(token_lists: pa.Array) -> pa.Array:
        return pa.array(map(collapse, token_lists.to_pylist()), pa.string())

    return collapse_batch(tokens)
