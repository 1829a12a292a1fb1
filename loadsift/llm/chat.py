"""Chat formatting with perspective rotation: one training example per participant, using only Spark SQL functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.functions.sql import exprs, literal, evaluate_once, template
from loadsift.operators.ranking import number_rows
from loadsift.operators.skew import broadcast_if_small

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role message prefixes, end marker and separator. `${speaker}` in a prefix expands to the message author."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=${speaker}\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def render_perspectives(
    turns: DataFrame,
    chat_template: ChatTemplate = ChatTemplate(),
    *,
    id_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the rest as named users.

    Returns `conv_id`, `perspective`, `part`, `text`, `loss_spans`, `n_turns` and `n_loss_chars`. `loss_spans` is the
    loss mask: zero-based, end-exclusive code point ranges covering the assistant's messages and their end markers.
    Conversations longer than `turns_per_part` turns are split across rows; concatenating their texts in `part` order
    (zero-based) gives the full dialogue.

    The `system` speaker keeps its role and is not a participant; a system-only conversation is rendered once, with
    a null perspective. Null or blank speakers become `unknown`, and whitespace in a name becomes `_`. Message text is
    never modified or truncated, and null text is treated as empty. Turns are sorted by turn number (nulls last), then
    by speaker and text. Duplicate rows are kept as repeated messages, and null IDs form a single conversation. Other
    columns are ignored; empty input produces no rows.
    """
    speaker_expr = (
        r"regexp_replace(trim(regexp_replace(string(speaker), '\\s+', ' ')), ' ', '_')"
    )
    message_expr = (
        f"struct(turn IS NULL AS unnumbered, turn, coalesce(nullif({speaker_expr}, ''), '{UNKNOWN_SPEAKER}') AS speaker, "
        "coalesce(text, '') AS text) AS message"
    )
    turns = turns.select(id_column, order_column, speaker_column, text_column).toDF(
        "id", "turn", "speaker", "text"
    )
    # Wrap the ID in a struct to make the join key null-safe.
    messages = turns.selectExpr("struct(id) AS conversation", message_expr)
    return _render(_group_by_perspective(messages, turns_per_part), chat_template)


def _group_by_perspective(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect sorted `messages` per conversation, part and perspective. Single-part conversations are shuffled once."""
    turn_counts = messages.groupBy("conversation").count()
    oversized = broadcast_if_small(
        turn_counts.filter(F.col("count") > turns_per_part).select("conversation")
    )
    assigned = messages.join(oversized, "conversation", "left_anti").selectExpr(
        "*", "0L AS part", "string(NULL) AS chosen"
    )
    if not oversized.isEmpty():
        assigned = assigned.unionByName(
            _split_into_parts(
                messages.join(oversized, "conversation", "left_semi"), turns_per_part
            )
        )
    parts = assigned.groupBy("conversation", "part", "chosen").agg(
        *exprs("sort_array(collect_list(message)) AS messages")
    )
    participants = f"array_remove(array_distinct(messages.speaker), '{SYSTEM_ROLE}')"
    return parts.selectExpr(
        "*",
        f"explode_outer(IF(chosen IS NULL, {participants}, array(chosen))) AS perspective",
    )


def _split_into_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each message a `part` and replicate it per participant (`chosen`), as some may not speak in every part."""
    numbered = number_rows(messages, ["conversation"], ["message"], "position")
    speakers = numbered.selectExpr("conversation", "message.speaker AS chosen").filter(
        f"chosen != '{SYSTEM_ROLE}'"
    )
    return numbered.join(
        broadcast_if_small(speakers.distinct()), "conversation", "left"
    ).selectExpr(
        "conversation",
        "message",
        f"(position - 1) DIV {int(turns_per_part)} AS part",
        "chosen",
    )


def _render(perspectives: DataFrame, chat_template: ChatTemplate) -> DataFrame:
    system, user, assistant = (
        template(prefix, speaker="m.speaker")
        for prefix in (
            chat_template.system,
            chat_template.user,
            chat_template.assistant,
        )
    )
    blocks_expr = f"""transform(messages, m -> named_struct(
        'opening', CASE m.speaker WHEN '{SYSTEM_ROLE}' THEN {system} WHEN perspective THEN {assistant} ELSE {user} END,
        'body', concat(m.text, {literal(chat_template.end)}),
        'learned', m.speaker <=> perspective))"""
    lengths_expr = "transform(blocks, b -> struct(length(b.opening) AS opening, length(b.body) AS body, b.learned AS learned))"
    span_expr = "named_struct('start', done.chars + b.opening, 'end', done.chars + b.opening + b.body)"
    loss_spans_expr = f"""aggregate(
        {lengths_expr},
        named_struct('chars', 0L, 'spans', CAST(array() AS array<struct<start: long, end: long>>)),
        (done, b) -> named_struct(
            'chars', done.chars + b.opening + b.body + {len(chat_template.separator)},
            'spans', IF(b.learned, array_append(done.spans, {span_expr}), done.spans)),
        done -> done.spans)"""
    return (
        perspectives.selectExpr(
            "conversation",
            "perspective",
            "part",
            f"{evaluate_once(blocks_expr)} AS blocks",
        )
        .selectExpr("*", f"{evaluate_once(loss_spans_expr)} AS loss_spans")
        .selectExpr(
            "conversation.id AS conv_id",
            "perspective",
            "part",
            f"array_join(transform(blocks, b -> concat(b.opening, b.body, {literal(chat_template.separator)})), '') AS text",
            "loss_spans",
            "size(blocks) AS n_turns",
            "aggregate(loss_spans, 0L, (chars, span) -> chars + span.end - span.start) AS n_loss_chars",
        )
    )
