"""Line-level deduplication: find maximal repeated runs with a suffix array over line ids and remove later copies."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from loadsift.functions.sql import exprs
from loadsift.llm.batches import add_columns, as_bytes
from loadsift.llm.suffix_array import find_longest_previous_matches
from loadsift.scratch import Workspace, materialize

_RESULT_SCHEMA = "text string, n_lines long, n_removed_lines long, removed_runs array<struct<first: long, last: long>>"


def remove_repeated_lines(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_lines: int = 1,
    min_chars: int = 50,
) -> DataFrame:
    """Remove each run of lines that also starts earlier in the same text or in a document with a smaller id.

    A run must have at least `min_lines` lines and `min_chars` code points, so a short line such as "Yes." or "}" is
    kept unless it is part of a longer duplicate. Lines are split on line feeds, stripped of ASCII whitespace and
    compared by 128-bit hash. Blank lines neither break nor extend a run, and are removed only when inside one.

    Returns every row with its text deduplicated, plus `n_lines` (the original count), `n_removed_lines` and
    `removed_runs` (the 1-based `first` and `last` line of each maximal run). Existing columns with those names are
    overwritten. Null or empty texts are unchanged and have zero lines. Ids must be integers; rows with a null id are
    excluded from matching. Duplicate rows are treated as one document and get the same result, while different texts
    with the same id are ordered by hash.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")
    )
    lines = add_columns(
        texts.filter("doc IS NOT NULL"),
        ["text"],
        "origin long, line_ids array<binary>",
        _compute_line_ids,
    )
    symbols = lines.selectExpr(
        "doc", "origin", "posexplode(line_ids) AS (line, symbol)"
    )
    with Workspace(documents.sparkSession) as workspace:
        matches = find_longest_previous_matches(
            symbols.selectExpr("doc", "origin + line AS pos", "symbol"), workspace
        )
        # A match that ends at the same position as the previous one is a suffix of it, so it is not maximal.
        with_previous_end = matches.selectExpr(
            "*", "lag(pos + length) OVER (PARTITION BY doc ORDER BY pos) AS last_end"
        )
        maximal_by_doc = with_previous_end.filter(
            "NOT pos + length <=> last_end"
        ).groupBy("doc")
        runs = materialize(
            maximal_by_doc.agg(
                *exprs("sort_array(collect_list(array(pos, length))) AS runs")
            )
        )

    def deduplicate_batch(texts: pa.Array, runs: pa.Array) -> Iterable:
        rows = zip(texts.cast(pa.large_binary()).to_pylist(), runs.to_pylist())
        cleaned, *stats = zip(
            *(
                _delete_runs(text, doc_runs or [], min_lines, min_chars)
                for text, doc_runs in rows
            )
        )
        return pa.array(cleaned, pa.binary()).view(pa.string()), *stats

    passthrough = documents.drop(
        text_column, "n_lines", "n_removed_lines", "removed_runs"
    )
    packed = documents.select(
        F.struct(passthrough["*"]), F.col(id_column).cast("long"), text_column
    )
    joined = packed.toDF("others", "doc", "text").join(runs, "doc", "left")
    return add_columns(
        joined, ["text", "runs"], _RESULT_SCHEMA, deduplicate_batch
    ).select(
        "others.*",
        F.col("text").alias(text_column),
        "n_lines",
        "n_removed_lines",
        "removed_runs",
    )


def _compute_line_ids(texts: pa.Array) -> Iterable:
    texts = as_bytes(texts)
    line_ids = [
        [xxh3_128_digest(line) for line in map(bytes.strip, text.split(b"\n")) if line]
        for text in texts
    ]
    return list(map(_base_position, texts)), line_ids


def _base_position(text: bytes) -> int:
    """Return a hash-based position for the first line, so that different texts with the same id don't overlap."""
    return xxh3_64_intdigest(text) >> 33 << 31


def _delete_runs(
    text: bytes | None, runs: list[list[int]], min_lines: int, min_chars: int
) -> tuple:
    if not text or not runs:
        return text, text.count(b"\n") + 1 if text else 0, 0, []
    lines = text.split(b"\n")
    base_position = _base_position(text)
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
    char_offsets = list(
        accumulate(
            (len(lines[i].strip().decode(errors="replace")) for i in nonblank_indices),
            initial=0,
        )
    )
    output_lines, removed_runs, cursor = [], [], 0
    for position, length in runs:
        start = position - base_position
        if (
            0 <= start < len(nonblank_indices)
            and length >= min_lines
            and char_offsets[start + length] - char_offsets[start] >= min_chars
        ):
            output_lines += lines[cursor : nonblank_indices[start]]
            cursor = nonblank_indices[start + length - 1] + 1
            removed_runs.append((nonblank_indices[start] + 1, cursor))
    output_lines += lines[cursor:]
    return (
        b"\n".join(output_lines),
        len(lines),
        len(lines) - len(output_lines),
        removed_runs,
    )
