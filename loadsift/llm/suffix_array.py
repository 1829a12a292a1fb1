"""Distributed suffix array construction and repeat detection over the symbols of many documents.

Positions are (`doc`, `pos`) pairs in lexicographic order. A unique symbol can't be part of a repeat, so only the spans
between unique symbols are indexed, and each suffix stops at the end of its span.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from loadsift.functions.sql import exprs
from loadsift.scratch import Workspace

SUFFIXES_PER_BLOCK = 4096
BLOCKS_PER_MERGE = 256

_DOCUMENT_WINDOW = "OVER (PARTITION BY doc ORDER BY pos)"


def find_longest_previous_matches(
    symbols: DataFrame, workspace: Workspace
) -> DataFrame:
    """For each `doc` and `pos`, return the `length` of the longest match starting at an earlier position, if any.

    `symbols` has columns `doc`, `pos` and `symbol`; symbols with consecutive `pos` values are adjacent.
    """
    text = workspace.save(find_repeated_spans(workspace.save(symbols), workspace))
    suffixes, count = build_suffix_array(text, workspace)
    return _find_repeat_occurrences(
        build_lcp_array(suffixes, text, workspace), count, workspace
    )


def find_repeated_spans(symbols: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the positions of repeated symbols, with the symbol id (`name`) and the previous id in the span (`before`).

    `stretch` is the span length, and `remaining` is the suffix length.
    """
    repeated = symbols.groupBy("symbol").count().filter("count > 1")
    alphabet = workspace.save(
        repeated.selectExpr("symbol", "monotonically_increasing_id() AS name")
    )
    encoded = (
        symbols.join(alphabet, "symbol")
        .select("doc", "pos", "name")
        .repartition("doc")
        .distinct()
    )
    span_window = "PARTITION BY doc, gaps ORDER BY pos"
    over_full_span = (
        f"OVER ({span_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return encoded.selectExpr(
        "*", f"pos - row_number() {_DOCUMENT_WINDOW} AS gaps"
    ).selectExpr(
        "doc",
        "pos",
        "name",
        f"lag(name) OVER ({span_window}) AS before",
        f"count(*) {over_full_span} AS stretch",
        f"max(pos) {over_full_span} - pos + 1 AS remaining",
    )


def build_suffix_array(text: DataFrame, workspace: Workspace) -> tuple[DataFrame, int]:
    """Return the suffixes with a zero-based `rank`, and their count, using prefix doubling (Manber and Myers, 1993).

    `names` holds order-preserving ids for a suffix's prefixes of 1, 2, 4, ... symbols. Each pass deduplicates the
    (`head`, `tail`) pairs before assigning ids, so no task has to hold every copy of a frequent substring. A span is
    excluded from later passes once the prefix width covers it, so the passes shrink quickly.
    """
    base_cols = ["doc", "pos", "before", "stretch", "remaining"]
    max_span_length = text.selectExpr("coalesce(max(stretch), 0)").first()[0]
    encoded, finished, width = (
        text.selectExpr(*base_cols, "name", "array(name) AS names"),
        [],
        1,
    )
    while width < max_span_length:
        tail_expr = (
            f"IF(remaining > {width}, lead(name, {width}) {_DOCUMENT_WINDOW}, -1)"
        )
        pairs = workspace.save(
            encoded.selectExpr(
                *base_cols, "names", "name AS head", f"{tail_expr} AS tail"
            )
        )
        finished.append(pairs.filter(f"stretch <= {width}"))
        active = pairs.filter(f"stretch > {width}")
        distinct_pairs = (
            active.select("head", "tail").distinct().orderBy("head", "tail")
        )
        ids = workspace.save(
            distinct_pairs.selectExpr("*", "monotonically_increasing_id() AS name")
        )
        encoded = active.join(ids, ["head", "tail"]).selectExpr(
            *base_cols, "name", "array_append(names, name) AS names"
        )
        width *= 2

    suffixes = reduce(
        DataFrame.union,
        (df.select(*base_cols, "names").drop("stretch") for df in [*finished, encoded]),
    )
    return _assign_global_ranks(suffixes.orderBy("names", "doc", "pos"), workspace)


def build_lcp_array(
    suffixes: DataFrame, text: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each suffix's `rank`, `doc`, `pos` and `lcp`, its longest common prefix length with the previous suffix.

    If the same symbol precedes both suffixes, the LCP is one less than at the previous position. The remaining,
    irreducible values sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009). Prefix ids give lower and upper
    bounds for each, and the symbols between the bounds are compared directly.
    """
    block_size = SUFFIXES_PER_BLOCK
    block_ids = (
        f"array_distinct(array(rank DIV {block_size}, (rank + 1) DIV {block_size}))"
    )
    previous_suffix = "lag(struct(doc, pos, before, remaining, names)) OVER (PARTITION BY block ORDER BY rank)"
    shared_levels = "size(filter(zip_with(names, other.names, (own, its) -> own = its), equal -> equal))"
    neighbours = workspace.save(
        suffixes.selectExpr("*", f"explode({block_ids}) AS block")
        .selectExpr("*", f"{previous_suffix} AS other")
        .filter(f"block = rank DIV {block_size}")
        .selectExpr(
            "*",
            f"CASE WHEN other IS NULL THEN 0 WHEN before = other.before THEN NULL ELSE {shared_levels} END AS levels",
            "least(remaining, other.remaining) AS shorter",
        )
        .selectExpr(
            "rank",
            "doc",
            "pos",
            "other.doc AS other_doc",
            "other.pos AS other_pos",
            "IF(levels IS NULL, NULL, least(shiftleft(1L, levels) DIV 2, shorter)) AS at_least",
            "IF(levels IS NULL, NULL, least(shiftleft(1L, levels) - 1, shorter)) AS at_most",
        )
    )

    offsets = neighbours.filter("at_least < at_most").selectExpr(
        "*", "explode(sequence(at_least, at_most - 1)) AS step"
    )
    probes = offsets.selectExpr(
        "rank",
        "step",
        "stack(2, doc, pos + step, other_doc, other_pos + step) AS (doc, pos)",
    )
    mismatches = (
        probes.join(text.select("doc", "pos", "name"), ["doc", "pos"])
        .groupBy("rank", "step")
        .agg(*exprs("min(name) != max(name) AS differ"))
        .filter("differ")
        .groupBy("rank")
        .agg(*exprs("min(step) AS mismatch"))
    )
    match_end = f"last(pos + coalesce(mismatch, at_most), true) {_DOCUMENT_WINDOW}"
    return neighbours.join(mismatches, "rank", "left").selectExpr(
        "rank", "doc", "pos", f"{match_end} - pos AS lcp"
    )


def _assign_global_ranks(
    sorted_df: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Add a contiguous global `rank` to sorted rows by offsetting each partition's ids. Also return the row count."""
    indexed = workspace.save(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS id"
        )
    )
    partition_stats = sorted(
        indexed.groupBy("part")
        .agg(*exprs("min(id) AS first", "count(*) AS size"))
        .collect()
    )
    starts = list(accumulate((row.size for row in partition_stats), initial=0))
    offsets = {
        row.part: start - row.first for row, start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return (
        indexed.selectExpr(
            *sorted_df.columns, f"id + array({offsets_sql})[part] AS rank"
        ),
        starts[-1],
    )


def _find_repeat_occurrences(
    suffixes: DataFrame, count: int, workspace: Workspace
) -> DataFrame:
    """Close LCP intervals per block, using progressively larger blocks for the few that cross a block boundary."""
    matches, block_size = [], SUFFIXES_PER_BLOCK
    while True:
        pass_result = workspace.save(
            _close_in_blocks(suffixes, block_size, is_last=block_size >= count)
        )
        matches.append(
            pass_result.filter("settled").selectExpr("doc", "pos", "lcp AS length")
        )
        if block_size >= count:
            return reduce(DataFrame.union, matches)
        suffixes = pass_result.filter("NOT settled")
        block_size = block_size * BLOCKS_PER_MERGE


def _close_in_blocks(suffixes: DataFrame, block_size: int, is_last: bool) -> DataFrame:
    def process_block(block: pa.Table) -> pa.Table:
        return _close_intervals(block, is_last)

    blocks = suffixes.selectExpr(
        "rank", "doc", "pos", "lcp", f"rank DIV {block_size} AS block"
    ).groupBy("block")
    return blocks.applyInArrow(
        process_block, "rank long, doc long, pos long, lcp long, settled boolean"
    )


def _close_intervals(block: pa.Table, is_last: bool) -> pa.Table:
    """Traverse a block's LCP intervals bottom-up.

    Two adjacent suffixes whose LCP is a local maximum lie in an innermost interval. The one at the later position is
    marked `settled` as a match of that length, and the earlier one represents both in the enclosing intervals.
    """
    block = block.sort_by("rank")
    ranks, docs, offsets, lcps = (
        block[name].to_numpy().tolist() for name in ("rank", "doc", "pos", "lcp")
    )
    rows, stack = [], []
    for rank, position, lcp, next_lcp in zip(
        ranks, zip(docs, offsets), lcps, [*lcps[1:], 0 if is_last else math.inf]
    ):
        while stack and next_lcp <= lcp >= stack[-1][2]:
            _, other_position, outer_lcp = stack.pop()
            if lcp:
                rows.append((rank, *max(position, other_position), lcp, True))
            position, lcp = min(position, other_position), outer_lcp
        stack.append((rank, position, lcp))
    rows += [(rank, *position, lcp, False) for rank, position, lcp in stack]
    return pa.table(dict(zip(["rank", "doc", "pos", "lcp", "settled"], zip(*rows))))
