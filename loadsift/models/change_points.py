"""Change point detection by binary segmentation, to find builds with a sustained shift in a request's latency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.functions.cuts import BinarySegmenter
from loadsift.functions.sql import exprs
from loadsift.operators.history import (
    BLOCK_ROWS,
    SERIES_KEYS,
    SERIES_ORDER,
    get_latency_series,
)
from loadsift.operators.ranking import number_rows, over_clause
from loadsift.operators.skew import broadcast_if_small, join_skewed_groups
from loadsift.schemas import REQUEST_KEYS
from loadsift.scratch import materialize

# Maximum number of builds per task, about 20 MB.
ROWS_PER_TASK = 200_000

_SEGMENT_KEYS = [*SERIES_KEYS, "offset", "depth"]
_CHANGE_POINT_COLUMNS = [*REQUEST_KEYS, "depth", "mean_before", "mean_after"]


def detect_change_points(
    history: DataFrame,
    min_segment_size: int = 3,
    min_ratio: float = 1.25,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return one row per change point in each series, identified by the first build after it.

    A segment is split at the point that minimises squared error, provided the ratio of the two means exceeds
    `min_ratio`; both sides are then split recursively. Segments of up to `task_rows` builds are processed in a single
    task. Longer ones are split one level per pass, using per-block sums, until they fit in a task.
    """
    segmenter = BinarySegmenter(min_segment_size, min_ratio)
    is_long = F.col("whole.count") > task_rows
    df = _with_segment_totals(
        get_latency_series(history).selectExpr("*", "0L AS offset", "1 AS depth")
    )
    change_points = [_split_short_segments(df.filter(~is_long), segmenter)]
    while not (long_df := df.filter(is_long)).isEmpty():
        if "seq" not in long_df.columns:
            long_df = number_rows(long_df, _SEGMENT_KEYS, SERIES_ORDER, "seq")
        split_df = long_df.join(
            broadcast_if_small(
                _split_long_segments(long_df, segmenter, min(task_rows, BLOCK_ROWS))
            ),
            _SEGMENT_KEYS,
        )
        split_offset = "IF(seq > rows_before, rows_before, 0)"
        subsegments = split_df.selectExpr(
            *SERIES_KEYS,
            *SERIES_ORDER,
            "pct95",
            f"seq - {split_offset} AS seq",
            f"offset + {split_offset} AS offset",
            "depth + 1 AS depth",
        )
        df = _with_segment_totals(subsegments)
        change_points += [
            split_df.filter("seq = rows_before + 1").select(*_CHANGE_POINT_COLUMNS),
            _split_short_segments(df.filter(~is_long), segmenter),
        ]
    return reduce(DataFrame.unionByName, change_points)


def _with_segment_totals(df: DataFrame) -> DataFrame:
    """Add a `whole` struct with the row count and `pct95` sum of each row's segment."""
    df = materialize(df)
    totals = df.groupBy(*_SEGMENT_KEYS).agg(
        *exprs("struct(count(*) AS count, sum(pct95) AS sum) AS whole")
    )
    return join_skewed_groups(df, totals, _SEGMENT_KEYS, "whole.count")


def _split_short_segments(df: DataFrame, segmenter: BinarySegmenter) -> DataFrame:
    segments = df.groupBy(*_SEGMENT_KEYS).agg(
        *exprs("sort_array(collect_list(struct(ts, build_id, pct95))) AS builds")
    )
    change_points_expr = """transform(cuts, cut -> struct(builds[CAST(cut.rows_before AS INT)].build_id AS build_id,
        depth + cut.level AS depth, cut.mean_before AS mean_before, cut.mean_after AS mean_after))"""
    split_df = segments.withColumn("cuts", segmenter.all_cuts("builds.pct95"))
    return split_df.selectExpr(
        "request_name", "method", f"inline({change_points_expr})"
    ).select(*_CHANGE_POINT_COLUMNS)


def _split_long_segments(
    numbered_df: DataFrame, segmenter: BinarySegmenter, block_rows: int
) -> DataFrame:
    """Return each segment's accepted split, if any: find the best candidate per block, then test the overall best."""
    blocks = materialize(
        numbered_df.groupBy(
            *exprs(*_SEGMENT_KEYS, "whole", f"(seq - 1) DIV {block_rows} AS block")
        ).agg(
            *exprs(
                "sort_array(collect_list(struct(seq, pct95))).pct95 AS values",
                "sum(pct95) AS block_sum",
            )
        )
    )
    prefix_sum = f"sum(block_sum) {over_clause(_SEGMENT_KEYS, 'block')} - block_sum"
    start_expr = f"struct(block * {block_rows} AS count, {prefix_sum} AS sum) AS start"
    return (
        blocks.join(
            blocks.selectExpr(*_SEGMENT_KEYS, "block", start_expr),
            [*_SEGMENT_KEYS, "block"],
        )
        .withColumn("nominees", segmenter.best_in_block("values", "start", "whole"))
        .groupBy(*_SEGMENT_KEYS, "whole")
        .agg(*exprs("sort_array(flatten(collect_list(nominees))) AS nominees"))
        .withColumn("cuts", segmenter.accepted_among("nominees", "whole"))
        .selectExpr(*_SEGMENT_KEYS, "inline(cuts)")
    )
