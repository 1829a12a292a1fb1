"""Simulate a collector that polls the sample store once a minute for rows newer than its high-water mark.

Such a collector drops late-arriving rows and splits time buckets across polls. These functions measure the data loss
and reproduce the collector's partial data points for dashboards that depend on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsift.functions.sql import exprs
from loadsift.functions.times import bucket_number, format_utc_timestamp
from loadsift.operators.buckets import BUCKET_KEYS, compute_bucket_metrics
from loadsift.operators.downsampling import to_observations
from loadsift.operators.ranking import over_clause
from loadsift.operators.skew import join_skewed_groups
from loadsift.schemas import GENERATOR_KEYS

POLL_SECONDS = 60
POLLS_PER_CYCLE = 10
POLL_WIDTHS = (1, 5, 30)

_IS_AFTER_WATERMARK = "coalesce(ts > previous_mark, true)"


def compute_high_water_marks(samples_df: DataFrame) -> DataFrame:
    """Compute the total, on-time and late row counts and the high-water mark per load generator and poll."""
    aggregates = exprs(
        "count(*) AS arrived",
        f"count_if({_IS_AFTER_WATERMARK}) AS fresh",
        "max(ts) AS newest",
    )
    polls_df = (
        _with_polls(samples_df)
        .groupBy(*GENERATOR_KEYS, "poll_at", "previous_mark")
        .agg(*aggregates)
    )
    return polls_df.selectExpr(
        *GENERATOR_KEYS,
        "poll_at",
        "arrived",
        "fresh",
        "arrived - fresh AS late",
        "previous_mark",
        "greatest(previous_mark, newest) AS high_water",
    )


def compute_polled_points(
    samples_df: DataFrame, bucket_widths: Sequence[int] = POLL_WIDTHS
) -> DataFrame:
    """Compute the points each poll would write from its on-time rows, tagged with its iteration in a ten-poll cycle."""
    point_keys = [*GENERATOR_KEYS, "poll_at", "request_name", "method", "status"]
    series_keys = [*point_keys, "iteration"]
    metric_columns = ["total", "min", "max", "median", "pct95"]
    observations_df = to_observations(
        _with_polls(samples_df).filter(_IS_AFTER_WATERMARK), bucket_widths, series_keys
    )
    points_df = compute_bucket_metrics(observations_df, series_keys, bucket_widths)
    return points_df.selectExpr(
        *point_keys,
        *BUCKET_KEYS,
        "iteration",
        f"{format_utc_timestamp('bucket_end')} AS label",
        *metric_columns,
    )


def _with_polls(samples_df: DataFrame) -> DataFrame:
    """Add the first poll after each row was stored, and the high-water mark from earlier polls.

    The window functions run over one aggregated row per minute, regardless of how many samples arrive.
    """
    polled_samples_df = samples_df.selectExpr(
        "*", f"{bucket_number('stored_at', POLL_SECONDS)} + 1 AS poll"
    )
    polls_df = polled_samples_df.groupBy(*GENERATOR_KEYS, "poll").agg(
        *exprs("count(*) AS arrived", "max(ts) AS newest")
    )
    watermarks_df = polls_df.selectExpr(
        *GENERATOR_KEYS,
        "poll",
        "arrived",
        f"timestamp_seconds(poll * {POLL_SECONDS}) AS poll_at",
        f"max(newest) {over_clause(GENERATOR_KEYS, 'poll', 'UNBOUNDED PRECEDING AND 1 PRECEDING')} AS previous_mark",
        f"CAST((poll - first(poll) {over_clause(GENERATOR_KEYS, 'poll')}) % {POLLS_PER_CYCLE} + 1 AS INT) AS iteration",
    )
    return join_skewed_groups(
        polled_samples_df, watermarks_df, [*GENERATOR_KEYS, "poll"], "arrived"
    )
