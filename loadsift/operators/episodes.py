"""Sessionize events to find load generator reporting gaps and failure bursts.

A new session starts wherever consecutive events are more than a given gap apart. Events are first pre-aggregated into
time buckets no wider than that gap, so no session boundary can fall inside a bucket. The window functions then process
one row per bucket regardless of the event count, and buckets from different batches can be merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsift.functions.labels import FAILED
from loadsift.functions.sql import exprs
from loadsift.functions.times import bucket_number, micros_between
from loadsift.operators.percentiles import sum_exprs
from loadsift.operators.ranking import over_clause
from loadsift.schemas import GENERATOR_KEYS

SILENCE_SECONDS = 30
BURST_GAP_SECONDS = 5
MIN_BURST_FAILURES = 10

_EVENT_TIME_AGGS = ["min(ts) AS first_ts", "max(ts) AS last_ts"]
_MERGED_TIME_AGGS = ["min(first_ts) AS first_ts", "max(last_ts) AS last_ts"]
_FAILURE_SUMS = sum_exprs(["failures", "server_errors"])


def bucket_heartbeats(users: DataFrame, gap_s: int = SILENCE_SECONDS) -> DataFrame:
    """Return each load generator's first and last heartbeat time per bucket."""
    buckets = users.groupBy(
        *exprs(*GENERATOR_KEYS, f"{bucket_number('ts', gap_s)} AS cell")
    )
    return buckets.agg(*exprs(*_EVENT_TIME_AGGS)).drop("cell")


def sessionize_heartbeats(
    buckets: DataFrame, gap_s: int = SILENCE_SECONDS
) -> DataFrame:
    """Merge the output of `bucket_heartbeats` into sessions. The result can be used in place of the buckets."""
    return (
        _sessionize(buckets, GENERATOR_KEYS, gap_s)
        .groupBy(*GENERATOR_KEYS, "chain")
        .agg(*exprs(*_MERGED_TIME_AGGS))
        .drop("chain")
    )


def find_reporting_gaps(buckets: DataFrame, gap_s: int = SILENCE_SECONDS) -> DataFrame:
    """Find each load generator's reporting gaps longer than `gap_s` seconds in the output of `bucket_heartbeats`."""
    gaps = _sessionize(buckets, GENERATOR_KEYS, gap_s).filter("after_pause")
    gap_ms = f"{micros_between('last_before', 'first_ts')} DIV 1000 AS gap_ms"
    return gaps.selectExpr(
        *GENERATOR_KEYS,
        "last_before AS silent_from",
        "first_ts AS silent_until",
        gap_ms,
    )


def bucket_failures(samples: DataFrame, gap_s: int = BURST_GAP_SECONDS) -> DataFrame:
    """Aggregate failures per build, time bucket and request name."""
    buckets = samples.filter(FAILED).groupBy(
        *exprs("build_id", f"{bucket_number('ts', gap_s)} AS cell", "request_name")
    )
    counts = [
        "count(*) AS failures",
        "count_if(startswith(status_code, '5')) AS server_errors",
    ]
    return buckets.agg(*exprs(*_EVENT_TIME_AGGS, *counts)).drop("cell")


def sessionize_failures(
    buckets: DataFrame, gap_s: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Sum the output of `bucket_failures` per session and request name.

    Each row has the start and end time of its whole session. The result can be used in place of the buckets.
    """
    buckets = buckets.selectExpr("*", f"{bucket_number('first_ts', gap_s)} AS cell")
    over_session = over_clause(["build_id", "chain"])
    session_bounds = _sessionize(
        buckets.groupBy("build_id", "cell").agg(*exprs(*_MERGED_TIME_AGGS)),
        ["build_id"],
        gap_s,
    ).selectExpr(
        "build_id",
        "cell",
        f"min(first_ts) {over_session} AS first_ts",
        f"max(last_ts) {over_session} AS last_ts",
    )
    sessionized = buckets.drop("first_ts", "last_ts").join(
        session_bounds, ["build_id", "cell"]
    )
    return sessionized.groupBy("build_id", "request_name", "first_ts", "last_ts").agg(
        *exprs(*_FAILURE_SUMS)
    )


def find_failure_bursts(
    buckets: DataFrame,
    gap_s: int = BURST_GAP_SECONDS,
    min_failures: int = MIN_BURST_FAILURES,
) -> DataFrame:
    """Find sessions of at least `min_failures` failures, at most `gap_s` seconds apart, in `bucket_failures` output."""
    sessions = sessionize_failures(buckets, gap_s).groupBy(
        "build_id", "first_ts", "last_ts"
    )
    return sessions.agg(
        *exprs(*_FAILURE_SUMS, "count(request_name) AS requests")
    ).filter(f"failures >= {min_failures}")


def _sessionize(intervals: DataFrame, keys: Sequence[str], gap_s: int) -> DataFrame:
    """Add each interval's previous event time (`last_before`), gap flag (`after_pause`) and session number (`chain`)."""
    over_preceding = over_clause(
        keys, "first_ts", "UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        intervals.selectExpr("*", f"max(last_ts) {over_preceding} AS last_before")
        .selectExpr(
            "*",
            f"{micros_between('last_before', 'first_ts')} > {gap_s * 1_000_000} AS after_pause",
        )
        .selectExpr(
            "*", f"count_if(after_pause) {over_clause(keys, 'first_ts')} AS chain"
        )
    )
