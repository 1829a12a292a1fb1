"""Build metrics over time and by load level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.functions.labels import FAILED
from loadsift.functions.sql import exprs, evaluate_once
from loadsift.functions.times import bucket_end, bucket_number
from loadsift.operators.downsampling import build_user_points
from loadsift.operators.gates import FIXED_LIMITS, Limits
from loadsift.operators.percentiles import (
    MEAN,
    TOTAL,
    count_values,
    aggregate_value_counts,
    linear_percentile,
)
from loadsift.operators.ranking import over_clause
from loadsift.operators.skew import (
    broadcast_if_small,
    join_with_bounded_partitions,
    estimate_num_partitions,
)
from loadsift.operators.summary import filter_timed_samples
from loadsift.schemas import GENERATOR_KEYS, REQUEST_KEYS
from loadsift.scratch import materialize

CHART_SECONDS = 30
CHART_BUCKET_KEYS = ["build_id", "bucket_end"]


def build_timeline(
    samples: DataFrame, users: DataFrame, width_s: int = CHART_SECONDS
) -> DataFrame:
    """Compute throughput, failures, p95 and active users per time bucket, across all load generators of a build."""
    active_users = build_user_points(users, [width_s]).select(
        *CHART_BUCKET_KEYS, "active"
    )
    buckets = (
        _compute_bucket_metrics(samples, width_s)
        .join(active_users, CHART_BUCKET_KEYS, "full")
        .fillna(0, ["total", "ko"])
    )
    return buckets.selectExpr(
        *CHART_BUCKET_KEYS,
        "total",
        "ko",
        f"total / {width_s} AS throughput",
        "pct95",
        "active",
    )


def find_breach_periods(
    samples: DataFrame, limits: Limits = FIXED_LIMITS, width_s: int = 5
) -> DataFrame:
    """Find periods of consecutive buckets in which a build exceeded the response-time or error-rate limit."""
    buckets = _compute_bucket_metrics(samples, width_s).selectExpr(
        "*",
        f"pct95 > {limits.response_time} AS slow",
        f"100 * ko > {limits.error_rate} * total AS failing",
    )
    # Gaps and islands: bucket number minus row number is constant across consecutive buckets.
    period_expr = f"{bucket_number('bucket_end', width_s)} - row_number() {over_clause(['build_id'], 'bucket_end')} AS period"
    return (
        buckets.filter("slow OR failing")
        .selectExpr("*", period_expr)
        .groupBy("build_id", "period")
        .agg(
            *exprs(
                f"timestamp_seconds(unix_seconds(min(bucket_end)) - {width_s}) AS period_start",
                "max(bucket_end) AS period_end",
                "count_if(slow) AS slow_buckets",
                "count_if(failing) AS failing_buckets",
                "sum(total) AS samples",
                "max(pct95) AS worst_pct95",
            )
        )
        .drop("period")
    )


def load_response_curve(samples: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate response times and failures by load generator and active user count."""
    group_keys = [*GENERATOR_KEYS, "active"]
    num_partitions = estimate_num_partitions(samples)
    samples_with_users = with_active_users(filter_timed_samples(samples), users)
    counts = count_values(
        samples_with_users,
        group_keys,
        "response_time",
        f"count_if({FAILED}) AS ko",
        tasks=num_partitions,
    )
    metric_exprs = [
        f"{TOTAL} AS samples",
        "sum(ko) AS ko",
        f"{MEAN} AS mean",
        f"{linear_percentile(95)} AS pct95",
    ]
    return aggregate_value_counts(
        counts, group_keys, *metric_exprs, tasks=num_partitions
    )


def compute_steady_state_metrics(
    samples: DataFrame, users: DataFrame, min_load: float = 0.9
) -> DataFrame:
    """Compute per-request metrics at steady state, since fast responses during ramp-up and ramp-down bias a summary.

    A load generator is at steady state from its first to its last user sample with at least `min_load` of its peak users.
    """
    peaks = users.groupBy(*GENERATOR_KEYS).agg(*exprs("max(active) AS peak"))
    near_peak = users.join(broadcast_if_small(peaks), GENERATOR_KEYS).filter(
        f"active > 0 AND active >= {min_load} * peak"
    )
    steady_periods = near_peak.groupBy(*GENERATOR_KEYS).agg(
        *exprs("min(ts) AS since", "max(ts) AS until")
    )
    steady_samples = (
        filter_timed_samples(samples)
        .join(broadcast_if_small(steady_periods), GENERATOR_KEYS)
        .filter("ts BETWEEN since AND until")
    )
    return aggregate_value_counts(
        count_values(
            steady_samples, REQUEST_KEYS, "response_time", f"count_if({FAILED}) AS ko"
        ),
        REQUEST_KEYS,
        f"{TOTAL} AS samples",
        "sum(ko) AS ko",
        f"{MEAN} AS mean",
        *(f"{linear_percentile(percent)} AS pct{percent}" for percent in (50, 95, 99)),
    )


def with_active_users(
    samples: DataFrame, users: DataFrame, slot_s: int = 10
) -> DataFrame:
    """As-of join each sample to the last `active` user count its generator reported at or before the sample's timestamp.

    Samples before the first report are dropped. Reports are bucketed into slots of `slot_s` seconds. Each slot holds a
    sorted array of its reports, preceded by a value forward-filled from earlier slots. A sample joins to the single
    row for its slot and finds its report by binary search. The only long window has one row per slot.
    """
    slot_expr = f"{bucket_number('ts', slot_s)} AS slot"
    slot_keys = ["slot", *GENERATOR_KEYS]
    slotted_samples = samples.selectExpr("*", slot_expr)
    reports = users.filter("active IS NOT NULL").selectExpr(
        *GENERATOR_KEYS, slot_expr, "ts AS since", "active"
    )

    latest_per_slot = (
        reports.unionByName(
            slotted_samples.select(*slot_keys).distinct(), allowMissingColumns=True
        )
        .groupBy(*slot_keys)
        .agg(*exprs("max(struct(since, active)).active AS active"))
    )
    forward_filled = latest_per_slot.selectExpr(
        *slot_keys,
        "CAST(NULL AS TIMESTAMP) AS since",
        f"last(active, true) {over_clause(GENERATOR_KEYS, 'slot', 'UNBOUNDED PRECEDING AND 1 PRECEDING')} AS active",
    )
    slot_lookup = materialize(
        reports.unionByName(forward_filled)
        .groupBy(*slot_keys)
        .agg(*exprs("sort_array(collect_set(struct(since, active))) AS reports"))
        .selectExpr(*slot_keys, "reports.since AS times", "reports.active AS levels")
    )
    max_reports_per_slot = slot_lookup.selectExpr(
        "coalesce(max(size(times)), 0)"
    ).first()[0]
    joined = join_with_bounded_partitions(
        slotted_samples, slot_lookup, slot_keys
    ).withColumn("place", F.lit(0))
    for bit in reversed(range(max_reports_per_slot.bit_length())):
        candidate_index = f"place | {1 << bit}"
        joined = joined.withColumn(
            "place",
            F.expr(
                f"IF(get(times, {candidate_index}) <= ts, {candidate_index}, place)"
            ),
        )
    return joined.selectExpr(
        *samples.columns, f"{evaluate_once('levels[place]')} AS active"
    ).filter("active IS NOT NULL")


def _compute_bucket_metrics(samples: DataFrame, width_s: int) -> DataFrame:
    group_keys = ["build_id", f"{bucket_end('ts', width_s)} AS bucket_end"]
    counts = count_values(
        samples, group_keys, "coalesce(response_time, 0)", f"count_if({FAILED}) AS ko"
    )
    return aggregate_value_counts(
        counts,
        CHART_BUCKET_KEYS,
        f"{TOTAL} AS total",
        "sum(ko) AS ko",
        f"{linear_percentile(95)} AS pct95",
    )
