"""Traffic composition and response-time breakdowns per build."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.labels import FAILED, dashboard_class, summary_class
from loadsift.functions.sql import exprs
from loadsift.operators.gates import FIXED_LIMITS
from loadsift.operators.ranking import (
    over_clause,
    top_n_per_group,
    with_group_aggregates,
)
from loadsift.operators.skew import estimate_num_partitions
from loadsift.operators.summary import filter_timed_samples
from loadsift.schemas import GENERATOR_KEYS, REQUEST_KEYS
from loadsift.scratch import materialize


def build_request_catalog(samples: DataFrame) -> DataFrame:
    """List each build's request names with their methods and the number of load generators that sent them."""
    request_generators = samples.select(*REQUEST_KEYS, "lg_id").distinct()
    return request_generators.groupBy("build_id", "request_name").agg(
        *exprs(
            "sort_array(collect_set(method)) AS methods",
            "bool_or(method = 'TRANSACTION') AS transaction",
            "count(DISTINCT lg_id) AS generators",
        )
    )


def summarize_status_codes(samples: DataFrame) -> DataFrame:
    """Count samples by build and status code, with each code's share and its dashboard and summary classes."""
    code_counts = samples.groupBy(
        *exprs("build_id", "coalesce(status_code, '') AS code")
    ).agg(
        *exprs(
            "count(*) AS samples",
            "count(response_time) AS timed",
            f"count_if({FAILED}) AS failed",
        )
    )
    return with_group_aggregates(
        code_counts, ["build_id"], "sum(samples) AS build_samples"
    ).selectExpr(
        *code_counts.columns,
        "samples / build_samples AS share",
        f"{dashboard_class('code')} AS dashboard_class",
        f"{summary_class('code')} AS summary_class",
    )


def get_slowest_requests(
    samples: DataFrame, top_n: int = 5, limit_ms: int = FIXED_LIMITS.response_time
) -> DataFrame:
    """Return each build's top requests by total response time, excluding transactions, which only wrap other requests."""
    request_totals = materialize(
        filter_timed_samples(samples)
        .filter("method <> 'TRANSACTION'")
        .groupBy(*REQUEST_KEYS)
        .agg(
            *exprs(
                "count(*) AS samples",
                "sum(response_time) AS time_ms",
                f"count_if(response_time > {limit_ms}) AS over_limit",
            )
        )
    )
    build_totals = request_totals.groupBy("build_id").agg(
        *exprs("sum(time_ms) AS build_ms")
    )
    ranked = top_n_per_group(
        request_totals, ["build_id"], "time_ms DESC, request_name, method", top_n
    ).join(build_totals, "build_id")
    return ranked.selectExpr(
        "build_id",
        "place",
        *request_totals.columns[1:],
        "try_divide(time_ms, build_ms) AS time_share",
    )


def compute_latency_histogram(samples: DataFrame) -> DataFrame:
    """Bin each request's response times by powers of two, so one histogram shows cache hits, long tails and timeouts."""
    # Add 0.5 so that log2 of an exact power of two cannot round down into the previous bin.
    bin_from = "IF(response_time < 1, 0L, shiftleft(1L, CAST(log2(response_time + 0.5D) AS INT))) AS bin_from"
    bins = filter_timed_samples(samples).groupBy(*exprs(*REQUEST_KEYS, bin_from))
    bin_counts = bins.agg(*exprs("count(*) AS samples", f"count_if({FAILED}) AS ko"))
    return bin_counts.selectExpr(
        "*",
        f"sum(samples) {over_clause(REQUEST_KEYS, 'bin_from')} / sum(samples) {over_clause(REQUEST_KEYS)} AS cumulative_share",
    )


def compute_generator_imbalance(
    samples: DataFrame, slowdown_threshold: float = 1.5
) -> DataFrame:
    """Compute each load generator's slowdown relative to its peers on the same requests, using successful samples only.

    An overloaded generator adds its own latency to every measurement, which distorts the run's results.
    """
    request_totals = (
        filter_timed_samples(samples)
        .filter("status = 'OK'")
        .groupBy(*REQUEST_KEYS, "lg_id")
        .agg(*exprs("count(*) AS n", "sum(response_time) AS time_ms"))
    )
    with_peer_mean = with_group_aggregates(
        request_totals, REQUEST_KEYS, "sum(n) AS all_n", "sum(time_ms) AS all_ms"
    ).selectExpr("*", "try_divide(all_ms - time_ms, all_n - n) AS peer_ms")
    generator_metrics = with_peer_mean.groupBy(*GENERATOR_KEYS).agg(
        *exprs(
            "sum(n) AS samples",
            "sum(IF(peer_ms IS NULL, 0, n)) AS compared",
            "try_divide(sum(IF(peer_ms IS NULL, 0, time_ms)), sum(n * peer_ms)) AS slowdown",
        )
    )
    return with_group_aggregates(
        generator_metrics, ["build_id"], "sum(samples) AS build_samples"
    ).selectExpr(
        *GENERATOR_KEYS,
        "samples",
        "samples / build_samples AS share",
        "compared",
        "slowdown",
        f"coalesce(slowdown > {slowdown_threshold}, false) AS suspect",
    )


def summarize_ingestion_quality(samples: DataFrame) -> DataFrame:
    """Compute row counts and data quality metrics per build. Duplicates match on every column except `stored_at`."""
    dedup_columns = [column for column in samples.columns if column != "stored_at"]
    # Duplicates are rare, so map-side aggregation would only waste memory. They always share a time slot.
    slotted_samples = samples.selectExpr(
        *dedup_columns, "unix_seconds(ts) DIV 10 AS slot"
    )
    row_counts = (
        slotted_samples.repartition(
            estimate_num_partitions(samples), "build_id", "lg_id", "slot"
        )
        .groupBy(*slotted_samples.columns)
        .count()
    )
    return row_counts.groupBy("build_id").agg(
        *exprs(
            "sum(count) AS points",
            "count(DISTINCT lg_id) AS generators",
            "sum(IF(response_time IS NULL, count, 0)) AS untimed",
            "sum(IF(response_time < 0, count, 0)) AS negative",
            "sum(IF(status IN ('OK', 'KO'), 0, count)) AS odd_status",
            "sum(count - 1) AS repeats",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
            "sum(coalesce(response_time, 0) * count) AS response_time_sum",
        )
    )
