"""Metrics and checks for CSV result files, computed from the output of `sources.jtl.parse_results`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsift.functions.numbers import percent, ratio
from loadsift.functions.sql import exprs, map_lookup
from loadsift.operators.gates import FIXED_LIMITS, Limits
from loadsift.operators.percentiles import (
    count_values,
    aggregate_value_counts,
    linear_percentile,
    sum_exprs,
)
from loadsift.operators.skew import broadcast_if_small
from loadsift.schemas import GENERATOR_KEYS
from loadsift.sources.jtl import samples

FILE_LABEL_KEYS = [*GENERATOR_KEYS, "request_name"]

# Unit used for each target in test reports.
UNITS = {"response_time": "ms", "throughput": "req/s", "error_rate": "%"}

# CSV values are unvalidated and may hold any bigint, so arithmetic uses a wider type to avoid overflow.
_WIDE_DECIMAL = "DECIMAL(22, 0)"


def count_by_label(
    records: DataFrame, keys: Sequence[str] = FILE_LABEL_KEYS
) -> DataFrame:
    """Count total and successful samples per label and response time. Counts can be merged across batches."""
    return count_values(samples(records), keys, "response_time", "count_if(ok) AS ok")


def summarize_labels(
    counts: DataFrame, keys: Sequence[str] = FILE_LABEL_KEYS
) -> DataFrame:
    """Aggregate the output of `count_by_label` into successes, failures and the 95th percentile per label."""
    return aggregate_value_counts(
        counts,
        keys,
        "sum(ok) AS ok",
        "sum(n - ok) AS ko",
        f"{linear_percentile(95, _WIDE_DECIMAL)} AS pct95",
    )


def compute_file_totals(records: DataFrame) -> DataFrame:
    """Compute each file's line counts by kind, duration, error rate and throughput.

    Throughput counts successful samples only.
    """
    sample_filter = "FILTER (WHERE kind = 'sample')"
    kinds = {
        "samples": "sample",
        "headers": "header",
        "children": "child",
        "unparsed": "unparsed",
        "blank": "blank",
    }
    file_stats = records.groupBy(*GENERATOR_KEYS).agg(
        *exprs(
            *(f"count_if(kind = '{kind}') AS {name}" for name, kind in kinds.items()),
            f"count_if(ok) {sample_filter} AS ok",
            f"min(struct(time_ms, line_no, response_time)) {sample_filter} AS earliest",
            f"max(time_ms) {sample_filter} AS last_ms",
        )
    )
    return file_stats.selectExpr(
        *GENERATOR_KEYS,
        *kinds,
        "ok",
        f"(CAST(last_ms AS {_WIDE_DECIMAL}) - earliest.time_ms + earliest.response_time) DIV 1000 AS duration",
        f"{ratio('ok', 'duration', 2)} AS throughput",
        f"{percent('samples - ok', 'samples')} AS error_rate",
    )


def check_fixed_limits(
    labels: DataFrame, totals: DataFrame, limits: Limits = FIXED_LIMITS
) -> DataFrame:
    """Check each file's throughput and error rate, and each label's 95th percentile, against fixed limits."""
    file_checks = totals.selectExpr(
        *GENERATOR_KEYS,
        "'all' AS scope",
        f"""stack(2, 'throughput', throughput, {limits.throughput}, 'error_rate', error_rate, {limits.error_rate})
            AS (target, value, threshold)""",
    )
    label_checks = labels.selectExpr(
        *GENERATOR_KEYS,
        "request_name AS scope",
        "'response_time' AS target",
        "CAST(pct95 AS DOUBLE) AS value",
        f"{limits.response_time} AS threshold",
    )
    checks = file_checks.unionByName(label_checks).filter("value IS NOT NULL")
    return checks.selectExpr(
        *GENERATOR_KEYS,
        "target",
        "scope",
        "value",
        "threshold",
        f"{map_lookup('target', UNITS)} AS unit",
        "IF(IF(target = 'throughput', value < threshold, value > threshold), 'FAILED', 'PASSED') AS status",
    )


def compute_time_breakdown(records: DataFrame) -> DataFrame:
    """Compute mean connect, wait and download times per request, over samples with consistent timings."""
    has_valid_timings = (
        "0 <= connect_time AND connect_time <= latency AND latency <= response_time"
    )
    phases = {
        "connect": "connect_time",
        "wait": "latency - connect_time",
        "download": "response_time - latency",
    }
    return (
        samples(records)
        .groupBy("build_id", "request_name")
        .agg(
            *exprs(
                "count(*) AS samples",
                f"count_if({has_valid_timings}) AS usable",
                *(
                    f"avg(IF({has_valid_timings}, {duration}, NULL)) AS {phase}_ms"
                    for phase, duration in phases.items()
                ),
                "try_sum(coalesce(bytes, 0)) AS bytes",
            )
        )
    )


def reconcile(
    records: DataFrame, files: DataFrame, stored_samples: DataFrame
) -> DataFrame:
    """Count the samples in the file, in the sample store and in both, for each label in `files`.

    Both sides are counted per millisecond rather than joined, so duplicate samples cannot cause join fan-out.
    """
    from_files = samples(records).selectExpr(
        *FILE_LABEL_KEYS, "time_ms", "1 AS in_file", "0 AS in_store"
    )
    from_store = stored_samples.join(
        broadcast_if_small(files), GENERATOR_KEYS, "left_semi"
    ).selectExpr(
        *FILE_LABEL_KEYS, "unix_millis(ts) AS time_ms", "0 AS in_file", "1 AS in_store"
    )
    count_aggs = sum_exprs(["in_file", "in_store"])
    counts_per_ms = (
        from_files.unionByName(from_store)
        .groupBy(*FILE_LABEL_KEYS, "time_ms")
        .agg(*exprs(*count_aggs))
    )
    counts_per_label = counts_per_ms.groupBy(*FILE_LABEL_KEYS).agg(
        *exprs(*count_aggs, "sum(least(in_file, in_store)) AS matched")
    )
    return counts_per_label.selectExpr(
        "*", "in_file - matched AS only_file", "in_store - matched AS only_store"
    )
