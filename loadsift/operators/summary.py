"""Summary metrics for comparing builds: per request, and for the whole build under the name All/All.

Only timed samples (those with a response time) are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.functions.labels import summary_class_index
from loadsift.functions.numbers import ratio
from loadsift.functions.sql import exprs
from loadsift.operators.percentiles import (
    MAX,
    MEAN,
    MIN,
    TOTAL,
    count_values,
    array_value_counts,
    aggregate_value_counts,
    linear_percentile,
    array_linear_percentile,
    nearest_rank_percentile,
    array_nearest_rank_percentile,
    sum_exprs,
)
from loadsift.operators.skew import salt_buckets_per_key, estimate_num_partitions
from loadsift.schemas import (
    CODE_COUNT_COLUMNS,
    GENERATOR_KEYS,
    REQUEST_KEYS,
    SUMMARY_COLUMNS,
    SUMMARY_PERCENTS,
    TEST_ENV_KEYS,
)

WHOLE_BUILD = "All"
HAS_WHOLE_BUILD_NAME = f"(request_name = '{WHOLE_BUILD}' AND method = '{WHOLE_BUILD}')"
TOTALS_COLUMNS = [
    "build_id",
    "min",
    "max",
    "mean",
    "pct50",
    "pct95",
    "throughput",
    "ko",
    "total",
    "true_throughput",
]

_GROUP_KEYS = [*REQUEST_KEYS, "whole_build"]
# Avoid `count_if`, which would project each condition as an extra column on every sample before the sort.
_COUNTERS = {
    "ok": "count(IF(passed, 1, NULL))",
    "ko": "count(IF(NOT passed, 1, NULL))",
    **{
        name: f"count(IF(code = {code}, 1, NULL))"
        for code, name in enumerate(CODE_COUNT_COLUMNS)
    },
    "time_sum": "sum(value)",
}
_MEASURED_PERCENTS = {"measured_pct50": 50, "measured_pct95": 95}
_SAMPLE_TIME_AGGS = ["min(ts) AS first_ts", "max(ts) AS last_ts"]
_MERGED_TIME_AGGS = ["min(first_ts) AS first_ts", "max(last_ts) AS last_ts"]
_FIRST_RESPONSE_TIME = "-min(struct(first_ts, -CAST(value AS BIGINT) AS negated)).negated AS first_response_time"
# A sample's timestamp is its end time, so the run duration also includes the first sample's response time.
_DURATION = "unix_seconds(last_ts) - unix_seconds(first_ts) + first_response_time DIV 1000 AS duration"
_THROUGHPUT = f"{ratio('total', 'duration', 3)} AS throughput"


def filter_timed_samples(samples: DataFrame) -> DataFrame:
    """Return the samples with a non-null response time."""
    return samples.filter("response_time IS NOT NULL")


def compute_request_metrics(samples: DataFrame) -> DataFrame:
    """Compute all metrics needed by summaries and SLA checks in one scan of the raw samples.

    Returns one row per request, plus a `whole_build` row that also has the build's nearest-rank percentiles and its
    first and last sample. Most builds fit in one bucket, so their percentiles are read from its sorted response times.
    Percentiles are not additive, so the salt buckets of a skewed build emit value counts, which are merged and ranked.
    """
    num_partitions = estimate_num_partitions(samples)
    merged_percentiles, array_percentiles = {}, {}
    for percent in SUMMARY_PERCENTS:
        merged_percentiles[f"pct{percent}"], array_percentiles[f"pct{percent}"] = (
            linear_percentile(percent),
            array_linear_percentile("times", percent),
        )
    for name, percent in _MEASURED_PERCENTS.items():
        merged_percentiles[name], array_percentiles[name] = nearest_rank_percentile(
            percent
        ), array_nearest_rank_percentile("times", percent)
    bucket_fields = ["lot", *_COUNTERS, "first_sample", "last_ts", "times[0] AS min"]
    bucket_fields += [
        f"IF(crowded, NULL, {percentile}) AS {name}"
        for name, percentile in array_percentiles.items()
    ]
    collapsed_counts = "array(struct(element_at(times, -1) AS value, size(times) AS n))"
    counts = (
        _collect_sorted_buckets(samples, num_partitions)
        .selectExpr(
            *_GROUP_KEYS,
            f"struct({', '.join(bucket_fields)}) AS of_lot",
            f"IF(crowded, {array_value_counts('times')}, {collapsed_counts}) AS counts",
        )
        .selectExpr(
            *_GROUP_KEYS, "of_lot", "posexplode_outer(counts) AS (place, counted)"
        )
        # Keep the bucket-level metrics on the first exploded row only.
        .selectExpr(*_GROUP_KEYS, "counted.*", "IF(place = 0, of_lot, NULL) AS of_lot")
        .repartition(num_partitions, "value", *_GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, "value", "of_lot")
        .agg(*exprs(f"{TOTAL} AS n"))
    )
    metrics = aggregate_value_counts(
        counts,
        _GROUP_KEYS,
        f"{TOTAL} AS total",
        *(
            f"sum(of_lot.{name}) AS {name}"
            for name in ("ok", "ko", *CODE_COUNT_COLUMNS)
        ),
        "CAST(min(of_lot.min) AS BIGINT) AS min",
        f"{MAX} AS max",
        "sum(of_lot.time_sum) AS time_sum",
        *(
            f"coalesce(max(of_lot.{name}), {percentile}) AS {name}"
            for name, percentile in merged_percentiles.items()
        ),
        "min(of_lot.first_sample.ts) AS first_ts",
        "max(of_lot.last_ts) AS last_ts",
        "-min(first_sample.negated) AS first_response_time",
        tasks=num_partitions,
        of_group={"first_sample": "min(of_lot.first_sample)"},
    )
    # A real request named All/All counts towards the whole build, but its own row is dropped to avoid a key collision.
    return metrics.filter(f"whole_build OR NOT {HAS_WHOLE_BUILD_NAME}").fillna(
        WHOLE_BUILD, ["request_name", "method"]
    )


def summarize_runs(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Add run tags, duration, throughput and mean to `compute_request_metrics` output, dropping builds with no run."""
    durations = metrics.filter("whole_build").selectExpr("build_id", _DURATION)
    builds = runs.select("build_id", *TEST_ENV_KEYS, "test_type").join(
        durations, "build_id"
    )
    return metrics.join(builds, "build_id").selectExpr(
        "*", _THROUGHPUT, f"{ratio('time_sum', 'total', 2)} AS mean"
    )


def to_comparison_rows(summary: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Convert a summary to the comparison table schema, excluding the write timestamp."""
    columns = [
        f"CAST({name} AS DOUBLE) AS {name}" if name in ("min", "max") else name
        for name in SUMMARY_COLUMNS
    ]
    return summary.join(user_counts, "build_id").selectExpr(*columns)


def run_totals(summary: DataFrame, double_count: bool = True) -> DataFrame:
    """Compute the metrics checked by run-wide SLA rules, along with each run's project, test and environment.

    Percentiles are nearest-rank. If `double_count` is set, `throughput`, `ko` and `total` sum all summary rows,
    including the whole-build row; existing rules are tuned to that. `true_throughput` is never double-counted.
    """

    def whole_build_agg(metric: str) -> str:
        return f"max(IF(whole_build, {metric}, NULL))"

    included_rows = summary if double_count else summary.filter("whole_build")
    return included_rows.groupBy("build_id", *TEST_ENV_KEYS).agg(
        *exprs(
            f"{whole_build_agg('min')} AS min",
            f"{whole_build_agg('max')} AS max",
            f"CAST({ratio(whole_build_agg('time_sum'), whole_build_agg('total'), 0)} AS BIGINT) AS mean",
            f"{whole_build_agg('measured_pct50')} AS pct50",
            f"{whole_build_agg('measured_pct95')} AS pct95",
            "CAST(round(sum(CAST(throughput AS DECIMAL(22, 3))), 2) AS DOUBLE) AS throughput",
            "sum(ko) AS ko",
            "sum(total) AS total",
            f"{whole_build_agg('throughput')} AS true_throughput",
        )
    )


def compute_build_durations(samples: DataFrame) -> DataFrame:
    """Compute each build's first and last sample timestamps, duration in whole seconds and throughput.

    Ties for the first sample go to the slowest one. That requires a sort, so samples are pre-aggregated by value.
    """
    counts = count_values(
        filter_timed_samples(samples), ["build_id"], "response_time", *_SAMPLE_TIME_AGGS
    )
    builds = counts.groupBy("build_id").agg(
        *exprs(f"{TOTAL} AS total", *_MERGED_TIME_AGGS, _FIRST_RESPONSE_TIME)
    )
    return builds.selectExpr("*", _DURATION, _THROUGHPUT)


def user_counts(users: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each run's virtual users as the sum of its load generators' peak user counts."""
    peaks = (
        users.filter("user_count IS NOT NULL")
        .groupBy(*GENERATOR_KEYS)
        .agg(*exprs("max(user_count) AS peak"))
    )
    builds = peaks.groupBy("build_id").agg(
        *exprs("count(*) AS generators", "sum(peak) AS users")
    )
    return runs.select("build_id").join(builds, "build_id", "left").fillna(0)


def compute_nearest_rank_percentiles(samples: DataFrame) -> DataFrame:
    """Compute each request's min, max, mean and nearest-rank percentiles, which are always observed values."""
    return aggregate_value_counts(
        count_values(filter_timed_samples(samples), REQUEST_KEYS, "response_time"),
        REQUEST_KEYS,
        f"{TOTAL} AS total",
        f"{MIN} AS min",
        f"{MAX} AS max",
        f"{MEAN} AS mean",
        *(
            f"{nearest_rank_percentile(percent)} AS pct{percent}"
            for percent in SUMMARY_PERCENTS
        ),
    )


def compute_running_totals(samples: DataFrame) -> DataFrame:
    """Compute the per-request metrics that need only constant state and are therefore suitable for streaming."""
    return (
        filter_timed_samples(samples)
        .groupBy(*REQUEST_KEYS)
        .agg(
            *exprs(
                "count(*) AS total",
                "count_if(status = 'OK') AS ok",
                "count_if(status = 'KO') AS ko",
                "CAST(min(response_time) AS BIGINT) AS min",
                "CAST(max(response_time) AS BIGINT) AS max",
                "sum(response_time) / count(*) AS mean",
                *_SAMPLE_TIME_AGGS,
            )
        )
    )


def _collect_sorted_buckets(samples: DataFrame, num_partitions: int) -> DataFrame:
    """Collect each bucket's sorted response `times` and counters, both per request and across all requests.

    A bucket is a whole build, or an evenly salted slice of a skewed (`crowded`) one, so array sizes stay bounded as
    traffic grows. Skewed builds are found by an initial scan that reads only the build IDs.
    """
    hashed_samples = samples.withColumn("build_hash", F.xxhash64("build_id"))
    num_buckets = salt_buckets_per_key(
        hashed_samples.groupBy("build_hash").count(), ["build_hash"]
    )
    rollup_columns = {
        name: F.expr(f"IF(whole_build, NULL, {name})")
        for name in ("request_name", "method")
    }
    request_buckets = (
        filter_timed_samples(hashed_samples)
        .withColumn("lots", num_buckets)
        .selectExpr(
            *REQUEST_KEYS,
            "ts",
            "response_time AS value",
            "CASE status WHEN 'OK' THEN true WHEN 'KO' THEN false END AS passed",
            f"{summary_class_index('status_code')} AS code",
            "IF(lots > 1, pmod(hash(ts, response_time), lots), NULL) AS lot",
        )
        .repartition(num_partitions, "build_id", "lot")
        # Collecting the lists sorts by string keys. A cheap pre-sort on one numeric hash leaves it nothing to reorder.
        .withColumn("list_hash", F.xxhash64(*REQUEST_KEYS, "lot"))
        .sortWithinPartitions("list_hash")
        .groupBy("list_hash", *REQUEST_KEYS, "lot")
        .agg(
            *exprs(
                "collect_list(value) AS times",
                *(f"{counter} AS {name}" for name, counter in _COUNTERS.items()),
                "min(struct(ts, -CAST(value AS BIGINT) AS negated)) AS first_sample",
                "max(ts) AS last_ts",
            )
        )
    )
    return (
        request_buckets.selectExpr("*", "explode(array(false, true)) AS whole_build")
        .withColumns(rollup_columns)
        .groupBy(*_GROUP_KEYS, "lot")
        .agg(
            *exprs(
                "sort_array(flatten(collect_list(times))) AS times",
                *sum_exprs(_COUNTERS),
                "min(first_sample) AS first_sample",
                "max(last_ts) AS last_ts",
                "lot IS NOT NULL AS crowded",
            )
        )
    )
