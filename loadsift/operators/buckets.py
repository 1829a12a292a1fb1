"""Compute exact response-time metrics per series and tumbling bucket, for several bucket widths at once.

Time is divided into spans whose length is the least common multiple of the bucket widths. Each span of each series
uses one of two strategies, which give the same result:

* A regular span is shuffled as a single array with eight bytes per sample. For each width the array is sorted by
  bucket and response time, after which every metric is a lookup.
* A span too large for an array is aggregated to counts per bucket and response time, which are distributed across
  the cluster and ranked by a sort that can spill to disk.

Intermediate steps replace the series keys with a 128-bit fingerprint, as the keys are many times the size of a sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsift.functions.sql import exprs, evaluate_once
from loadsift.functions.times import SECONDS_PER_DAY, bucket_end, bucket_number
from loadsift.operators.percentiles import (
    MAX,
    MIN,
    TOTAL,
    count_values,
    aggregate_value_counts,
    linear_percentile,
    count_where,
)
from loadsift.operators.skew import estimate_num_partitions
from loadsift.schemas import CODE_COUNT_COLUMNS
from loadsift.scratch import materialize

BUCKET_KEYS = ["width_s", "bucket_end"]
PERCENTILES = {"median": 50, "pct90": 90, "pct95": 95, "pct99": 99}
METRIC_COLUMNS = ["total", "min", "max", *PERCENTILES, *CODE_COUNT_COLUMNS]

# Maximum array length: 8 MB, or ten minutes of one load generator sending the same request 1,600 times per second.
SPAN_SAMPLES = 1_000_000
# If more spans than this are oversized, all spans use the value-count strategy.
MOST_LISTED_SPANS = 10_000

# Fewer samples than this don't justify the overhead of a task and its output files.
_LEAST_TASK_SAMPLES = 75_000
# Groups are hash-partitioned, so the load is balanced only if each task gets several.
_GROUPS_PER_TASK = 4
_FINGERPRINT_KEYS = ["fingerprint_low", "fingerprint_high"]

# Packed sample layout, from the most significant bits: second within the span, response time biased to be non-negative,
# fresh flag, and code. Packed values therefore sort by time, then by response time.
_SECOND_SHIFT = 36
_VALUE_SHIFT = 4
_VALUE_MASK = 2**32 - 1
_VALUE_BIAS = 2**31
_FRESH_BIT = 0b1000
_CODE_MASK = 0b0111


def validate_widths(widths: Sequence[int]) -> list[int]:
    """Return the sorted, distinct widths in seconds. Each must divide a day so that its buckets stay aligned to midnight."""
    if not widths or any(
        not isinstance(width, int) or width < 1 or SECONDS_PER_DAY % width
        for width in widths
    ):
        raise ValueError(
            f"Widths must be whole seconds that divide a day, got {list(widths)}"
        )
    return sorted(set(widths))


def span_number(widths: Sequence[int]) -> str:
    """Return the SQL expression for the index of the span containing `ts`."""
    return bucket_number("ts", math.lcm(*validate_widths(widths)))


def span_end(widths: Sequence[int]) -> str:
    """Return the SQL expression for the end of the span containing `ts`."""
    return bucket_end("ts", math.lcm(*validate_widths(widths)))


def explode_buckets(rows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode each row into one row per `width_s` and add the `bucket_end` for its `ts`."""
    return _explode_widths(rows, widths).selectExpr(
        "*", f"{bucket_end('ts', 'width_s')} AS bucket_end"
    )


def compute_bucket_metrics(
    observations: DataFrame, series_keys: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Compute the `METRIC_COLUMNS` for each series and non-empty bucket of each width.

    `observations` has one row per sample: its series keys, `ts`, the response time as an int `value`, and a `code` that
    indexes `CODE_COUNT_COLUMNS`. If it also has a `fresh` flag, only buckets with a fresh sample are returned.
    """
    only_fresh = "fresh" in observations.columns
    fingerprint = [
        f"xxhash64({seed}, {', '.join(series_keys)}, span) AS {column}"
        for seed, column in enumerate(_FINGERPRINT_KEYS)
    ]
    with_span = observations.selectExpr("*", f"{span_number(widths)} AS span")
    spans = materialize(
        with_span.groupBy(*series_keys, "span").count().selectExpr("*", *fingerprint)
    )
    samples = with_span.selectExpr(
        *fingerprint, "ts", "value", "code", "fresh" if only_fresh else "true AS fresh"
    )

    oversized_spans = (
        spans.filter(f"count > {SPAN_SAMPLES}")
        .select("fingerprint_low")
        .take(MOST_LISTED_SPANS + 1)
    )
    if not oversized_spans:
        buckets = _metrics_from_sorted_arrays(samples, spans, widths)
    elif len(oversized_spans) > MOST_LISTED_SPANS:
        buckets = _metrics_from_value_counts(samples, spans, widths)
    else:
        is_oversized = f"fingerprint_low IN ({', '.join(f'{span.fingerprint_low}L' for span in oversized_spans)})"
        regular_buckets = _metrics_from_sorted_arrays(
            samples.filter(f"NOT {is_oversized}"), spans, widths
        )
        buckets = regular_buckets.unionByName(
            _metrics_from_value_counts(samples.filter(is_oversized), spans, widths)
        )
    return (buckets.filter("fresh") if only_fresh else buckets).select(
        *series_keys, *BUCKET_KEYS, *METRIC_COLUMNS
    )


def _metrics_from_value_counts(
    samples: DataFrame, spans: DataFrame, widths: Sequence[int]
) -> DataFrame:
    group_keys = [*_FINGERPRINT_KEYS, *BUCKET_KEYS]
    metrics = aggregate_value_counts(
        count_values(
            explode_buckets(samples, widths), [*group_keys, "code", "fresh"], "value"
        ),
        group_keys,
        f"{TOTAL} AS total",
        f"{MIN} AS min",
        f"{MAX} AS max",
        *(
            f"{linear_percentile(percent)} AS {name}"
            for name, percent in PERCENTILES.items()
        ),
        *(
            f"{count_where(f'code = {code}')} AS {name}"
            for code, name in enumerate(CODE_COUNT_COLUMNS)
        ),
        "bool_or(fresh) AS fresh",
    )
    return metrics.join(spans, _FINGERPRINT_KEYS)


def _metrics_from_sorted_arrays(
    samples: DataFrame, spans: DataFrame, widths: Sequence[int]
) -> DataFrame:
    span_s = math.lcm(*widths)
    packed = f"""shiftleft(pmod(unix_seconds(ts), {span_s}), {_SECOND_SHIFT})
                 | shiftleft(value + {_VALUE_BIAS}L, {_VALUE_SHIFT}) | IF(fresh, {_FRESH_BIT}, 0) | code"""
    arrays = (
        samples.selectExpr(*_FINGERPRINT_KEYS, f"{evaluate_once(packed)} AS sample")
        .groupBy(*_FINGERPRINT_KEYS)
        .agg(*exprs("collect_list(sample) AS samples"))
        .join(spans, _FINGERPRINT_KEYS)
    )
    keys = [*spans.columns, "width_s"]
    return _split_into_buckets(
        _explode_widths(_repartition_by_day(arrays, spans, span_s), widths), keys
    ).selectExpr(
        *keys,
        f"timestamp_seconds(span * {span_s} + {_unpack_second('samples[0]')} + width_s) AS bucket_end",
        "CAST(size(samples) AS BIGINT) AS total",
        f"{_unpack_biased_value('samples[0]')} - {_VALUE_BIAS} AS min",
        f"{_unpack_biased_value('element_at(samples, -1)')} - {_VALUE_BIAS} AS max",
        *(
            f"{_percentile_of_samples(percent)} AS {name}"
            for name, percent in PERCENTILES.items()
        ),
        *(
            f"{_count_of_code(code)} AS {name}"
            for code, name in enumerate(CODE_COUNT_COLUMNS)
        ),
        "fresh",
    )


def _repartition_by_day(arrays: DataFrame, spans: DataFrame, span_s: int) -> DataFrame:
    """Repartition spans by day and salt, so their many buckets can be written to daily partitions without a shuffle."""
    day_expr = f"floor(span * {span_s} / {SECONDS_PER_DAY})"
    daily_counts = dict(spans.groupBy(*exprs(day_expr)).sum("count").collect())
    total_samples = sum(daily_counts.values())
    num_partitions = min(
        estimate_num_partitions(spans, total_samples),
        1 + total_samples // _LEAST_TASK_SAMPLES,
    )
    if num_partitions == 1:
        return arrays
    salts_per_day = ", ".join(
        f"{day}L, {math.ceil(count / total_samples * num_partitions * _GROUPS_PER_TASK)}"
        for day, count in daily_counts.items()
    )
    return arrays.repartition(
        num_partitions,
        *exprs(day_expr, f"pmod(fingerprint_low, map({salts_per_day})[{day_expr}])"),
    )


def _split_into_buckets(arrays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per bucket with its sorted `samples` and their `codes`. Sample times are floored to the bucket start."""
    # Non-nullable elements let Spark sort the array as primitives.
    offset_in_bucket = f"coalesce({_unpack_second('sample')} % width_s, 0)"
    sorted_samples = f"sort_array(transform(samples, sample -> sample - shiftleft({offset_in_bucket}, {_SECOND_SHIFT})))"
    same_bucket = f"{_unpack_second('get(samples, place - 1)')} <=> {_unpack_second('get(samples, place)')}"
    return (
        arrays.selectExpr(*keys, f"{sorted_samples} AS samples")
        .selectExpr(
            "*",
            f"filter(sequence(0, size(samples)), place -> NOT ({same_bucket})) AS edges",
            f"transform(samples, sample -> sample & {_CODE_MASK}) AS codes",
            f"transform(samples, sample -> sample & {_FRESH_BIT}) AS marks",
        )
        .selectExpr("*", "posexplode(slice(edges, 2, size(edges))) AS (bucket, edge)")
        .selectExpr("*", "edges[bucket] + 1 AS start", "edge - edges[bucket] AS length")
        .selectExpr(
            *keys,
            "slice(samples, start, length) AS samples",
            "slice(codes, start, length) AS codes",
            "array_max(slice(marks, start, length)) > 0 AS fresh",
        )
    )


def _percentile_of_samples(percent: int) -> str:
    """Return the equivalent of `percentiles.linear_percentile` for the sorted `samples` array.

    Doubles represent all the integers involved exactly and avoid overflow checks, which would dominate the cost.
    """
    position = f"(size(samples) - 1D) * {percent}"
    lower_index = f"floor({position} / 100)"
    upper_index = f"ceil({position} / 100)"
    lower_value, upper_value = (
        _unpack_biased_value(f"get(samples, CAST({index} AS INT))")
        for index in (lower_index, upper_index)
    )
    weight_pct = f"({position} - {lower_index} * 100D)"
    return f"CAST(({lower_value} * (100 - {weight_pct}) + {upper_value} * {weight_pct}) / 100 - {_VALUE_BIAS} AS BIGINT)"


def _count_of_code(code: int) -> str:
    """Return the SQL expression that counts occurrences of `code` in `codes`.

    The lambda excludes the metrics from whole-stage codegen, whose single huge method the JVM is slow to optimize.
    """
    return f"IF(array_contains(codes, {code}L), size(filter(codes, code -> code = {code}L)), 0L)"


def _unpack_biased_value(sample: str) -> str:
    return f"(shiftright({sample}, {_VALUE_SHIFT}) & {_VALUE_MASK})"


def _unpack_second(sample: str) -> str:
    return f"shiftright({sample}, {_SECOND_SHIFT})"


def _explode_widths(rows: DataFrame, widths: Sequence[int]) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"explode(array({', '.join(map(str, validate_widths(widths)))})) AS width_s",
    )
