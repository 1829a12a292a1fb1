"""Streaming dashboard metrics for running tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.functions.labels import FAILED
from loadsift.functions.sql import exprs
from loadsift.functions.times import bucket_end
from loadsift.operators import downsampling
from loadsift.operators.buckets import validate_widths, span_end
from loadsift.operators.downsampling import (
    REQUEST_POINT_KEYS,
    SERIES_KEYS,
    USER_POINT_KEYS,
    BUCKET_WIDTHS,
)
from loadsift.operators.summary import compute_running_totals
from loadsift.operators.timeline import CHART_BUCKET_KEYS, CHART_SECONDS
from loadsift.schemas import REQUEST_KEYS
from loadsift.sources.tables import Tables
from loadsift.streaming.incremental import Rollup, RunningAggregate


class RequestPoints(Rollup):
    """Downsample request samples into dashboard points. A late sample updates only the buckets it falls in."""

    name = "request_points"
    sources = ("request_samples",)
    key = REQUEST_POINT_KEYS
    partition_by = ("width_s",)
    arranged = True
    scope = (*SERIES_KEYS, "span_end")
    clock = "span_end"

    def __init__(
        self, inputs: Tables, folder: str, widths: Sequence[int] = BUCKET_WIDTHS
    ):
        super().__init__(inputs, folder)
        self.widths = validate_widths(widths)

    def results_of(self, batch: DataFrame) -> DataFrame:
        return downsampling.request_points(batch, self.widths)

    def condense(self, batch: DataFrame) -> DataFrame:
        observations = downsampling.to_observations(batch, self.widths)
        return self.merge(
            observations.selectExpr(
                "*", f"{span_end(self.widths)} AS span_end", "1 AS n", "true AS fresh"
            )
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        grouped = partials.groupBy(*self.scope, "ts", "value", "code")
        return grouped.agg(*exprs("sum(n) AS n", "bool_or(fresh) AS fresh"))

    def combine(self, partials: DataFrame) -> DataFrame:
        observations = partials.selectExpr(
            *SERIES_KEYS,
            "ts",
            "value",
            "code",
            "explode(array_repeat(fresh, int(n))) AS fresh",
        )
        return downsampling.aggregate_observations(observations, self.widths)


class UserPoints(RunningAggregate):
    """Aggregate user samples into peaks per load generator, enriched with run metadata as of processing time."""

    name = "user_points"
    sources = ("user_samples",)
    key = USER_POINT_KEYS
    partition_by = ("width_s",)

    def __init__(
        self, inputs: Tables, folder: str, widths: Sequence[int] = BUCKET_WIDTHS
    ):
        super().__init__(inputs, folder)
        self.widths = validate_widths(widths)

    def prepare(self, user_samples: DataFrame, /) -> DataFrame:
        return downsampling.generator_user_points(user_samples, self.widths)

    def results_of(self, batch: DataFrame) -> DataFrame:
        return downsampling.tag_user_points(batch, self.inputs["test_runs"])


class BuildProgress(RunningAggregate):
    """Aggregate request samples into running totals per request."""

    name = "build_progress"
    sources = ("request_samples",)
    key = REQUEST_KEYS

    def prepare(self, samples: DataFrame, /) -> DataFrame:
        return compute_running_totals(samples)


class BuildTimeline(RunningAggregate):
    """Aggregate request and user samples into a load chart per build.

    The two streams are unioned rather than joined, so neither waits for the other.
    """

    name = "build_timeline"
    sources = ("request_samples", "user_samples")
    key = CHART_BUCKET_KEYS

    def prepare(self, samples: DataFrame, user_samples: DataFrame, /) -> DataFrame:
        requests = samples.selectExpr("build_id", "ts", f"{FAILED} AS failed")
        reports = user_samples.filter("active IS NOT NULL").selectExpr(
            "build_id", "ts", "struct(lg_id, active) AS report"
        )
        return (
            requests.unionByName(reports, allowMissingColumns=True)
            .groupBy(
                *exprs("build_id", f"{bucket_end('ts', CHART_SECONDS)} AS bucket_end")
            )
            .agg(
                *exprs(
                    "count(failed) AS total",
                    "count_if(failed) AS ko",
                    "collect_set(report) AS reports",
                )
            )
        )

    def results_of(self, batch: DataFrame) -> DataFrame:
        peaks_expr = "filter(reports, (report, place) -> NOT report.lg_id <=> get(reports, place + 1).lg_id)"
        return batch.withColumn("reports", F.sort_array("reports")).selectExpr(
            *CHART_BUCKET_KEYS,
            "total",
            "ko",
            f"total / {CHART_SECONDS} AS throughput",
            f"IF(size(reports) = 0, NULL, aggregate({peaks_expr}, 0L, (users, peak) -> users + peak.active)) AS active",
            "try_divide(throughput, active) AS per_user",
        )
