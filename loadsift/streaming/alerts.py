"""Streaming alerts for running tests. An alert is retracted if later rows invalidate it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.numbers import ratio
from loadsift.functions.sql import exprs
from loadsift.functions.times import bucket_end
from loadsift.operators import episodes, sla
from loadsift.operators.percentiles import (
    MAX,
    MIN,
    SUM,
    TOTAL,
    count_values,
    aggregate_value_counts,
    linear_percentile,
)
from loadsift.operators.summary import filter_timed_samples
from loadsift.schemas import (
    GENERATOR_KEYS,
    REQUEST_KEYS,
    SUMMARY_PERCENTS,
    TEST_ENV_KEYS,
)
from loadsift.streaming.incremental import Rollup


class SlaAlerts(Rollup):
    """Check request samples against SLA rules, emitting one alert per minute, request and violated rule.

    Run-wide and throughput rules are skipped, since a test may cover only part of a minute.
    """

    name = "sla_alerts"
    sources = ("request_samples",)
    key = scope = (*REQUEST_KEYS, "bucket_end")
    clock = "bucket_end"
    retracts = True

    def condense(self, batch: DataFrame) -> DataFrame:
        group_keys = [*REQUEST_KEYS, f"{bucket_end('ts', 60)} AS bucket_end"]
        return count_values(
            filter_timed_samples(batch),
            group_keys,
            "response_time",
            "count_if(status = 'KO') AS ko",
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.scope, "value").agg(
            *exprs("sum(n) AS n", "sum(ko) AS ko")
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        minute_metrics = aggregate_value_counts(
            partials,
            self.scope,
            f"{TOTAL} AS total",
            "sum(ko) AS ko",
            f"{MIN} AS min",
            f"{MAX} AS max",
            f"{ratio(SUM, TOTAL, 2)} AS mean",
            *(
                f"{linear_percentile(percent)} AS pct{percent}"
                for percent in SUMMARY_PERCENTS
            ),
            "CAST(NULL AS DOUBLE) AS throughput",
        )
        enriched = minute_metrics.join(
            self.inputs["test_runs"].select("build_id", *TEST_ENV_KEYS), "build_id"
        )
        checks = sla.check_requests(
            enriched, self.inputs["sla_rules"].filter("target <> 'throughput'")
        )
        return checks.filter("color = 'red'").select(
            *self.scope, "rule_id", "target", "total", "metric", "value"
        )


class GeneratorGaps(Rollup):
    """Detect load generator reporting gaps from user samples. A late heartbeat splits or closes the gap it falls in."""

    name = "generator_gaps"
    sources = ("user_samples",)
    key = scope = GENERATOR_KEYS
    retracts = True

    def condense(self, batch: DataFrame) -> DataFrame:
        return episodes.bucket_heartbeats(batch)

    def merge(self, partials: DataFrame) -> DataFrame:
        return episodes.sessionize_heartbeats(partials)

    def combine(self, partials: DataFrame) -> DataFrame:
        return episodes.find_reporting_gaps(partials)


class FailureBursts(Rollup):
    """Detect failure bursts in request samples. A late-arriving failure can merge two bursts."""

    name = "failure_bursts"
    sources = ("request_samples",)
    key = scope = ("build_id",)

    def condense(self, batch: DataFrame) -> DataFrame:
        return episodes.bucket_failures(batch)

    def merge(self, partials: DataFrame) -> DataFrame:
        return episodes.sessionize_failures(partials)

    def combine(self, partials: DataFrame) -> DataFrame:
        return episodes.find_failure_bursts(partials)
