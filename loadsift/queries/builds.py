"""Per-build queries over the raw samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsift.models.capacity import fit_capacity
from loadsift.models.failure_risk import FailureModel, split_outcomes
from loadsift.operators import sketches, summary, timeline, traffic
from loadsift.operators.shifts import detect_latency_shifts
from loadsift.plans.stages import run_stages
from loadsift.scratch import materialize, resolve_output_folder
from loadsift.sinks.table import Table
from loadsift.sources.tables import Tables


def build_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each build's start time, end time and throughput in requests per second."""
    return summary.compute_build_durations(_read_samples(spark, tables_dir))


def request_rank_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each request's nearest-rank percentiles, which are always observed values."""
    return summary.compute_nearest_rank_percentiles(_read_samples(spark, tables_dir))


def request_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each build's requests and their methods."""
    return traffic.build_request_catalog(_read_samples(spark, tables_dir))


def status_code_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each build's status codes, showing where dashboards and summaries classify them differently."""
    return traffic.summarize_status_codes(_read_samples(spark, tables_dir))


def slowest_requests(
    spark: SparkSession, tables_dir: str, places: int = 5
) -> DataFrame:
    """Return each build's top `places` requests by total response time, the best candidates for tuning."""
    return traffic.get_slowest_requests(_read_samples(spark, tables_dir), places)


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a response-time histogram per request, with power-of-two bins."""
    return traffic.compute_latency_histogram(_read_samples(spark, tables_dir))


def generator_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag load generators that measure higher latency than their peers for the same requests."""
    return traffic.compute_generator_imbalance(_read_samples(spark, tables_dir))


def build_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each build's load and health metrics in 30-second buckets."""
    return timeline.build_timeline(
        _read_samples(spark, tables_dir), _read_users(spark, tables_dir)
    )


def sla_breach_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the periods in which each build exceeded the fixed response-time or error-rate limit."""
    return timeline.find_breach_periods(_read_samples(spark, tables_dir))


def load_response_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate response times and failures by load generator and active user count."""
    return timeline.load_response_curve(
        _read_samples(spark, tables_dir), _read_users(spark, tables_dir)
    )


def steady_state_summary(
    spark: SparkSession, tables_dir: str, min_load: float = 0.9
) -> DataFrame:
    """Summarize each request's steady-state response times, excluding ramp-up and ramp-down."""
    return timeline.compute_steady_state_metrics(
        _read_samples(spark, tables_dir), _read_users(spark, tables_dir), min_load
    )


def run_latency_shifts(
    spark: SparkSession, tables_dir: str, false_alarms: float = 0.01
) -> DataFrame:
    """Detect requests with a statistically significant latency shift from the previous run."""
    return detect_latency_shifts(
        _read_samples(spark, tables_dir),
        Tables(spark, tables_dir)["test_runs"],
        false_alarms,
    )


def capacity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the user count per load generator at which each request would reach the response-time limit."""
    return fit_capacity(
        _read_samples(spark, tables_dir), _read_users(spark, tables_dir)
    )


def failure_risk_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the failure model, write its log losses, and return each request's predicted risk for its second half."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/failure_model"
    outcomes = materialize(split_outcomes(_read_samples(spark, tables_dir)))
    model = FailureModel.fit(outcomes)
    predictions = model.predict_later(outcomes)
    quality_table = Table(spark, f"{model_dir}/quality")
    stages = {
        "model": lambda: model.save(model_dir),
        "quality": lambda: quality_table.rewrite(model.evaluate(predictions)),
    }
    run_stages(spark, stages)
    return predictions


def approx_build_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate percentiles per request and build, using a single shuffle of fixed-size sketches."""
    return sketches.estimate_percentiles(_read_samples(spark, tables_dir))


def approx_rollup_percentiles(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a latency sketch per load generator and minute, and estimate each test's daily percentiles from them."""
    sketch_table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/latency_sketches",
        sketches.MINUTE_KEYS,
    )
    return sketches.estimate_daily_percentiles(
        sketch_table.replace(
            sketches.build_minute_sketches(_read_samples(spark, tables_dir))
        ).read()
    )


def approx_series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct request names and time series per test."""
    return sketches.estimate_series_cardinality(_read_samples(spark, tables_dir))


def _read_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)["request_samples"]


def _read_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)["user_samples"]
