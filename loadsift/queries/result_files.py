"""Queries over CSV result files (JTL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsift.jobs import files
from loadsift.operators import result_files
from loadsift.operators.gates import FIXED_LIMITS, Limits
from loadsift.schemas import GENERATOR_KEYS
from loadsift.scratch import resolve_output_folder
from loadsift.sources.jtl import parse_results
from loadsift.sources.tables import Tables


def read_jtl_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load JTL samples into a typed table and return one row per non-blank line, classified by `kind`."""
    records = files.load_result_files(
        spark,
        Tables(spark, tables_dir)["jtl_lines"],
        resolve_output_folder(spark, output_dir),
    )
    return records.filter("kind <> 'blank'").select(
        *GENERATOR_KEYS,
        "line_no",
        "kind",
        "time_ms",
        "response_time",
        "request_name",
        "status_code",
        "ok",
        "failure_message",
        "bytes",
        "all_threads",
        "url",
        "latency",
        "connect_time",
    )


def jtl_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pass and failure counts and the 95th percentile response time per file and label."""
    return result_files.summarize_labels(
        result_files.count_by_label(_read_records(spark, tables_dir))
    )


def jtl_file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each file's duration, throughput, error rate and line counts by parse outcome."""
    return result_files.compute_file_totals(_read_records(spark, tables_dir))


def jtl_limit_checks(
    spark: SparkSession, tables_dir: str, limits: Limits = FIXED_LIMITS
) -> DataFrame:
    """Check each file against the fixed limits on throughput, error rate and response time."""
    return result_files.check_fixed_limits(
        jtl_label_summary(spark, tables_dir), jtl_file_totals(spark, tables_dir), limits
    )


def jtl_junit_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    limits: Limits = FIXED_LIMITS,
) -> DataFrame:
    """Write a JUnit XML report for each file and return one row per test case."""
    lines = Tables(spark, tables_dir)["jtl_lines"]
    return files.report_result_files(
        spark, lines, resolve_output_folder(spark, output_dir), limits
    )


def jtl_time_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each request's response time into connect, wait and download time."""
    return result_files.compute_time_breakdown(_read_records(spark, tables_dir))


def jtl_store_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return samples found only in a file or only in the sample store, for review before raw data is purged."""
    tables = Tables(spark, tables_dir)
    file_keys = tables["jtl_lines"].select(*GENERATOR_KEYS).distinct()
    return result_files.reconcile(
        _read_records(spark, tables_dir), file_keys, tables["request_samples"]
    )


def _read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_results(Tables(spark, tables_dir)["jtl_lines"])
