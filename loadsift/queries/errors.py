"""Queries that aggregate, rank and cluster errors from logs, uploaded summaries and the error table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsift.functions.text import decode_for_log, python_list_repr
from loadsift.jobs import files
from loadsift.operators import errors
from loadsift.operators.error_table import get_latest_run_errors
from loadsift.operators.families import cluster_messages
from loadsift.operators.templates import extract_body_templates
from loadsift.reports.launch import build_error_logs
from loadsift.schemas import ERROR, ERROR_EXAMPLE_COLUMNS
from loadsift.scratch import resolve_output_folder
from loadsift.sources.error_logs import parse_error_logs
from loadsift.sources.error_uploads import parse_uploads
from loadsift.sources.tables import Tables


def read_error_logs(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the error log lines and write them to a structured table."""
    return files.load_error_logs(
        spark,
        Tables(spark, tables_dir)["error_log_lines"],
        resolve_output_folder(spark, output_dir),
    )


def error_log_aggregate(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a summary of each error log, with a count and deduplicated examples per error key."""
    lines = Tables(spark, tables_dir)["error_log_lines"]
    return files.summarize_error_logs(
        spark, lines, resolve_output_folder(spark, output_dir)
    )


def approx_error_samples(
    spark: SparkSession, tables_dir: str, limit: int = 20
) -> DataFrame:
    """Select representative response bodies for each error, across all load generators."""
    return errors.select_representative_bodies(
        _read_logged_errors(spark, tables_dir), limit
    )


def error_body_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each logged response body's similarity to the first body with the same error key."""
    return errors.compute_body_similarity(_read_logged_errors(spark, tables_dir))


def error_body_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract templates from the logged response bodies, with their variable fields and the errors they cover."""
    return extract_body_templates(_read_logged_errors(spark, tables_dir))


def read_error_uploads(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the uploaded error summaries into entries and quarantine malformed uploads."""
    return files.load_uploads(
        Tables(spark, tables_dir)["error_uploads"],
        resolve_output_folder(spark, output_dir),
    )


def merge_generator_errors(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the error uploads from each build's load generators and write the result."""
    return files.merge_uploads(
        spark,
        Tables(spark, tables_dir)["error_uploads"],
        resolve_output_folder(spark, output_dir),
    )


def build_errors(
    spark: SparkSession, tables_dir: str, pool_examples: bool = True
) -> DataFrame:
    """Merge each build's errors from logs and uploads, by default with deduplicated examples from all load generators."""
    return errors.merge_generator_error_summaries(
        _read_logged_errors(spark, tables_dir),
        _read_uploaded_errors(spark, tables_dir),
        pool_examples,
    )


def sample_list_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format the merged errors' example lists as the text used to display and hash issues."""
    text_exprs = [
        f"{python_list_repr(column)} AS {column}_text"
        for column in ERROR_EXAMPLE_COLUMNS
    ]
    return errors.merge_summaries(_read_uploaded_errors(spark, tables_dir)).selectExpr(
        *ERROR, *text_exprs
    )


def launch_error_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the log lines that a test-portal launch shows for each merged error."""
    return build_error_logs(
        errors.merge_summaries(_read_uploaded_errors(spark, tables_dir))
    )


def top_errors(spark: SparkSession, tables_dir: str, places: int = 10) -> DataFrame:
    """Return each test's most frequent errors across logs and uploads."""
    runs = Tables(spark, tables_dir)["test_runs"]
    return errors.get_top_errors(
        _read_logged_errors(spark, tables_dir),
        _read_uploaded_errors(spark, tables_dir),
        runs,
        places,
    )


def error_table_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest error table record per error key within each run's time range."""
    tables = Tables(spark, tables_dir)
    return get_latest_run_errors(tables["error_records"], tables["test_runs"])


def error_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each run's errors as new, persisting, recurring or resolved."""
    return errors.classify_error_recurrence(
        error_table_latest(spark, tables_dir), Tables(spark, tables_dir)["test_runs"]
    )


def error_message_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster each test's error messages by text similarity."""
    return cluster_messages(Tables(spark, tables_dir)["error_records"])


def decode_error_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode HTML entities and percent-encoding in the error table's text columns."""
    decode_exprs = [
        f"{decode_for_log(column)} AS {column}"
        for column in ("message", "params", "body")
    ]
    return Tables(spark, tables_dir)["error_records"].selectExpr(
        "record_id", *decode_exprs
    )


def _read_logged_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_error_logs(Tables(spark, tables_dir)["error_log_lines"])


def _read_uploaded_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_uploads(Tables(spark, tables_dir)["error_uploads"])
