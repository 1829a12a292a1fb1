"""Jobs that process load generator output: result files, error logs and uploaded error summaries.

Files are passed either as rows of their input table or as a folder laid out as `<build_id>/<lg_id>.<extension>`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsift.functions.sql import exprs
from loadsift.operators import errors, result_files
from loadsift.operators.gates import FIXED_LIMITS, Limits
from loadsift.plans.stages import run_stages
from loadsift.reports import junit
from loadsift.reports.wording import FILE_SUITES
from loadsift.schemas import GENERATOR_KEYS
from loadsift.scratch import materialize
from loadsift.sinks.documents import DocumentStore
from loadsift.sinks.table import Table, sorted_by
from loadsift.sources import error_uploads, jtl
from loadsift.sources.error_logs import parse_error_logs
from loadsift.sources.lines import read_lines, read_uploads


def load_result_files(
    spark: SparkSession, files: DataFrame | str, folder: str
) -> DataFrame:
    """Load result files into a typed table, overwriting earlier loads of the same files, and return their records.

    The table is partitioned by `kind`, so samples can be read on their own. Unparseable lines are also quarantined.
    """
    table = Table(
        spark, f"{folder}/result_records", GENERATOR_KEYS, partition_by=["kind"]
    )
    lines = _resolve_lines(spark, files)
    records = table.replace(jtl.parse_results(lines)).matching(
        materialize(lines.select(*GENERATOR_KEYS).distinct())
    )
    _quarantine_unparsed(records, folder)
    return records


def report_result_files(
    spark: SparkSession,
    files: DataFrame | str,
    folder: str,
    limits: Limits = FIXED_LIMITS,
) -> DataFrame:
    """Write a JUnit report, line counts and unparseable lines for each file, and return the test cases."""
    columns = [
        "line_no",
        "kind",
        "time_ms",
        "response_time",
        "request_name",
        "ok",
        "unparsed_text",
    ]
    records = materialize(
        jtl.parse_results(_resolve_lines(spark, files)).select(
            *GENERATOR_KEYS, *columns
        )
    )
    aggregation_stages = {
        "labels": lambda: materialize(
            result_files.summarize_labels(result_files.count_by_label(records))
        ),
        "totals": lambda: materialize(result_files.compute_file_totals(records)),
    }
    label_stats, totals = run_stages(spark, aggregation_stages)
    cases = junit.build_file_cases(
        label_stats, result_files.check_fixed_limits(label_stats, totals, limits)
    )
    file_keys = totals.select(*GENERATOR_KEYS)
    reports = DocumentStore(f"{folder}/result_reports", GENERATOR_KEYS)
    write_stages = {
        "reports": lambda: reports.replace(
            junit.render_document_lines(cases, file_keys, FILE_SUITES)
        ),
        "totals": lambda: Table(
            spark, f"{folder}/result_totals", GENERATOR_KEYS
        ).replace(totals),
        "unparsed lines": lambda: _quarantine_unparsed(records, folder),
    }
    run_stages(spark, write_stages)
    return cases


def load_error_logs(
    spark: SparkSession, logs: DataFrame | str, folder: str
) -> DataFrame:
    """Load the cleaned log lines, overwriting earlier loads of the same logs, and return the table."""
    return (
        Table(spark, f"{folder}/logged_errors", GENERATOR_KEYS)
        .replace(parse_error_logs(_resolve_lines(spark, logs)))
        .read()
    )


def summarize_error_logs(
    spark: SparkSession, logs: DataFrame | str, folder: str
) -> DataFrame:
    """Write a summary of each log in the load generators' JSON upload format, and return the summaries."""
    summaries = materialize(
        errors.summarize_logs(parse_error_logs(_resolve_lines(spark, logs)))
    )
    last_key_per_file = summaries.groupBy(*GENERATOR_KEYS).agg(
        *exprs("max(error_key) AS last_key")
    )
    entry_lines = summaries.join(last_key_per_file, GENERATOR_KEYS).selectExpr(
        *GENERATOR_KEYS,
        "struct(1 AS part, error_key) AS position",
        f"concat({error_uploads.format_upload_entry()}, IF(error_key = last_key, '', ',')) AS line",
    )
    brace_lines = last_key_per_file.selectExpr(
        *GENERATOR_KEYS, "stack(2, 0, '{', 2, '}') AS (part, line)"
    ).selectExpr(*GENERATOR_KEYS, "struct(part, '' AS error_key) AS position", "line")
    DocumentStore(f"{folder}/error_summaries", GENERATOR_KEYS, "json").replace(
        entry_lines.unionByName(brace_lines)
    )
    return summaries


def load_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Quarantine unreadable uploads with their content, and return the parsed entries of the valid ones."""
    quarantine_table = Table(
        uploads.sparkSession,
        f"{folder}/unreadable_uploads",
        [*GENERATOR_KEYS, "upload_id"],
    )
    quarantine_table.add_missing(error_uploads.get_unreadable_uploads(uploads))
    return error_uploads.parse_uploads(uploads)


def merge_uploads(
    spark: SparkSession, uploads: DataFrame | str, folder: str
) -> DataFrame:
    """Merge each build's uploads into one summary per error key, write the summaries and return the table."""
    if isinstance(uploads, str):
        uploads = read_uploads(spark, uploads)
    merged_table = Table(
        spark, f"{folder}/merged_errors", ["build_id"], layout=sorted_by("build_id")
    )
    return merged_table.replace(
        errors.merge_summaries(load_uploads(uploads, folder))
    ).read()


def _resolve_lines(spark: SparkSession, files: DataFrame | str) -> DataFrame:
    return read_lines(spark, files) if isinstance(files, str) else files


def _quarantine_unparsed(records: DataFrame, folder: str) -> None:
    quarantine_table = Table(
        records.sparkSession, f"{folder}/unparsed_lines", GENERATOR_KEYS
    )
    quarantine_table.replace(jtl.get_unparsed_lines(records), cleared=records)
