"""Input table schemas and join keys.

A project owns tests (`simulation`). One run of a test is a build, driven by one or more load generators (`lg_id`).
Timestamps are UTC and response times are integer milliseconds.
"""

TEST_KEYS = ["project_id", "simulation"]
TEST_ENV_KEYS = [*TEST_KEYS, "env"]
GENERATOR_KEYS = ["build_id", "lg_id"]
REQUEST_KEYS = ["build_id", "request_name", "method"]
ERROR = ["build_id", "error_key"]

CODE_COUNT_COLUMNS = [
    "code_1xx",
    "code_2xx",
    "code_3xx",
    "code_4xx",
    "code_5xx",
    "code_nan",
]
SUMMARY_PERCENTS = (50, 75, 90, 95, 99)

# Columns in every error summary besides its key and count, regardless of source.
ERROR_DETAIL_COLUMNS = ["request_name", "method", "response_code", "url", "headers"]
ERROR_EXAMPLE_COLUMNS = ["params", "bodies", "messages"]

_COMPARISON_TYPES = {
    "build_id": "STRING",
    "ts": "TIMESTAMP",
    "request_name": "STRING",
    "method": "STRING",
    "project_id": "BIGINT",
    **dict.fromkeys(["simulation", "env", "test_type"], "STRING"),
    **dict.fromkeys(
        ["users", "duration", "total", "ok", "ko", *CODE_COUNT_COLUMNS], "BIGINT"
    ),
    **dict.fromkeys(["throughput", "min", "max", "mean"], "DOUBLE"),
    **{f"pct{percentile}": "BIGINT" for percentile in SUMMARY_PERCENTS},
}
COMPARISON_COLUMNS = list(_COMPARISON_TYPES)
SUMMARY_COLUMNS = [name for name in _COMPARISON_TYPES if name != "ts"]

COMPARISON_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _COMPARISON_TYPES.items()
)
LINES_SCHEMA = "build_id STRING, lg_id STRING, line_no BIGINT, line STRING"

TABLE_SCHEMAS = {
    "request_samples": """
        build_id STRING, simulation STRING, lg_id STRING, ts TIMESTAMP, request_name STRING, method STRING,
        status STRING, status_code STRING, response_time INT, stored_at TIMESTAMP""",
    "user_samples": "build_id STRING, lg_id STRING, ts TIMESTAMP, active INT, user_count INT, stored_at TIMESTAMP",
    "test_runs": """
        build_id STRING, report_id BIGINT, project_id BIGINT, simulation STRING, env STRING, test_type STRING,
        results_db STRING, start_time TIMESTAMP, end_time TIMESTAMP, remove_raw_data STRING, quality_gate STRING""",
    "project_settings": """
        project_id BIGINT, project_name STRING,
        jira STRUCT<url: STRING, login: STRING, project: STRING, issue_type: STRING, assignee: STRING,
                    labels: STRING, watchers: STRING>,
        ado STRUCT<org: STRING, project: STRING, team: STRING, assignee: STRING,
                   custom_fields: ARRAY<STRUCT<path: STRING, value: STRING>>>,
        engagement STRUCT<id: STRING, report_url: STRING, query_url: STRING>,
        email STRUCT<task_id: STRING, recipients: ARRAY<STRING>>""",
    "sla_rules": """
        rule_id BIGINT, project_id BIGINT, simulation STRING, env STRING, scope STRING, target STRING,
        aggregation STRING, comparison STRING, value DOUBLE, yellow DOUBLE, red DOUBLE""",
    "comparison_history": COMPARISON_SCHEMA,
    "baseline_rows": COMPARISON_SCHEMA,
    "jtl_lines": LINES_SCHEMA,
    "error_log_lines": LINES_SCHEMA,
    "error_uploads": "upload_id BIGINT, build_id STRING, lg_id STRING, uploaded_at TIMESTAMP, content STRING",
    "error_records": """
        record_id BIGINT, project_id BIGINT, simulation STRING, ts TIMESTAMP, error_key STRING, request_name STRING,
        method STRING, response_code STRING, url STRING, message STRING, params STRING, headers STRING, body STRING,
        error_count INT""",
    "tracker_issues": """
        issue_no BIGINT, tracker STRING, project_id BIGINT, summary STRING, status STRING, labels ARRAY<STRING>,
        description STRING, source_id STRING, created_at TIMESTAMP""",
}
