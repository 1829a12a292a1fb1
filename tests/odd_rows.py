"""Rows at the edges of every rule. They are made up for the tests, and much of their text is corrupted on purpose."""

from __future__ import annotations

import hashlib
import json

from tests.rows import (
    timestamp_at,
    make_error_record,
    make_log_line,
    make_line_rows,
    make_sla_rule,
    run,
    sample,
    make_history_row,
    make_upload,
    make_user_sample,
)

BEFORE_1970 = -60 * 365 * 86_400 - 0.25
STRICT_GATE = '{"error_rate": 0, "degradation_rate": 0, "missed_thresholds": 12.5}'


def error_hash(message: str) -> str:
    return hashlib.sha256(
        f"shop_https://shop.example.test/_{[message]}_Home".encode()
    ).hexdigest()


def make_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "request_samples": _make_request_samples(),
        "user_samples": _make_user_samples(),
        "test_runs": _make_test_runs(),
        "project_settings": _make_project_settings(),
        "sla_rules": _make_sla_rules(),
        "comparison_history": _make_history_rows(),
        "baseline_rows": _make_baseline_rows(),
        "jtl_lines": _make_result_lines(),
        "error_log_lines": _make_log_lines(),
        "error_uploads": _make_uploads(),
        "error_records": _make_error_records(),
        "tracker_issues": _make_issues(),
    }


def _make_request_samples() -> list[dict]:
    status_codes = ["", None, "603", "999", "Non HTTP response code: 404", "1", "５00"]
    return [
        *(sample(second, 1500 + second) for second in (0, 0, 5, 30, 60, 600)),
        sample(0, 2999),
        sample(4.999999, None),
        sample(2, -7, delay=86_400),
        sample(2, -7, delay=60),
        sample(3, 2**31 - 1, lg_id="g2", delay=60.001),
        sample(3, -(2**31), lg_id="g2", request_name="Wrapped"),
        *(
            sample(10 + i, 2**i, status_code=code, request_name="Codes")
            for i, code in enumerate(status_codes)
        ),
        *(sample(20, 0, status=status) for status in ("KO", "ok", "", None)),
        *(
            sample(21, 40, request_name=name)
            for name in ("All", "all", "every", "home", "Home ", "Größe 🛒", "\ufb01")
        ),
        sample(22, 50, request_name="All", method="All"),
        sample(23, 60, method="TRANSACTION"),
        sample(24, 70, simulation="renamed"),
        *(sample(100 + 5 * i, 9, status="KO", status_code="503") for i in range(10)),
        sample(150.001, 9, status="KO"),
        sample(0.2, 999, build_id="instant"),
        sample(1, None, build_id="untimed"),
        *(sample(BEFORE_1970 + i, -2500 - i, build_id="long ago/ü") for i in range(2)),
        *(sample(i, 10 + i % 2, build_id="quick") for i in range(8)),
        sample(1, 10, build_id="audit_shop_1"),
        sample(1, 10, build_id="no run"),
        *(sample(i, 5, build_id="flat") for i in range(40)),
    ]


def _make_user_samples() -> list[dict]:
    return [
        *(
            make_user_sample(second, active)
            for second, active in [
                (2, 3),
                (2, 5),
                (2, 5),
                (5, None),
                (35, 0),
                (65.001, 9),
            ]
        ),
        make_user_sample(-86_400, 4, lg_id="g2"),
        make_user_sample(1, 7, build_id="untimed"),
        make_user_sample(1, 2**31 - 1, build_id="no run"),
        make_user_sample(1, 2**31 - 1, build_id="no run", lg_id="g2"),
        make_user_sample(BEFORE_1970, 2, build_id="long ago/ü"),
        *(make_user_sample(10 * i, i, build_id="flat") for i in range(4)),
    ]


def _make_test_runs() -> list[dict]:
    quality_gates = [
        None,
        "",
        "[]",
        f"{STRICT_GATE} trailing",
        f"[{STRICT_GATE}]",
        STRICT_GATE.replace('"', "'"),
        '{"error_rate": "5", "degradation_rate": 1, "missed_thresholds": 1}',
        '{"error_rate": -1.0, "degradation_rate": 1e1, "missed_thresholds": -1, "SLA": {"checked": true}}',
        '{"SLA": {"checked": "true"}, "baseline": {"checked": 1}, "settings": 5}',
        '{"sla": {"checked": true}, "baseline": "{}"}',
        '{"settings": {"per_request_results": {"percentage_of_failed_requests": "7"}}}',
    ]
    purge_flags = ["YES", " yes", "", "0", "T", "maybe"]
    return [
        run("b1", 9001, quality_gate=STRICT_GATE, remove_raw_data="no"),
        run(
            "quick",
            9002,
            quality_gate='{"SLA": {"checked": false}}',
            start_time=timestamp_at(300),
            end_time=None,
        ),
        run(
            "audit_shop_1",
            9003,
            start_time=timestamp_at(5000),
            end_time=timestamp_at(200 * 365 * 86_400),
            remove_raw_data="y",
        ),
        run(
            "instant",
            9004,
            start_time=timestamp_at(100),
            end_time=timestamp_at(50),
            remove_raw_data="True",
        ),
        run("untimed", 9005, quality_gate=STRICT_GATE, remove_raw_data=" yes"),
        run(
            "long ago/ü",
            9006,
            quality_gate=STRICT_GATE,
            results_db="_x",
            remove_raw_data="",
        ),
        *(
            run(
                f"gate{i}",
                9100 + i,
                project_id=901 + i % 2,
                quality_gate=gate,
                remove_raw_data=purge_flags[i % len(purge_flags)],
            )
            for i, gate in enumerate(quality_gates)
        ),
    ]


def _make_project_settings() -> list[dict]:
    custom_fields = [
        ("/fields/System.Tags", "first;"),
        ("/fields/System.Tags", ""),
        ("/fields/System.Title", None),
        ("/fields/system.title", "kept"),
        (None, "lost"),
    ]
    jira_config = {
        "url": "https://issues.example.test",
        "login": "robot",
        "project": "SHOP",
    }
    return [
        {
            "project_id": 900,
            "project_name": "shop",
            "jira": {
                **jira_config,
                "issue_type": "",
                "labels": "\u00a0a ,,a\u3000",
                "watchers": "lead, duty",
            },
            "ado": {
                "org": "o",
                "project": "p",
                "custom_fields": [
                    None,
                    *({"path": p, "value": v} for p, v in custom_fields),
                ],
            },
            "engagement": {"id": "e", "report_url": "/new", "query_url": "/find"},
            "email": {
                "task_id": "t",
                "recipients": ["a@example.test", None, "a@example.test"],
            },
        },
        {
            "project_id": 901,
            "project_name": "bare",
            "jira": {**jira_config, "login": ""},
            "email": {"task_id": "t"},
        },
    ]


def _make_sla_rules() -> list[dict]:
    return [
        make_sla_rule(9001, "every", "response_time", "gt", 500),
        make_sla_rule(9002, "every", "response_time", "gt", 500),
        make_sla_rule(9003, "Codes", "response_time", "between", 1),
        make_sla_rule(9004, "every", "failures", "gt", 0.5),
        make_sla_rule(9005, "all", "response_time", "gte", 1000, aggregation="avg"),
        make_sla_rule(9006, "all", "response_time", "gt", 0, aggregation="pct99"),
        make_sla_rule(9007, "all", "throughput", "lt", 0.25),
        make_sla_rule(9008, "All", "error_rate", "eq", 100),
        make_sla_rule(
            9009,
            "every",
            "response_time",
            "gte",
            None,
            aggregation="mean",
            yellow=40,
            red=60,
        ),
        make_sla_rule(9010, "every", "throughput", "lte", 100, env="QA"),
    ]


def _make_history_rows() -> list[dict]:
    pct95_values = [100, 101, 102, 103, 99, 900, 100, 0, 100, 200, 201, 199, -5]
    return [
        *(
            make_history_row(f"h{i:02}", i // 2, pct95)
            for i, pct95 in enumerate(pct95_values)
        ),
        make_history_row("h03", 50, 104),
        make_history_row(
            "h03", 51, 104, env="prod", request_name="Idle", total=0, ok=0
        ),
        make_history_row("h04", 2, 1, request_name="Idle", total=0, ok=0),
        make_history_row("x_audit_shop_9", 60),
        make_history_row("b1", 0, request_name="Leftover"),
    ]


def _make_baseline_rows() -> list[dict]:
    return [
        make_history_row("base", 0, 10),
        make_history_row("base", 1, 11),
        make_history_row("base2", 1, 12, total=0),
        make_history_row("base", 0, 10, method="POST"),
        make_history_row("base", 0, 1, request_name="All", method="All"),
        make_history_row("base", 0, 1, request_name="Retired"),
    ]


def _make_result_lines() -> list[dict]:
    start_ms = int(timestamp_at(0).timestamp() * 1000)
    trailing_fields = "200,OK,t,text,true,,10,1,1,1,https://shop.example.test/,4,0,2"
    lines = [
        "timeStamp,elapsed,label",
        "",
        " ",
        f"{start_ms + 5000},7,Home,{trailing_fields},spare",
        *[f"{start_ms},1500,Home,{trailing_fields}"] * 4,
        f" +{start_ms} , -3 ,Home,{trailing_fields.replace('true', 'TRUE')}",
        f'"{start_ms}",5,"a ""b"", c\\",{trailing_fields}',
        f'{start_ms},5,"a"b"c,{trailing_fields}',
        f'{start_ms},5,in"side <&> \x07,{trailing_fields}',
        f'{start_ms},5,"never closed,{trailing_fields}',
        f"{start_ms},5,Home-12,{trailing_fields}",
        f"{start_ms},5,Home-,{trailing_fields}",
        f"{start_ms},5",
        *(
            f"{start_ms},{elapsed},Home,{trailing_fields}"
            for elapsed in ("1.0", "\t5", "١", "9" * 19, "")
        ),
    ]
    return [
        *make_line_rows(lines),
        *make_line_rows(lines[:1], lg_id="g2"),
        *make_line_rows([lines[3]], "instant"),
    ]


def _make_log_lines() -> list[dict]:
    lines = [
        "",
        "stray",
        "\t",
        make_log_line(url="URL: URL: x", body='"Response body: \\') + "spare",
        make_log_line()[:-1],
    ]
    return [
        *make_line_rows(lines),
        *make_line_rows([make_log_line(message="first")], lg_id="g0"),
        *make_line_rows(lines, "no run"),
    ]


def _make_uploads() -> list[dict]:
    responses = [
        "it's",
        "\"both\" 'kinds'\\",
        None,
        "\t\n\r\x00\x7f\u00a0\u200b\U000e0001",
        "ü🛒",
    ]
    entry = {
        "Request name": "Home",
        "Method": "undefined",
        "Response code": 404,
        "Response": responses,
    }
    error_counts = [5, -5, "007", "-5", " 5", 1.0, True, None, 10**19]
    payloads = [
        json.dumps(
            {"k": {**entry, "Request_params": "no list", "Error_message": []}}, indent=2
        ),
        json.dumps(
            {
                f"count{i}": {"Error count": count, "Response": [None]}
                for i, count in enumerate(error_counts)
            }
        ),
        json.dumps(
            {
                "short": {
                    "Request_params": ["a undefined b"],
                    "Error_message": ['&amp;lt; &quot; "%3a%3A"'],
                }
            }
        ),
        '{"twice": {"Method": "a"}, "gone": {}, "twice": {"Method": "b"}, "gone": 5, "text": "{}", "list": [{}]}',
        '{"k": {}} trailing',
        '{"k": {}}]',
        '{"k": {}}, {"k": {}}',
        '{"k": {}, "cut": {"Method": "GE',
        "{'k': {}}",
        '[{"k": {}}]',
        "{}",
        "",
        None,
    ]
    return [
        make_upload(9000 + i, payload)
        for i, payload in enumerate([*payloads, payloads[1]])
    ]


def _make_error_records() -> list[dict]:
    text_columns = [
        "request_name",
        "method",
        "response_code",
        "url",
        "message",
        "params",
        "headers",
        "body",
    ]
    return [
        *(
            make_error_record(9000 + i, second, "edge")
            for i, second in enumerate([-0.001, 0, 600, 600, 600.001])
        ),
        make_error_record(9010, 9000, "much later"),
        make_error_record(
            9011, 1, "blank", error_count=None, **dict.fromkeys(text_columns)
        ),
        make_error_record(
            9012,
            1,
            "zero",
            error_count=0,
            method="undefined",
            request_name="Home\u2003",
        ),
        make_error_record(9013, 1, "attached", body="é" * 54_996, message="🛒" * 150),
        make_error_record(
            9014, 1, "inline", body="é" * 54_995, message="it's &amp;quot;\n"
        ),
        *(
            make_error_record(9020 + i, 1, key)
            for i, key in enumerate(["known", "known twice", "closed", "elsewhere"])
        ),
        make_error_record(9030, 1, "same finding", message="closed"),
    ]


def _make_issues() -> list[dict]:
    def make_jira_issue(message: str, **changes) -> dict:
        summary = f'Functional error in test: shop. Request "Home" failed with error message: {[message]}'
        return {
            "tracker": "jira",
            "summary": summary,
            "labels": [error_hash(message)] * 2,
            **changes,
        }

    issues = [
        make_jira_issue("known"),
        *[make_jira_issue("known twice")] * 2,
        make_jira_issue("closed", summary="edited"),
        make_jira_issue("elsewhere", project_id=901),
        {
            "tracker": "ado",
            "description": f"abc{error_hash('known')}{error_hash('known twice')}0",
        },
        {"tracker": "ado", "description": error_hash("closed").upper()},
        {"tracker": "engagement", "source_id": error_hash("known"), "status": "Open"},
        {"tracker": "engagement", "source_id": error_hash("closed"), "status": "open"},
    ]
    defaults = {"project_id": 900, "summary": "s", "created_at": timestamp_at(-1000)}
    return [
        {"issue_no": 9000 + i, **defaults, **issue} for i, issue in enumerate(issues)
    ]
