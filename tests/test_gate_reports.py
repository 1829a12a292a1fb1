"""Test gate results and report texts for one synthetic run against hand-written expected values.

Home takes 100 ms against a 90 ms baseline, which triggers a warning. Pay takes 600 ms, violates its SLA rule, and fails.
"""

import hashlib
import json
from xml.etree import ElementTree

import pytest

from loadsift.jobs.channels import Channel, OutboxChannel
from loadsift.operators.gates import with_gate_settings
from loadsift.plans.stages import StagesFailed
from loadsift.queries import issues, runs
from tests.rows import (
    timestamp_at,
    make_error_record,
    make_log_line,
    make_line_rows,
    make_sla_rule,
    run,
    sample,
    make_history_row,
    make_user_sample,
    write_tables,
)
from tests.support import read_json_records, collect_dicts, collect_tuples

QUALITY_GATE_JSON = (
    '{"error_rate": 10, "degradation_rate": 30,\n "missed_thresholds": 64.1}'
)
JIRA_PANEL_STYLE = (
    "|borderStyle=solid|borderColor=#ccc|titleBGColor=#23b7c9|bgColor=#d7f0f3} \n"
)
ERROR_MESSAGE = "error_rate for all exceeded threshold of 10.0 %. Test result - 20.0 %"
BASELINE_MESSAGE = "Test performance degradation is 33.33% compared to the baseline."
SLA_MESSAGE = "Percentage of requests exceeding the threshold was 66.67%."
REQUEST_DEGRADATION_MESSAGE = '"Home" reached 100 ms by pct95. Baseline 90 ms.'
YELLOW_THRESHOLD_MESSAGE = (
    '"Home" response_time ms with value 100 ms exceeded threshold of 80.0 ms'
)
RED_THRESHOLD_MESSAGE = (
    '"Pay" response_time ms with value 600 ms exceeded threshold of 550.0 ms'
)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


ERROR_HASH = sha256_hex("shop_https://shop.example.test/_['Home_GET_500']_Home")
DEGRADATION_HASH = sha256_hex("shop performance degradation")
THRESHOLDS_HASH = sha256_hex("shop missed thresholds")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    settings = {
        "project_id": 900,
        "jira": {
            "url": "https://jira.example.test",
            "login": "bot",
            "project": "SHOP",
            "labels": "a, b",
        },
        "ado": {"org": "acme", "project": ""},
        "email": {"task_id": "t1", "recipients": ["team@example.test"]},
    }
    return write_tables(
        tmp_path_factory.mktemp("gate"),
        test_runs=[run(quality_gate=QUALITY_GATE_JSON)],
        request_samples=[
            *map(sample, (0, 1, 2, 4)),
            sample(4, 600, request_name="Pay", status="KO"),
        ],
        user_samples=[make_user_sample(0, 7)],
        baseline_rows=[
            make_history_row(pct95=90),
            make_history_row(pct95=700, request_name="Pay"),
        ],
        sla_rules=[
            make_sla_rule(1, "Pay", "response_time", "gt", 550),
            make_sla_rule(2, "Home", "response_time", "gt", None, yellow=80, red=200),
            make_sla_rule(3, "all", "error_rate", "gt", 50),
        ],
        error_records=[make_error_record(1)],
        error_log_lines=make_line_rows(
            [make_log_line("k", url="/pay", message="declined", request_name="Pay")] * 2
        ),
        project_settings=[settings],
    )


def test_parses_both_gate_formats_and_uses_defaults_for_invalid_configs(spark):
    settings_template = (
        '"settings": {"per_request_results": {"percentage_of_failed_requests": %s}}'
    )
    defaults = ("none", False, False, False, None, 20, 50)
    expected = {
        '{"error_rate": -1, "degradation_rate": 1e1, "missed_thresholds": 0}': (
            "rates",
            False,
            True,
            True,
            -1,
            10,
            0,
        ),
        '{"baseline": {"checked": true}, %s}'
        % (settings_template % 7.5): ("flags", False, True, False, None, 7.5, 7.5),
        '{"SLA": {"checked": "true"}, %s}'
        % (settings_template % '"7"'): ("flags", False, False, False, None, 20, 20),
        '{"settings": {"summary_results": {"check_error_rate": true}}}': (
            "flags",
            True,
            False,
            False,
            None,
            20,
            20,
        ),
        '{"SLA": {"checked": false, "checked" : true}}': (
            "flags",
            False,
            False,
            True,
            None,
            20,
            20,
        ),
        '{"error_rate": "1", "degradation_rate": 1, "missed_thresholds": 1}': defaults,
        '{"SLA": "{\\"checked\\": true}"}': defaults,
        '{"sla": {"checked": true}}': defaults,
        '{"SLA": [{"checked": true}]}': defaults,
        '{"SLA": {"checked": true}} and more': defaults,
        None: defaults,
    }
    gates_df = spark.createDataFrame(
        [(gate,) for gate in expected], "quality_gate string"
    )
    assert {
        row[0]: row[1:] for row in with_gate_settings(gates_df).collect()
    } == expected


def test_met_threshold_percentage_has_no_floating_point_error(spark, folder):
    record = runs.run_summary_records(spark, folder).first()
    assert record.description == "Successfully met more than 35.9% of thresholds"


def test_reporter_settings_and_routing(spark, folder):
    assert collect_tuples(issues.reporter_settings(spark, folder)) == [
        (900, "ado", False, None, None, [], []),
        (900, "email", True, None, None, [], ["team@example.test"]),
        (900, "engagement", False, None, None, [], []),
        (900, "jira", True, "bot", "Bug", ["a", "b"], []),
    ]
    assert collect_tuples(issues.report_routing(spark, folder)) == [
        ("b1", "ado", False, False, False),
        ("b1", "engagement", False, False, False),
        ("b1", "jira", True, True, False),
    ]


def test_warnings_come_before_violations(spark, folder):
    assert collect_tuples(runs.sla_two_level_findings(spark, folder)) == [
        ("b1", 1, 2, "Home", "GET", "response_time", 100, 80, "yellow"),
        ("b1", 2, 1, "Pay", "GET", "response_time", 600, 550, "red"),
    ]


def test_evaluates_and_writes_each_gate_check(spark, folder, tmp_path):
    expected = [
        ("b1", "Baseline", 33.33, 30, "Failed", BASELINE_MESSAGE, "Failed"),
        ("b1", "Error rate", 20, 10, "Failed", ERROR_MESSAGE, "Failed"),
        ("b1", "SLA", 66.67, 64.1, "Failed", SLA_MESSAGE, "Failed"),
    ]
    for build_ids in (None, ["b1", "unknown"]):
        assert (
            collect_tuples(
                runs.quality_gate_checks(spark, folder, str(tmp_path), build_ids)
            )
            == expected
        )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/gate_checks")) == expected


def test_junit_report_includes_all_gate_checks(spark, folder, tmp_path):
    runs.gate_checks_junit_report(spark, folder, str(tmp_path))
    cases_df = runs.gate_checks_junit_report(spark, folder, str(tmp_path))
    assert collect_tuples(cases_df.drop("build_id", "suite")) == [
        ("Quality gate", "Baseline", BASELINE_MESSAGE),
        ("Quality gate", "Error rate", ERROR_MESSAGE),
        ("Quality gate", "SLA", SLA_MESSAGE),
        (
            "Threshold for Home, target - response_time",
            "Value: 100 ms. Threshold value: 80.0 ms",
            "response_time for Home exceeded yellow threshold of 80.0 ms. Test result - 100 ms",
        ),
        (
            "Threshold for Pay, target - response_time",
            "Value: 600 ms. Threshold value: 550.0 ms",
            "response_time for Pay exceeded red threshold of 550.0 ms. Test result - 600 ms",
        ),
        (
            "Threshold for all, target - error_rate",
            "Value: 20.0 %. Threshold value: 50.0 %",
            None,
        ),
    ]
    [report_path] = tmp_path.rglob("*.xml")
    assert report_path == tmp_path / "gate_check_reports" / "b1.xml"
    suites = [
        (suite.get("name"), suite.get("failures"))
        for suite in ElementTree.parse(report_path).getroot()
    ]
    assert suites == [("Quality gate ", "3"), ("Additional info ", "2")]


def test_gated_run_without_samples_produces_empty_junit_suites(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "tables",
        test_runs=[run(quality_gate=QUALITY_GATE_JSON), run("ungated", 2)],
    )
    assert runs.gate_checks_junit_report(spark, input_dir, str(tmp_path)).isEmpty()
    [report_path] = tmp_path.rglob("*.xml")
    assert [
        suite.get("tests") for suite in ElementTree.parse(report_path).getroot()
    ] == ["0", "0"]


def test_renders_error_as_plain_text_wiki_and_html(spark, folder):
    assert issues.error_text_plain(spark, folder).first().description == (
        'Functional error in test: shop. Request "Home".\nRequest name: Home\nHTTP Method: GET\n'
        "Request URL: https://shop.example.test/\nRequest params: [a=1\nb=2]\n"
        "Request headers: Accept:a,\nb\nHost:shop\n\n----\nError description\nError count: 3;\nResponse code: 500;\n"
        "Error message: ['Home_GET_500']\n----\nResponse body ['<p>down</p>']"
    )
    assert issues.error_text_wiki(spark, folder).first().description == (
        '{panel:title=Functional error in test: shop. Request "Home".Enviroment: qa, type: load.'
        f"{JIRA_PANEL_STYLE}h3. Request description\n*Request name*: Home\n*HTTP Method*: GET\n"
        "*Request URL*: https://shop.example.test/\n*Request params*: [a=1\nb=2]\n"
        "*Request headers*: {code}Accept:a,\nb\nHost:shop\n{code}\n---- \n h3. Error description\n*Error count*: 3;\n"
        "*Response code*: 500;\n*Error message*: {color:red}['Home_GET_500']{color}\n"
        "---- \n h3. Response body {code:html}['<p>down</p>']{code}{panel}"
    )
    assert issues.error_text_html(spark, folder).first().description == (
        "<h3>Request description</h3><strong>Request name</strong>: Home<br><strong>HTTP Method</strong>: GET<br>"
        "<strong>Request URL</strong>: https://shop.example.test/<br><strong>Request params</strong>: [a=1<br>b=2]<br>"
        "<strong>Request headers</strong>: <br>Accept:a,b<br>Host:shop<br><h3>Error description</h3>"
        "<strong>Error count</strong>: 3;<br><strong>Response code</strong>: 500;<br>"
        "<strong>Error message</strong>: ['Home_GET_500']<br><h3>Response body</h3>"
        f"<code>['&lt;p&gt;down&lt;/p&gt;']</code><br><strong>Issue hash: </strong>{ERROR_HASH}"
    )


def test_renders_degradation_and_missed_threshold_issues(spark, folder):
    assert issues.degradation_issue_text(spark, folder).first()[1:] == (
        f"{{panel:title=Performance degradation in test: shop{JIRA_PANEL_STYLE}{{color:red}}{BASELINE_MESSAGE}{{color}} \n"
        f"h3. The following requests are slower than baseline:\n{REQUEST_DEGRADATION_MESSAGE}\n{{panel}}",
        f"{BASELINE_MESSAGE}<br><h3>The following requests are slower than baseline:</h3>{REQUEST_DEGRADATION_MESSAGE}<br>"
        f"<br><strong>Issue hash: </strong>{DEGRADATION_HASH}",
    )
    assert issues.threshold_issue_text(spark, folder).first().html == (
        "Percentage of requests exceeding the threshold was 50.0%. <br>"
        f"<h2>The following red thresholds were exceeded:</h2>{RED_THRESHOLD_MESSAGE}<br>"
        f"<br><strong>Issue hash: </strong>{THRESHOLDS_HASH}"
    )
    assert issues.two_level_issue_text(spark, folder).first().wiki == (
        f"{{panel:title=Missed thresholds in test: shop{JIRA_PANEL_STYLE}{{color:red}}{SLA_MESSAGE}{{color}} \n"
        f"h3. The following yellow thresholds were exceeded:\n{YELLOW_THRESHOLD_MESSAGE}\n"
        f"h3. The following red thresholds were exceeded:\n{RED_THRESHOLD_MESSAGE}\n{{panel}}"
    )


def test_renders_issues_for_failed_gate_checks(spark, folder):
    title_suffix = f".{' ' * 17}Enviroment: qa, type: load.{JIRA_PANEL_STYLE}"
    degradation_message = (
        '"Home" response_time reached 100  ms by pct95. Baseline 90  ms.'
    )
    assert collect_tuples(issues.gate_issue_texts(spark, folder).drop("build_id")) == [
        (
            "degradation",
            DEGRADATION_HASH,
            "Performance degradation in test: shop",
            f"{{panel:title=Performance degradation in test: shop{title_suffix}{{color:red}}{BASELINE_MESSAGE}{{color}} \n"
            f"h3. The following requests are slower than baseline:\n{degradation_message}\n{{panel}}",
            f"<strong>{BASELINE_MESSAGE}</strong><br><h3>The following requests are slower than baseline:</h3>"
            f"{degradation_message}<br><br><strong>Issue hash: </strong>{DEGRADATION_HASH}",
        ),
        (
            "thresholds",
            THRESHOLDS_HASH,
            "Missed thresholds in test: shop",
            f"{{panel:title=Missed thresholds in test: shop{title_suffix}{{color:red}}{SLA_MESSAGE}{{color}} \n"
            f"h3. The following yellow thresholds were exceeded:\n{YELLOW_THRESHOLD_MESSAGE}\n"
            f"h3. The following red thresholds were exceeded:\n{RED_THRESHOLD_MESSAGE}\n{{panel}}",
            f"<strong>{SLA_MESSAGE}</strong><br><h2>The following yellow thresholds were exceeded:</h2>{YELLOW_THRESHOLD_MESSAGE}<br>"
            f"<h2>The following red thresholds were exceeded:</h2>{RED_THRESHOLD_MESSAGE}<br>"
            f"<br><strong>Issue hash: </strong>{THRESHOLDS_HASH}",
        ),
    ]


def test_full_email_event_is_queued_once(spark, folder, tmp_path):
    for _ in range(2):
        assert (
            runs.gate_email_events(spark, folder, str(tmp_path))
            .first()
            .quality_gate_config
            == QUALITY_GATE_JSON
        )
    assert read_json_records(tmp_path / "gate_events") == [
        {
            "project_id": 900,
            "build_id": "b1",
            "task_id": "t1",
            "user_list": ["team@example.test"],
            "test": "shop",
            "test_type": "load",
            "env": "qa",
            "notification_type": "api",
            "users": 7,
            "status": "Failed",
            "reasons_to_fail_report": [ERROR_MESSAGE, BASELINE_MESSAGE, SLA_MESSAGE],
            "performance_degradation_rate": 33.33,
            "missed_threshold_rate": 66.67,
            "performance_degradation_rate_qg": 30,
            "missed_thresholds_qg": 64.1,
            "quality_gate_config": json.loads(QUALITY_GATE_JSON),
            "test_data": {
                "total": 5,
                "ko": 1,
                "throughput": 1.25,
                "mean": 200,
                "pct95": 500,
            },
        }
    ]


def test_launch_prefers_gate_limits_over_supplied_limits(spark, folder, tmp_path):
    items_df = runs.portal_launches(
        spark,
        folder,
        str(tmp_path),
        "Nightly",
        degradation_limit=99,
        thresholds_limit=99,
    )
    assert collect_tuples(
        items_df.filter("parent IS NULL").select("name", "item_type", "description")
    ) == [
        (
            "Compare to baseline",
            "SUITE",
            'Test "shop" failed with performance degradation rate 33.33',
        ),
        (
            "Compare with thresholds",
            "SUITE",
            'Test "shop" failed with missed thresholds rate 66.67',
        ),
        ("Functional errors", "SUITE", "This simulation has failed requests"),
    ]
    assert collect_tuples(
        items_df.filter("parent IS NOT NULL").select(
            "parent", "name", "description", "log"
        )
    ) == [
        (
            "Compare to baseline",
            REQUEST_DEGRADATION_MESSAGE,
            None,
            REQUEST_DEGRADATION_MESSAGE,
        ),
        (
            "Compare with thresholds",
            'red threshold for  "Pay"',
            None,
            RED_THRESHOLD_MESSAGE,
        ),
        (
            "Compare with thresholds",
            'yellow threshold for  "Home"',
            None,
            YELLOW_THRESHOLD_MESSAGE,
        ),
        ("Functional errors", "Home GET 500", "This request was failed 3 times", None),
    ]
    launch = ElementTree.parse(tmp_path / "portal_launches" / "b1.xml").getroot()
    assert launch.get("name") == "Nightly: performance testing results"
    assert launch.get("description") == "Test name - shop"
    assert [section.get("issue_hash") for section in launch] == [
        None,
        DEGRADATION_HASH,
        THRESHOLDS_HASH,
    ]
    assert launch[0][0][-1].text == "GET_Home_500"


def test_launch_without_gate_uses_supplied_limits(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        test_runs=[run()],
        error_records=[make_error_record(1, error_count=None)],
    )
    assert {
        row.description
        for row in runs.portal_launches(
            spark, input_dir, degradation_limit=12.5
        ).collect()
    } == {
        "Performance degradation rate less than 12.5",
        "Missed thresholds rate less than 50",
        "This simulation has failed requests",
        "This request was failed None times",
    }


def test_default_channel_receives_all_findings(spark, folder):
    title = "Functional error in test: shop. Request \"Pay\" failed with error message: ['declined']"
    assert collect_tuples(issues.custom_channel_reports(spark, folder)) == [
        (
            "outbox",
            "b1",
            "degradation",
            "",
            DEGRADATION_HASH,
            "Performance degradation in test: shop",
            None,
        ),
        (
            "outbox",
            "b1",
            "error",
            "k",
            sha256_hex("shop_/pay_['declined']_Pay"),
            title,
            2,
        ),
        (
            "outbox",
            "b1",
            "thresholds",
            "",
            THRESHOLDS_HASH,
            "Missed thresholds in test: shop",
            None,
        ),
    ]


def test_custom_channels_receive_their_project_findings_when_one_channel_fails(
    spark, folder, tmp_path
):
    class PagerChannel(Channel):
        def __init__(self, name: str):
            self.name, self.paged = name, None

        def accepts(self, settings):
            return settings.jira.project == self.name

        def report_missed_thresholds(self, findings, missed_checks):
            if self.name == "broken":
                raise ConnectionError("made up for the test")
            self.paged = sorted(row["color"] for row in collect_dicts(missed_checks))

    pagers = [PagerChannel(name) for name in ("broken", "SHOP", "OTHER")]
    with pytest.raises(StagesFailed) as exc_info:
        issues.custom_channel_reports(
            spark, folder, channels=[*pagers, OutboxChannel(spark, str(tmp_path))]
        )
    assert list(exc_info.value.failures) == ["broken"]
    assert [pager.paged for pager in pagers] == [None, ["red", "yellow"], []]
    assert [error["messages"] for error in read_json_records(tmp_path / "errors")] == [
        ["declined"]
    ]
    assert [
        request["baseline"]
        for request in read_json_records(tmp_path / "slower_requests")
    ] == [90]


def test_issues_are_reviewed_against_subsequent_runs(spark, tmp_path):
    def make_issue(
        issue_no: int, tracker: str, status: str | None, second: int, **extra_fields
    ) -> dict:
        base_fields = {"issue_no": issue_no, "tracker": tracker, "project_id": 900}
        return {
            **base_fields,
            "status": status,
            "created_at": timestamp_at(second),
            **extra_fields,
        }

    input_dir = write_tables(
        tmp_path,
        test_runs=[
            *(
                run(
                    f"r{i}",
                    i,
                    start_time=timestamp_at(100 * i),
                    end_time=timestamp_at(100 * i + 50),
                )
                for i in range(5)
            ),
            run("other test", 9, simulation="cart", start_time=timestamp_at(250)),
        ],
        error_records=[make_error_record(1, 101), make_error_record(2, 301)],
        tracker_issues=[
            make_issue(1, "jira", "Closed", 0, labels=["x", ERROR_HASH, ERROR_HASH]),
            make_issue(2, "ado", "Closed", 1, description=f"see a{ERROR_HASH}f"),
            make_issue(3, "engagement", None, 101, source_id=ERROR_HASH),
            make_issue(4, "engagement", "Open", 301, source_id=ERROR_HASH),
            make_issue(5, "jira", "Open", 0, description=ERROR_HASH),
        ],
    )
    assert collect_tuples(issues.tracker_issue_review(spark, input_dir)) == [
        (1, "returned", 2, "r1", "r3", 1, 1),
        (2, "unfixed", 2, "r1", "r3", 0, 1),
        (3, "quiet", 1, "r3", "r3", 1, 1),
        (4, "unseen", 0, None, None, None, None),
        (5, "unseen", 0, None, None, None, None),
    ]
