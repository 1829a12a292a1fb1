"""Check metrics against known values for one short run of a seven-step user journey."""

import json

from loadsift.jobs.files import report_result_files
from loadsift.operators import baseline, sla
from loadsift.operators.errors import merge_summaries
from loadsift.plans.run_analysis import RunAnalysis
from loadsift.sinks.table import Table
from loadsift.sources.error_uploads import parse_uploads
from loadsift.sources.tables import Tables
from tests.rows import (
    create_table_df,
    make_line_rows,
    make_sla_rule,
    run,
    sample,
    make_history_row,
    make_upload,
    make_user_sample,
    write_tables,
)
from tests.support import collect_dicts


def test_build_level_summary(spark, tmp_path):
    middle_response_times = [
        427,
        424,
        417,
        416,
        207,
        416,
        207,
        421,
        420,
        416,
        417,
        207,
        415,
        209,
        420,
        419,
        420,
        415,
    ]
    samples = [
        sample(58.686, 1121),
        *(sample(60 + k, ms) for k, ms in enumerate(middle_response_times)),
        sample(86.414, 206),
    ]
    input_dir = write_tables(
        tmp_path,
        request_samples=samples,
        user_samples=[make_user_sample()],
        test_runs=[run()],
    )
    [record] = collect_dicts(RunAnalysis(Tables(spark, input_dir)).summary_records)
    assert (record["vusers"], record["duration"]) == (1, 29)
    assert record["response_times"] == (
        '{"min": 206.0, "max": 1121.0, "mean": 401.0, '
        '"pct50": 416, "pct75": 420, "pct90": 424, "pct95": 461, "pct99": 989}'
    )


def test_degradation_and_missed_threshold_rates(spark):
    # Request name -> (current p95, baseline p95, sample count, failure count).
    requests = {
        "All": (502, 514, 19, 1),
        "Home": (1049, 1220, 3, 0),
        "Step1": (428, 423, 3, 0),
        "Step2": (431, 423, 3, 0),
        "Step3": (425, 300, 3, 0),
        "Step4": (420, 415, 3, 0),
        "Code": (208, 199, 2, 0),
        "Step5": (417, 418, 2, 1),
    }
    current_rows = [
        make_history_row("b1", 0, ms, request_name=name, total=n, ko=ko)
        for name, (ms, _, n, ko) in requests.items()
    ]
    baseline_rows = [
        make_history_row("base", 0, ms, request_name=name)
        for name, (_, ms, _, _) in requests.items()
    ]
    summary_df = create_table_df(spark, "comparison_history", current_rows)
    runs_df = create_table_df(spark, "test_runs", [run()])

    degradations_df = baseline.degradations(
        summary_df, create_table_df(spark, "baseline_rows", baseline_rows)
    )
    assert {row.request_name for row in degradations_df.collect()} == {
        "Step1",
        "Step2",
        "Step3",
        "Step4",
        "Code",
    }
    assert (
        baseline.with_degradation_rate(runs_df, degradations_df, summary_df)
        .first()
        .degradation_rate
        == 62.5
    )

    rules = [
        make_sla_rule(1, "all", "throughput", "lte", 5),
        make_sla_rule(2, "Step1", "response_time", "gte", 150),
        make_sla_rule(3, "every", "error_rate", "gte", 5),
    ]
    totals_df = create_table_df(
        spark, "comparison_history", [make_history_row("b1", throughput=1.31)]
    ).drop("request_name", "method")
    checks_df = sla.check_runs(
        summary_df, totals_df, create_table_df(spark, "sla_rules", rules)
    )
    assert {
        row.request_name for row in checks_df.filter("color = 'red'").collect()
    } == {"all", "All", "Step1", "Step5"}
    assert sla.with_check_counts(runs_df, checks_df).select(
        "checked", "missed_rate"
    ).first() == (10, 40.0)


def test_result_file_is_checked_against_fixed_thresholds(spark, tmp_path):
    response_times = {
        "Home": [1238, 212, 209],
        "Step1": [423, 417, 417],
        "Step2": [426, 423, 435],
        "Step3": [423, 424, 420],
        "Step4": [420, 423, 424],
        "Code": [218, 208, 209],
        "Step5": [416, 438],
    }
    samples = [(label, ms) for label, times in response_times.items() for ms in times]
    lines = [
        f"{1_000_000 + k * 1480},{ms},{label}{label_suffix},200,OK,t,text,{json.dumps(label != 'Step5')}"
        for k, (label, ms) in enumerate(samples)
        for label_suffix in ("", "-0")
    ]
    test_cases_df = report_result_files(
        spark, create_table_df(spark, "jtl_lines", make_line_rows(lines)), str(tmp_path)
    )
    totals_df = Table(spark, f"{tmp_path}/result_totals").read()
    assert totals_df.select("duration", "throughput", "error_rate").first() == (
        29,
        0.62,
        10.0,
    )

    threshold_cases = collect_dicts(test_cases_df.filter("suite = 'Thresholds '"))
    outcomes = {
        (row["stdout"].split()[1], row["failure"] is not None)
        for row in threshold_cases
    }
    assert len(threshold_cases) == 9
    assert outcomes == {
        *((value, True) for value in ("0.62", "10.0", "1135")),
        *((value, False) for value in ("422", "434", "423", "217", "436")),
    }


def test_merges_same_error_from_two_generators(spark):
    content = json.dumps({"Step5_GET_200": {"Error count": 2, "Response": ["done?"]}})
    uploads_df = create_table_df(
        spark,
        "error_uploads",
        [make_upload(1, content), make_upload(2, content, lg_id="g2")],
    )
    assert merge_summaries(parse_uploads(uploads_df)).select(
        "error_count", "bodies"
    ).collect() == [(4, ["done?"])]
