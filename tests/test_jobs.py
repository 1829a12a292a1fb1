"""Tests for batch job outputs, failure handling and idempotency."""

import json
import shutil
from collections import Counter
from pathlib import Path
from xml.etree import ElementTree

import pytest

from loadsift.jobs import files, history, points
from loadsift.jobs.finish import finish_distributed_runs, finish_runs
from loadsift.jobs.outputs import RunOutputs
from loadsift.jobs.purge import delete_flagged, purge_raw_data
from loadsift.plans.run_analysis import Options, RunAnalysis
from loadsift.plans.stages import StagesFailed
from loadsift.queries.sql import build_statement
from loadsift.schemas import GENERATOR_KEYS
from loadsift.sinks.documents import DocumentStore
from loadsift.sinks.sample_store import SAMPLE_COPIES, SampleStore
from loadsift.sinks.table import Table
from loadsift.sources.error_logs import parse_error_logs
from loadsift.sources.error_uploads import parse_uploads
from loadsift.sources.points import export_points
from loadsift.sources.tables import Tables
from tests.rows import (
    append_rows,
    timestamp_at,
    backdate,
    make_error_record,
    create_table_df,
    make_line_rows,
    run,
    sample,
    make_history_row,
    make_upload,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_json_records,
    read_documents,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture
def expected(sql):
    return (
        lambda name, condition="true": sql.sql(build_statement(name))
        .filter(condition)
        .to_arrow_table()
    )


@pytest.fixture(scope="module")
def analysis(tables):
    return RunAnalysis(tables)


def write_lines_to_folder(lines_df, folder: Path) -> str:
    for row in collect_dicts(lines_df.orderBy("line_no")):
        (folder / row["build_id"]).mkdir(parents=True, exist_ok=True)
        with open(folder / row["build_id"] / f"{row['lg_id']}.txt", "ab") as file:
            file.write(f"{row['line']}\n".encode())
    return str(folder)


def test_finish_runs_recovers_from_failed_stage_and_purges_last(
    spark, tables, expected, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    outputs = RunOutputs(spark, str(tmp_path))
    store = SampleStore(spark, f"{folder}/{SAMPLE_COPIES}")
    input_mtimes = get_file_mtimes(tables.folder)
    assert_same_rows(
        finish_runs(tables, folder, ["b1", "unknown"]),
        expected("finish_runs", "build_id = 'b1'"),
    )

    with monkeypatch.context() as patch, pytest.raises(StagesFailed) as exc_info:
        patch.setattr(RunAnalysis, "summary_records", property(lambda _: 1 / 0))
        finish_runs(tables, folder)
    assert list(exc_info.value.failures) == ["records"]
    assert_same_rows(outputs.checks.read(), expected("sla_checks"))
    run_samples_df = tables["request_samples"].join(
        tables["test_runs"], "build_id", "left_semi"
    )
    assert_same_rows(store.read("requests"), run_samples_df)

    assert_same_rows(finish_runs(tables, folder), expected("finish_runs"))
    assert_same_rows(outputs.comparison.read().drop("ts"), expected("build_summary"))
    assert_same_rows(outputs.degradations.read(), expected("baseline_degradations"))
    assert_same_rows(outputs.checks.read(), expected("sla_checks"))
    assert outputs.records.read().count() == tables["test_runs"].count()
    assert (
        len(list(tmp_path.rglob("*.xml")))
        == expected("gate_config", "form <> 'none'").num_rows
    )
    for source in store.tables:
        retained = expected(
            "purge_raw_data",
            f"source = '{source}' AND build_id IN (SELECT build_id FROM test_runs)",
        )
        assert store.read(source).count() == sum(retained["rows_after"].to_pylist())
    assert {
        row.problem
        for row in outputs.problems.read().filter("build_id = 'untimed'").collect()
    } == {
        "no samples with a response time",
        "remove_raw_data is neither yes nor no",
    }

    output_mtimes = get_file_mtimes(folder)
    assert_same_rows(finish_runs(tables, folder), expected("finish_runs"))
    assert (
        get_file_mtimes(folder) == output_mtimes
        and get_file_mtimes(tables.folder) == input_mtimes
    )


def test_corrupt_tracker_table_blocks_issues_but_not_notifications(
    spark, tables, expected, tmp_path
):
    folder = str(tmp_path / "output")
    outputs = RunOutputs(spark, folder)
    corrupt_dir = shutil.copytree(tables.folder, tmp_path / "tables")
    # Intentionally corrupt Parquet file.
    (corrupt_dir / "tracker_issues.parquet" / "cut-off.parquet").write_bytes(
        b"PAR1 and no more"
    )
    with pytest.raises(StagesFailed) as exc_info:
        finish_distributed_runs(Tables(spark, str(corrupt_dir)), folder)
    assert set(exc_info.value.failures) == set(outputs.issues)
    assert not any(outbox.exists() for outbox in outputs.issues.values())
    assert_same_rows(outputs.notifications.read(), expected("notification_events"))

    single_run_df = finish_distributed_runs(tables, folder, [9001])
    assert_same_rows(
        single_run_df, expected("finish_distributed_runs", "report_id = 9001")
    )
    assert_same_rows(
        finish_distributed_runs(tables, folder), expected("finish_distributed_runs")
    )
    assert_same_rows(outputs.notifications.read(), expected("notification_events"))
    assert_same_rows(outputs.errors.read(), expected("error_table_latest"))

    def read_output(name: str) -> list[dict]:
        return read_json_records(Path(folder, name))

    jira = {
        issue["error_key"]: issue["payload"]
        for issue in read_output("jira_issues")
        if issue["build_id"] == "b1"
    }
    assert jira["attached"]["attachments"] == [
        {"filename": "response_body.txt", "content": str(["é" * 54_996])}
    ]
    assert jira["inline"]["attachments"] == [] and jira["inline"]["watchers"] == [
        "lead",
        "duty",
    ]
    assert jira["inline"]["fields"]["project"] == {"key": "SHOP"}
    assert jira["inline"]["fields"]["description"].endswith("{code}{panel}")
    for item in read_output("ado_issues"):
        values = {
            operation["path"]: operation["value"]
            for operation in item["payload"]
            if operation["op"] == "add"
        }
        assert values["/fields/System.Description"].endswith(item["issue_hash"])
    for issue in read_output("engagement_issues"):
        assert ("<strong>Issue hash" in issue["payload"]["description"]) == (
            issue["kind"] != "error"
        )
    assert not any(None in event.values() for event in read_output("notifications"))
    assert all(
        record["test_status"]["percentage"] == 100
        for record in read_output("summary_records")
    )


def test_finding_is_requeued_only_after_its_issue_is_closed(spark, tables, tmp_path):
    rows = {"test_runs": [run()], "error_records": [make_error_record(1)]}
    folder = write_tables(
        tmp_path / "tables",
        project_settings=collect_dicts(tables["project_settings"]),
        **rows,
    )
    outputs = RunOutputs(spark, f"{tmp_path}/output")
    analysis = RunAnalysis(Tables(spark, folder))
    [queued_issue] = outputs.file_issues(analysis, "engagement").collect()
    assert outputs.file_issues(analysis, "engagement").count() == 1

    closed_issue = {
        "issue_no": 1,
        "tracker": "engagement",
        "project_id": 900,
        "status": "Closed",
    }
    append_rows(
        folder,
        "tracker_issues",
        [{**closed_issue, "source_id": queued_issue.issue_hash}],
    )
    assert [outputs.file_issues(analysis, "engagement").count() for _ in range(2)] == [
        2,
        2,
    ]


def test_issues_can_be_filed_from_logs_and_uploads(spark, tables, tmp_path):
    [report] = finish_distributed_runs(
        tables, str(tmp_path), [9001], Options(errors_from="generators")
    ).collect()
    error_dfs = (
        parse_error_logs(tables["error_log_lines"]),
        parse_uploads(tables["error_uploads"]),
    )
    error_keys = {
        row.error_key
        for df in error_dfs
        for row in df.filter("build_id = 'b1'").collect()
    }
    assert report.error_keys == len(error_keys)
    issues = collect_dicts(
        RunOutputs(spark, str(tmp_path)).issues["jira"].read().filter("kind = 'error'")
    )
    assert {"k", "short"} <= {issue["error_key"] for issue in issues} <= error_keys
    assert all(
        issue["title"] and issue["payload"]["fields"]["description"].endswith("{panel}")
        for issue in issues
    )


def test_options_enable_method_matching_and_disable_double_counting(tables, expected):
    analysis = RunAnalysis(
        tables, options=Options(match_method=True, doubled_totals=False)
    )
    assert_same_rows(
        analysis.degradations,
        expected("baseline_degradations", "method = baseline_method"),
    )
    counts = expected(
        "build_summary", "request_name = 'All' AND method = 'All'"
    ).select(["build_id", "ko", "total"])
    assert_same_rows(analysis.totals.select(counts.column_names), counts)
    assert analysis.totals.filter(
        "abs(throughput - true_throughput) > 0.0051"
    ).isEmpty()


def test_write_summaries_uses_given_timestamp_and_records_empty_runs(
    spark, analysis, expected, tmp_path
):
    history.write_summaries(analysis, str(tmp_path), timestamp_at(1))
    stored_df = history.write_summaries(analysis, str(tmp_path), timestamp_at(2))
    assert {row["ts"] for row in collect_dicts(stored_df)} == {timestamp_at(2)}
    assert_same_rows(
        stored_df.filter("build_id = 'b1'").drop("ts"),
        expected("build_summary", "build_id = 'b1'"),
    )
    empty_runs_df = (
        Table(spark, f"{tmp_path}/runs_without_samples", ["build_id"])
        .read()
        .select("build_id")
    )
    assert_same_rows(
        empty_runs_df, expected("finish_runs", "total = 0").select(["build_id"])
    )


@pytest.mark.parametrize("job", [history.merge_into_history, history.refresh_baselines])
def test_merge_is_idempotent(analysis, tmp_path, job):
    first_result = job(analysis, str(tmp_path)).toArrow()
    assert_same_rows(job(analysis, str(tmp_path)), first_result)


def test_purge_physically_deletes_rows(spark, tables, tmp_path):
    store = SampleStore.copy_of(tables, str(tmp_path))
    report_df = purge_raw_data(store, tables["test_runs"]).filter(
        "source = 'requests' AND action <> 'remove'"
    )
    store = SampleStore.copy_of(tables, str(tmp_path))
    retained_df = tables["request_samples"].join(report_df, "build_id", "left_semi")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/requests").select(retained_df.columns),
        retained_df,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        purge_raw_data(store, tables["test_runs"])
        .filter("rows_before <> rows_after")
        .isEmpty()
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_purge_does_not_read_or_rewrite_other_builds(spark, tmp_path):
    rows = {
        "test_runs": [run(remove_raw_data="yes")],
        "request_samples": [sample(), sample(build_id="b2")],
    }
    tables = Tables(spark, write_tables(tmp_path / "tables", **rows))
    store = SampleStore.copy_of(tables, f"{tmp_path}/store")
    [b2_file] = (tmp_path / "store" / "requests" / "part=b2").glob("*.parquet")
    # Intentionally corrupt the file so that any attempt to read it fails.
    b2_file.write_bytes(b"no reader could open this")
    delete_flagged(store, tables["test_runs"])
    assert (
        store.read("requests", build_id="b1").isEmpty()
        and b2_file.read_bytes() == b"no reader could open this"
    )


@pytest.mark.parametrize(
    "order",
    [
        "summary upsert finish close",
        "close finish upsert",
        "upsert close summary finish",
    ],
)
def test_jobs_sharing_output_folder_preserve_history_and_update_metrics(
    spark, tmp_path, order
):
    rows = {
        "test_runs": [run(remove_raw_data="yes")],
        "comparison_history": [make_history_row(), make_history_row("b1")],
    }
    tables = Tables(spark, write_tables(tmp_path / "tables", **rows))
    folder = f"{tmp_path}/output"
    jobs = {
        "summary": lambda: history.write_summaries(RunAnalysis(tables), folder),
        "upsert": lambda: history.merge_into_history(RunAnalysis(tables), folder),
        "finish": lambda: finish_runs(tables, folder),
        "close": lambda: finish_distributed_runs(tables, folder),
    }
    for total, job_name in enumerate(order.split(), 1):
        append_rows(tables.folder, "request_samples", [sample(total)])
        result_df = jobs[job_name]()
        assert job_name != "finish" or result_df.first().total == total
        stored_rows = collect_tuples(
            spark.read.parquet(f"{folder}/comparison").select("build_id", "total")
        )
        assert stored_rows == [("b1", total)] * 2 + [("old", 10)] * (
            "upsert" in order.split()[:total]
        )
    assert spark.read.json(f"{folder}/summary_records").count() == 1


def test_finish_runs_reads_and_purges_ingested_sample_store(spark, tmp_path):
    export_points(
        create_table_df(spark, "request_samples", [sample(), sample(build_id="b2")]),
        f"{tmp_path}/exported",
    )
    points.ingest_points(spark, f"{tmp_path}/exported", str(tmp_path))
    tables = Tables(
        spark, write_tables(tmp_path / "tables", test_runs=[run(remove_raw_data="yes")])
    )
    store = SampleStore(spark, f"{tmp_path}/samples")
    assert finish_runs(tables, str(tmp_path), store=store).first().total == 1
    assert [row.build_id for row in store.read("requests").collect()] == ["b2"]


def test_gate_reports_match_returned_cases(spark, analysis, tmp_path):
    outputs = RunOutputs(spark, str(tmp_path))
    outputs.write_gate_reports(analysis)
    cases = collect_dicts(outputs.write_gate_reports(analysis))
    reports = read_documents(outputs.gate_reports)
    assert len(reports) == len({case["build_id"] for case in cases})
    assert count_junit_cases(reports, ["Quality gate ", "Additional info "]) == Counter(
        (case["suite"], case["name"], case["stdout"], None, case["failure"])
        for case in cases
    )


def test_converts_result_files_to_junit_reports(spark, tables, expected, tmp_path):
    cases_df = files.report_result_files(
        spark,
        write_lines_to_folder(tables["jtl_lines"], tmp_path / "in"),
        str(tmp_path),
    )
    assert_same_rows(cases_df, expected("jtl_junit_report"))
    reports = read_documents(
        DocumentStore(f"{tmp_path}/result_reports", GENERATOR_KEYS)
    )
    assert len(reports) == expected("jtl_file_totals").num_rows
    columns = ["suite", "name", "stdout", "stderr", "failure"]
    assert count_junit_cases(reports, ["Functional errors ", "Thresholds "]) == Counter(
        tuple(case[name] and case[name].replace("\x07", "\ufffd") for name in columns)
        for case in collect_dicts(cases_df)
    )
    unparsed_df = Table(spark, f"{tmp_path}/unparsed_lines").read()
    assert (
        unparsed_df.count() == expected("read_jtl_files", "kind = 'unparsed'").num_rows
    )
    assert unparsed_df.exceptAll(tables["jtl_lines"]).isEmpty()


def count_junit_cases(reports: dict[str, str], suite_names: list[str]) -> Counter:
    case_counts = Counter()
    for report in reports.values():
        root = ElementTree.fromstring(report)
        assert [suite.get("name") for suite in root] == suite_names
        for element in (root, *root):
            assert int(element.get("tests")) == len(element.findall(".//testcase"))
            assert int(element.get("failures")) == len(element.findall(".//failure"))
        for suite in root:
            for case in suite:
                failure = next(
                    (node.get("message") for node in case.findall("failure")), None
                )
                streams = case.findtext("system-out"), case.findtext("system-err")
                case_counts[suite.get("name"), case.get("name"), *streams, failure] += 1
    return case_counts


def test_launch_documents_nest_steps_under_sections(
    spark, analysis, expected, tmp_path
):
    outputs = RunOutputs(spark, str(tmp_path))
    items_df = outputs.write_launches(analysis).select(
        "build_id", "parent", "name", "status"
    )
    item_counts, hashes = Counter(), set()
    for launch in map(
        ElementTree.fromstring, read_documents(outputs.launches).values()
    ):
        for section in launch:
            item_counts[
                launch.get("build_id"), None, section.get("name"), section.get("status")
            ] += 1
            for step in section:
                item_counts[
                    launch.get("build_id"),
                    section.get("name"),
                    step.get("name"),
                    step.get("status"),
                ] += 1
                assert step.findall("log")
            if (
                section.get("status") == "FAILED"
                and section.get("name") != "Functional errors"
            ):
                hashes.add(section.get("issue_hash"))
    assert item_counts == Counter(map(tuple, items_df.collect()))
    assert hashes and hashes <= set(
        expected("issue_candidates", "kind <> 'error'")["issue_hash"].to_pylist()
    )


def test_log_summaries_round_trip_as_uploads(spark, tables, tmp_path):
    logs_dir = write_lines_to_folder(
        tables["error_log_lines"].filter("build_id <> 'no run'"), tmp_path / "in"
    )
    summaries_df = files.summarize_error_logs(spark, logs_dir, str(tmp_path))
    docs = read_documents(
        DocumentStore(f"{tmp_path}/error_summaries", GENERATOR_KEYS, "json")
    )
    uploads = [
        make_upload(i, docs[name], **dict(zip(GENERATOR_KEYS, name.split("."))))
        for i, name in enumerate(docs)
    ]
    assert_same_rows(
        parse_uploads(create_table_df(spark, "error_uploads", uploads)).select(
            summaries_df.columns
        ),
        summaries_df,
    )


@pytest.mark.parametrize(
    "job",
    [
        files.load_result_files,
        files.report_result_files,
        files.load_error_logs,
        files.summarize_error_logs,
        files.merge_uploads,
    ],
)
def test_missing_input_returns_empty_dataframe(spark, tmp_path, job):
    assert job(spark, str(tmp_path / "missing"), str(tmp_path)).isEmpty()


def test_unreadable_uploads_are_quarantined_once(spark, tables, tmp_path):
    def is_json_object(content: str | None) -> bool:
        try:
            return isinstance(json.loads(content or ""), dict)
        except json.JSONDecodeError:
            return False

    for _ in range(2):
        files.load_uploads(tables["error_uploads"], str(tmp_path))
    quarantined_rows = collect_dicts(
        Table(spark, f"{tmp_path}/unreadable_uploads").read().orderBy("upload_id")
    )
    uploads = collect_dicts(tables["error_uploads"].orderBy("upload_id"))
    assert quarantined_rows == [
        row for row in uploads if not is_json_object(row["content"])
    ]


def test_summary_files_are_merged_in_filename_order(spark, tmp_path):
    (tmp_path / "in" / "b1").mkdir(parents=True)
    for generator, count in [("g2", 2), ("g1", "3")]:
        summary = {"k": {"Error count": count, "Response": [generator]}}
        (tmp_path / "in" / "b1" / f"{generator}.json").write_text(
            json.dumps(summary, indent=2)
        )
    # Intentionally truncated JSON.
    (tmp_path / "in" / "b1" / "g0.json").write_text('{"k": {"Error')
    merged_df = files.merge_uploads(spark, f"{tmp_path}/in", str(tmp_path))
    assert merged_df.select(
        "build_id", "uploads", "error_count", "bodies"
    ).collect() == [("b1", 2, 5, ["g1"])]
    assert [
        row.lg_id
        for row in Table.open(spark, f"{tmp_path}/unreadable_uploads").read().collect()
    ] == ["g0"]


def test_reloading_result_file_replaces_its_samples_and_unparsed_lines(spark, tmp_path):
    def load_files(*input_files: list[dict]) -> None:
        lines = [line for file_lines in input_files for line in file_lines]
        files.load_result_files(
            spark, create_table_df(spark, "jtl_lines", lines), str(tmp_path)
        )

    load_files(
        make_line_rows(["1,5,Home", "2,6,Home", "cut"]),
        make_line_rows(["3,7,Home", "torn"], lg_id="g2"),
    )
    load_files(make_line_rows(["1,8,Home"]))
    samples_df = (
        Table.open(spark, f"{tmp_path}/result_records").read().filter("kind = 'sample'")
    )
    assert sorted(samples_df.select("lg_id", "response_time").collect()) == [
        ("g1", 8),
        ("g2", 7),
    ]
    assert [
        row.line
        for row in Table.open(spark, f"{tmp_path}/unparsed_lines").read().collect()
    ] == ["torn"]


def test_backfill_replaces_only_input_builds(spark, tmp_path):
    def backfill(*samples: dict):
        return points.backfill_request_points(
            create_table_df(spark, "request_samples", list(samples)),
            str(tmp_path),
            [5, 3600],
        )

    backfill(sample(0), sample(100), sample(0, build_id="b2"))
    stored_df = backfill(sample(0, 7))
    assert sorted(stored_df.select("build_id", "measurement", "max").collect()) == [
        ("b1", "shop_5s", 7),
        ("b1", "shop_60m", 7),
        ("b2", "shop_5s", 100),
        ("b2", "shop_60m", 100),
    ]


@pytest.mark.parametrize("widths", [[], [7], [0], [-5], [0.5], [172_800]])
def test_window_widths_must_evenly_divide_a_day(tables, tmp_path, widths):
    with pytest.raises(ValueError, match="divide a day"):
        points.backfill_request_points(tables["request_samples"], str(tmp_path), widths)


def test_late_samples_are_merged_into_stored_points(spark, tables, expected, tmp_path):
    points.merge_late_samples(tables, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(
        points.merge_late_samples(tables, str(tmp_path)),
        expected("downsample_late_merge"),
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    stored_df = Table.open(spark, f"{tmp_path}/merged_points").read()
    assert_same_rows(stored_df, expected("downsample_requests", "width_s = 60"))


def test_late_merge_includes_rows_added_since_previous_merge(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(
            tmp_path / "tables", request_samples=[sample(1), sample(2, delay=99)]
        ),
    )
    points.merge_late_samples(tables, f"{tmp_path}/used")
    append_rows(tables.folder, "request_samples", [sample(3, delay=999), sample(70)])
    for folder in ("used", "fresh"):
        updated_df = points.merge_late_samples(tables, f"{tmp_path}/{folder}")
        assert collect_tuples(updated_df.select("late_rows", "total")) == [(2, 3)]
        assert collect_tuples(
            spark.read.parquet(f"{tmp_path}/{folder}/merged_points").select("total")
        ) == [(1,), (3,)]


def test_exported_points_are_ingested_exactly_once(spark, tables, tmp_path):
    samples_df = tables["request_samples"]
    export_dir = tmp_path / "exported"
    export_points(samples_df.filter("build_id <> 'b1'"), str(export_dir))
    points.ingest_points(spark, str(export_dir), str(tmp_path))
    ingested_files = set(export_dir.iterdir())
    export_points(samples_df.filter("build_id = 'b1'"), str(export_dir))
    for file in set(export_dir.iterdir()) - ingested_files:
        backdate(file, days=30)
    # Intentionally malformed records.
    (export_dir / "broken.json").write_text(
        '{"build_id": "cut\n{"response_time": "slow"}\n{}\n'
    )
    for _ in range(2):
        report_df = points.ingest_points(spark, str(export_dir), str(tmp_path))

    store = SampleStore(spark, f"{tmp_path}/samples")
    assert_same_rows(store.read("requests"), samples_df)
    assert Table(spark, f"{tmp_path}/unreadable_points").read().count() == 3
    quality_df = report_df.filter("build_id = 'b1'").select(
        "generators", "untimed", "negative", "odd_status", "repeats"
    )
    assert quality_df.first() == (2, 1, 3, 3, 2)
    window_df = store.read(
        "requests",
        simulation="shop",
        build_id="b1",
        after=timestamp_at(30),
        until=timestamp_at(100),
    )
    assert [row["ts"] for row in collect_dicts(window_df)] == [
        timestamp_at(60),
        timestamp_at(100),
    ]
