"""Live tables converge to the correct result regardless of row order, batching and replays."""

import random
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from loadsift.sinks.table import Table
from loadsift.sources.tables import Tables
from loadsift.streaming.alerts import FailureBursts, GeneratorGaps, SlaAlerts
from loadsift.streaming.dashboards import (
    BuildProgress,
    BuildTimeline,
    RequestPoints,
    UserPoints,
)
from loadsift.streaming.files import ErrorCounts, LabelMetrics
from tests.rows import (
    append_rows,
    make_sla_rule,
    run,
    sample,
    make_user_sample,
    write_tables,
)

LIVE_TABLES_BY_QUERY = {
    "live_downsample_requests": RequestPoints,
    "live_downsample_users": UserPoints,
    "stream_build_progress": BuildProgress,
    "stream_build_timeline": BuildTimeline,
    "stream_sla_alerts": SlaAlerts,
    "stream_generator_gaps": GeneratorGaps,
    "stream_failure_bursts": FailureBursts,
    "stream_error_counts": ErrorCounts,
    "stream_jtl_summary": LabelMetrics,
}


def create_live_table(spark, table_cls, base_dir: Path, **initial_rows):
    return table_cls(
        Tables(spark, write_tables(base_dir / "tables", **initial_rows)),
        str(base_dir / "output"),
    )


def append_and_process(live_table, table_name: str, rows: list[dict]):
    append_rows(live_table.inputs.folder, table_name, rows)
    return live_table.catch_up()


def fail_on_next_write(patch, after_write: bool) -> None:
    original_replace = Table.replace

    def failing_replace(*args, **kwargs):
        if after_write:
            original_replace(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    patch.setattr(Table, "replace", failing_replace)


def test_late_rows_retract_alert(spark, tmp_path):
    rules = [make_sla_rule(1, "every", "error_rate", "gt", 40)]
    live_table = create_live_table(
        spark, SlaAlerts, tmp_path, test_runs=[run()], sla_rules=rules
    )
    assert (
        append_and_process(live_table, "request_samples", [sample(1, status="KO")])
        .first()
        .metric
        == 100
    )
    assert append_and_process(
        live_table, "request_samples", [sample(2), sample(3)]
    ).isEmpty()


def test_late_failure_merges_two_bursts(spark, tmp_path):
    live_table = create_live_table(spark, FailureBursts, tmp_path)
    burst_samples = [sample(second, status="KO") for second in [0] * 10 + [10] * 10]
    assert [
        row.failures
        for row in append_and_process(
            live_table, "request_samples", burst_samples
        ).collect()
    ] == [10, 10]
    assert [
        row.failures
        for row in append_and_process(
            live_table, "request_samples", [sample(5, status=None)]
        ).collect()
    ] == [21]


def test_late_user_samples_close_gap(spark, tmp_path):
    live_table = create_live_table(spark, GeneratorGaps, tmp_path)
    for seconds, expected_gaps in [([0, 90], [90_000]), ([30], [60_000]), ([60], [])]:
        gaps_df = append_and_process(
            live_table, "user_samples", [make_user_sample(second) for second in seconds]
        )
        assert [row.gap_ms for row in gaps_df.collect()] == expected_gaps
    assert live_table.partials.read().count() == 1


def test_failure_between_first_batch_writes_loses_no_data(spark, tmp_path, monkeypatch):
    live_table = create_live_table(spark, GeneratorGaps, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Failed stages: results"
    ):
        patch.setattr(live_table, "combine", lambda _: 1 / 0)
        append_and_process(
            live_table, "user_samples", [make_user_sample(0), make_user_sample(90)]
        )
    assert [row.gap_ms for row in live_table.catch_up().collect()] == [90_000]


def test_batch_prunes_other_date_partitions_and_read_is_plain_scan(
    spark, tmp_path, capsys
):
    live_table = create_live_table(spark, RequestPoints, tmp_path)
    append_and_process(live_table, "request_samples", [sample(-86_400), sample(1)])
    for file in Path(live_table.folder).glob("*/part=2025-04-30/**/*.parquet"):
        # Corrupt the previous day's partition so that any read of it fails.
        file.write_bytes(b"no reader could open this")
    append_and_process(live_table, "request_samples", [sample(1)]).explain()
    assert not re.search("Join|Exchange|Aggregate", capsys.readouterr().out)
    assert [row.total for row in live_table.results.read(["2025-05-01"]).collect()] == [
        2
    ] * 6
    assert [row.n for row in live_table.partials.read(["2025-05-01"]).collect()] == [2]


def test_timeline_updates_on_trigger_interval_with_one_idle_stream(spark, tmp_path):
    live_table = create_live_table(
        spark, BuildTimeline, tmp_path, user_samples=[make_user_sample(1, 4)]
    )
    query = live_table.start(interval="1 second")
    try:
        query.processAllAvailable()
        assert live_table.results.read().select("total", "active").collect() == [(0, 4)]
        append_rows(live_table.inputs.folder, "request_samples", [sample(2)])
        query.processAllAvailable()
        assert live_table.results.read().select("total", "active").collect() == [(1, 4)]
    finally:
        query.stop()


def test_source_without_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "user_samples.parquet").mkdir()
    gaps_df = GeneratorGaps(
        Tables(spark, str(tmp_path)), str(tmp_path / "output")
    ).catch_up()
    assert gaps_df.isEmpty() and gaps_df.columns[-1] == "gap_ms"
