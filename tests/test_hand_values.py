"""Test queries on small synthetic inputs against hand-calculated results."""

import pytest

from loadsift.queries import builds, dashboards, errors, history, result_files, runs
from tests.rows import (
    timestamp_at,
    make_error_record,
    make_line_rows,
    make_sla_rule,
    run,
    sample,
    make_history_row,
    make_user_sample,
    write_tables,
)
from tests.support import collect_tuples


@pytest.fixture
def result(spark, tmp_path_factory):
    return lambda query, **rows_by_table: collect_tuples(
        query(spark, write_tables(tmp_path_factory.mktemp("rows"), **rows_by_table))
    )


def test_baseline_deltas(result):
    baseline = [
        make_history_row("older", -9, 1),
        make_history_row(pct95=70, ko=1),
        make_history_row(pct95=5, request_name="Gone"),
    ]
    rows_by_table = {
        "test_runs": [run()],
        "request_samples": [sample(0), sample(4, status="KO")],
        "baseline_rows": baseline,
    }
    assert result(runs.baseline_deltas, **rows_by_table) == [
        ("b1", "All", "All", "new", 100, None, None, None, None),
        ("b1", "Gone", "GET", "gone", None, 5, None, None, None),
        ("b1", "Home", "GET", "both", 100, 70, 30, -0.5, 40),
    ]


def test_latest_run_overview(result):
    history_rows = [
        *(make_history_row(f"v{i}", i) for i in range(7)),
        make_history_row("v6", 6, 300, request_name="Pay"),
    ]
    assert result(
        history.latest_run_overview,
        comparison_history=[*history_rows, make_history_row("audit_shop_1", 9)],
        baseline_rows=[make_history_row()],
        sla_rules=[make_sla_rule(1, "every", "response_time", "gt", 200)],
    ) == [(900, "shop", "load", 10, 5, "v6", timestamp_at(6), 2, 1, 2, 1, 50)]


def test_error_recurrence(result):
    run_rows = [
        run(
            f"r{i}",
            i,
            start_time=timestamp_at(10 * i),
            end_time=timestamp_at(10 * i + 5),
        )
        for i in range(5)
    ]
    records = [make_error_record(second, second, "e") for second in (1, 11, 41)]
    assert result(
        errors.error_recurrence, test_runs=run_rows, error_records=records
    ) == [
        ("r0", "e", "new", 0, "r0"),
        ("r1", "e", "persisting", 1, "r0"),
        ("r2", "e", "gone", 2, "r0"),
        ("r4", "e", "returned", 2, "r0"),
    ]


def test_generator_imbalance(result):
    samples = [
        sample(0, 50),
        sample(1, 150),
        sample(2, 9, request_name="Alone"),
        sample(0, 400, lg_id="g2"),
    ]
    assert result(
        builds.generator_imbalance,
        request_samples=[*samples, sample(3, 9000, status="KO")],
    ) == [
        ("b1", "g1", 3, 0.75, 2, 0.25, False),
        ("b1", "g2", 1, 0.25, 1, 4, True),
    ]


def test_sla_breach_periods(result):
    samples = [
        sample(0, 501),
        sample(5, status="KO"),
        sample(6),
        sample(10, 500),
        sample(20, 900, status=None),
    ]
    assert result(builds.sla_breach_periods, request_samples=samples) == [
        ("b1", timestamp_at(0), timestamp_at(10), 1, 1, 3, 501),
        ("b1", timestamp_at(20), timestamp_at(25), 1, 1, 1, 900),
    ]


def test_jtl_store_reconcile(result):
    lines = make_line_rows(
        [f"{timestamp_at(second).timestamp():.0f}000,5,Home" for second in (0, 0, 1)]
    )
    samples = [sample(0.0004), sample(2), sample(0, lg_id="without file")]
    actual = result(
        result_files.jtl_store_reconcile, jtl_lines=lines, request_samples=samples
    )
    assert actual == [("b1", "g1", "Home", 3, 2, 1, 2, 1)]


def test_polling_drops_late_rows_and_splits_buckets(result):
    samples = [
        sample(40, 10),
        sample(41, 20),
        sample(41, 99, delay=100),
        sample(59, 30, delay=70),
    ]
    assert result(dashboards.poll_high_water_marks, request_samples=samples) == [
        ("requests", "b1", "g1", timestamp_at(60), 2, 2, 0, None, timestamp_at(41)),
        (
            "requests",
            "b1",
            "g1",
            timestamp_at(180),
            2,
            1,
            1,
            timestamp_at(41),
            timestamp_at(59),
        ),
    ]
    points = result(dashboards.downsample_by_poll, request_samples=samples)
    assert [(point[2], *point[7:]) for point in points if point[6] == 30] == [
        (
            timestamp_at(60),
            timestamp_at(60),
            1,
            "2025-05-01T12:01:00Z",
            2,
            10,
            20,
            15,
            19,
        ),
        (
            timestamp_at(180),
            timestamp_at(60),
            3,
            "2025-05-01T12:01:00Z",
            1,
            30,
            30,
            30,
            30,
        ),
    ]


def test_latency_anomalies(result):
    history_rows = [
        make_history_row(f"v{i}", i, ms)
        for i, ms in enumerate([100, 98, 102, 100, 110, 111, 99, 101, 80])
    ]
    assert result(history.latency_anomalies, comparison_history=history_rows) == [
        ("v5", "Home", "GET", 111, 100, 2, 5.5, "slower"),
        ("v8", "Home", "GET", 80, 100, 2, -10, "faster"),
    ]


def test_capacity_model(result):
    samples = [
        sample(second, ms)
        for second, ms in [(1, 110), (1, 130), (11, 130), (11, 150)]
        for _ in range(8)
    ]
    user_samples = [make_user_sample(0, 10), make_user_sample(10, 20)]
    [fit] = result(
        builds.capacity_model, request_samples=samples, user_samples=user_samples
    )
    assert fit[3:] == pytest.approx((32, 2, 100, 0.5, 200))


def test_steady_state_summary(result):
    user_samples = [
        make_user_sample(second, users)
        for second, users in [(0, 5), (10, 9), (20, 10), (30, 8)]
    ]
    samples = [
        sample(9, 1),
        sample(10, 100),
        sample(20, 200, status="KO"),
        sample(21, 1),
    ]
    actual = result(
        builds.steady_state_summary, request_samples=samples, user_samples=user_samples
    )
    assert actual == [("b1", "Home", "GET", 2, 1, 150, 150, 195, 199)]


def test_half_range_latency_shift_has_distance_of_one_half(result):
    samples = [
        sample(0, ms + shift, build_id=build)
        for build, shift in [("b1", 0), ("b2", 50)]
        for ms in range(100)
    ]
    [shift] = result(
        builds.run_latency_shifts,
        request_samples=samples,
        test_runs=[run(), run("b2", 9002)],
    )
    assert shift == (
        "b2",
        "Home",
        "GET",
        "b1",
        100,
        100,
        pytest.approx(0.5),
        0.875,
        "slower",
    )
