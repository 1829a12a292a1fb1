"""Query plans for skewed groups and large lookups match the default plans' results and respect their size limits."""

import random

import pytest
from pyspark.sql import functions as F

from loadsift.operators import buckets, downsampling, skew, timeline
from loadsift.operators.error_table import get_latest_run_errors
from loadsift.operators.ranking import repartition_by_keys, with_group_aggregates
from loadsift.queries import catalog
from loadsift.queries.sql import build_statement
from tests.rows import (
    timestamp_at,
    make_error_record,
    create_table_df,
    run,
    sample,
    make_user_sample,
)
from tests.support import assert_same_rows, collect_dicts


@pytest.mark.parametrize("listed_spans", [0, 10_000])
@pytest.mark.parametrize("name", ["downsample_requests", "downsample_late_merge"])
def test_downsampling_skewed_spans_matches_sql(
    spark, tables_dir, sql, monkeypatch, name, listed_spans
):
    monkeypatch.setattr(buckets, "SPAN_SAMPLES", 8)
    monkeypatch.setattr(buckets, "MOST_LISTED_SPANS", listed_spans)
    assert_same_rows(
        catalog()[name](spark, tables_dir),
        sql.sql(build_statement(name)).to_arrow_table(),
    )


def test_array_and_skew_plans_match_on_extreme_times_and_widths(spark, monkeypatch):
    rng = random.Random(11)
    extremes = [-(2**31), -3, -1, 0, 1, 2**31 - 2, 2**31 - 1]
    response_times = [
        rng.choice([*extremes, rng.randint(-(2**31), 2**31 - 1)]) for _ in range(3000)
    ]
    seconds = [
        rng.choice([-1, 1]) * 2_000_030_400 + rng.uniform(-300, 300)
        for _ in response_times
    ]
    samples_df = create_table_df(
        spark, "request_samples", list(map(sample, seconds, response_times))
    )
    array_plan_result = downsampling.request_points(
        samples_df, [2, 27, 86_400]
    ).toArrow()
    monkeypatch.setattr(buckets, "SPAN_SAMPLES", 0)
    assert_same_rows(
        downsampling.request_points(samples_df, [2, 27, 86_400]), array_plan_result
    )


@pytest.mark.parametrize(
    "name",
    [
        "downsample_by_poll",
        "jtl_store_reconcile",
        "load_response_curve",
        "steady_state_summary",
        "run_latency_shifts",
    ],
)
def test_broadcasts_respect_size_limit(spark, tables_dir, sql, monkeypatch, name):
    row_counts, original_broadcast = [], F.broadcast
    # This limit fits at most three rows.
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 250)
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: row_counts.append(df.count()) or original_broadcast(df),
    )
    assert_same_rows(
        catalog()[name](spark, tables_dir),
        sql.sql(build_statement(name)).to_arrow_table(),
    )
    assert all(row_count <= 3 for row_count in row_counts)


def test_skew_join_does_not_shuffle_hot_key(spark, monkeypatch, small_partitions):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 700)
    df = spark.range(9000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS g", "id"
    )
    counts_df = df.groupBy("g").count()
    joined_df = skew.join_skewed_groups(df, counts_df, ["g"], "count")
    assert_same_rows(joined_df, df.join(counts_df, "g"))
    assert (
        joined_df.filter("g = -1").select(F.spark_partition_id()).distinct().count()
        == 8
    )


@pytest.mark.parametrize(
    "broadcasts", ["1", "-1"], ids=["by a checked broadcast", "by a split shuffle"]
)
def test_group_aggregates_keep_hot_key_in_multiple_partitions(
    spark, small_partitions, broadcasts
):
    size_conf_keys = [
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    for conf_key in size_conf_keys:
        spark.conf.set(conf_key, "10k")
    try:
        df = spark.range(100_000, numPartitions=8).selectExpr(
            "IF(id % 5 > 0, -1, id % 500) AS g", "id"
        )
        totals_df = with_group_aggregates(df, ["g"], "count(*) AS n").selectExpr(
            "*", "spark_partition_id() AS task"
        )
        hot_key_rows = [row for row in collect_dicts(totals_df) if row["g"] == -1]
    finally:
        for conf_key in size_conf_keys:
            spark.conf.unset(conf_key)
    assert {row["n"] for row in hot_key_rows} == {len(hot_key_rows)} == {
        80_000
    } and len({row["task"] for row in hot_key_rows}) >= 4


@pytest.mark.parametrize(
    ("listed", "most_bytes", "kept"), [(1000, 0, 2), (1, 2**20, 2), (1, 0, 3)]
)
def test_prefilters_builds_only_when_no_shuffle_is_needed(
    spark, monkeypatch, listed, most_bytes, kept
):
    monkeypatch.setattr(skew, "MOST_LISTED_BUILDS", listed)
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", most_bytes)
    build_ids = ["it's ${odd} \\", "plain", "unwanted"]
    samples_df = create_table_df(
        spark, "request_samples", [sample(build_id=build_id) for build_id in build_ids]
    )
    runs_df = create_table_df(spark, "test_runs", list(map(run, build_ids[:2])))
    assert (
        sorted(
            row.build_id for row in skew.prefilter_builds(samples_df, runs_df).collect()
        )
        == build_ids[:kept]
    )
    assert skew.prefilter_builds(samples_df, runs_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("broadcasts", "most_bytes"),
    [("1", 2**20), ("1", 2**14), ("1", 0), ("-1", 0)],
    ids=[
        "by a broadcast",
        "by a Bloom filter",
        "by a crowded Bloom filter",
        "by a shuffle",
    ],
)
def test_split_by_keys_is_exact_for_every_strategy(
    spark, monkeypatch, small_partitions, broadcasts, most_bytes
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", most_bytes)
    df = spark.range(60_000).selectExpr("nullif(id DIV 2, 0) AS k", "id")
    keys_df = spark.range(0, 40_000, 4).selectExpr("int(nullif(id, 0)) AS k")
    matched_df, unmatched_df = skew.split_by_keys(df, keys_df, "k")
    assert_same_rows(matched_df, df.filter("id % 8 < 2"))
    assert_same_rows(unmatched_df, df.filter("id % 8 >= 2"))


def test_bloom_filter_respects_size_limit_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 2**15)
    blocks_df, might_contain = skew._build_bloom_filter(
        spark.range(20_000).toDF("_listed"), "id"
    )
    assert blocks_df.selectExpr("sum(length(_bits))").first()[0] == 2**15
    assert (
        spark.range(20_000, 120_000).join(blocks_df, might_contain, "left_semi").count()
        < 1500
    )


def test_repartition_takes_effect_after_aggregation_on_same_keys(spark):
    counts_df = spark.range(1000).groupBy("id").count()
    assert (
        repartition_by_keys(counts_df, "id")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        >= 8
    )


def test_returns_latest_errors_for_overlapping_runs_of_any_duration(spark):
    rng = random.Random(14)

    def random_offset_seconds() -> float:
        return rng.choice([1, 60, 1800, 43_200, 1_036_800]) * rng.randint(
            -9, 9
        ) + rng.choice([0, 0, -0.001, 7])

    periods = [
        (
            timestamp_at(random_offset_seconds()),
            timestamp_at(random_offset_seconds()) if k % 7 else None,
        )
        for k in range(150)
    ]
    runs = [
        run(f"r{k}", k, start_time=start, end_time=end)
        for k, (start, end) in enumerate(periods)
    ]
    records = [
        make_error_record(k, random_offset_seconds(), f"key{min(k % 60, 40)}")
        for k in range(500)
    ]
    expected = {
        (run_row["build_id"], record["error_key"]): record["record_id"]
        for run_row in runs
        for record in sorted(records, key=lambda record: record["ts"])
        if run_row["start_time"]
        <= record["ts"]
        <= (run_row["end_time"] or record["ts"])
    }
    latest_errors_df = get_latest_run_errors(
        create_table_df(spark, "error_records", records),
        create_table_df(spark, "test_runs", runs),
    )
    assert sorted(
        (row[:2], row.record_id) for row in latest_errors_df.collect()
    ) == sorted(expected.items())


def test_active_users_asof_join_handles_hundreds_of_reports_per_slot(spark):
    rng = random.Random(12)
    reports = [
        make_user_sample(rng.randint(5, 250) / 10, rng.randint(0, 99))
        for _ in range(700)
    ]
    samples_df = create_table_df(
        spark, "request_samples", [sample(tenths / 10) for tenths in range(450)]
    )
    expected = {
        row["ts"]: max(prior_reports)[1]
        for row in collect_dicts(samples_df)
        if (
            prior_reports := [
                (report["ts"], report["active"])
                for report in reports
                if report["ts"] <= row["ts"]
            ]
        )
    }
    joined_rows = collect_dicts(
        timeline.with_active_users(
            samples_df, create_table_df(spark, "user_samples", reports)
        )
    )
    assert sorted((row["ts"], row["active"]) for row in joined_rows) == sorted(
        expected.items()
    )
