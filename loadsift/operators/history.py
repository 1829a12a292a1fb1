"""Build history analysis: latest builds, trends and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsift.functions.labels import IS_AUDIT_BUILD
from loadsift.functions.sql import exprs
from loadsift.operators.ranking import (
    first_per_group,
    number_rows,
    over_clause,
    top_n_per_group,
    with_group_aggregates,
)
from loadsift.schemas import REQUEST_KEYS, TEST_KEYS, TEST_ENV_KEYS
from loadsift.scratch import materialize

# Builds are only comparable if they have the same test type and load.
LOAD_LEVEL_KEYS = [*TEST_KEYS, "test_type", "users"]
SERIES_KEYS = [*TEST_ENV_KEYS, "test_type", "users", "request_name", "method"]
SERIES_ORDER = ["ts", "build_id"]

# Series are split into blocks of this many rows to bound the size of window partitions.
BLOCK_ROWS = 50_000


def last_builds(history_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest builds per test and load level, ranked from 1. A build written twice is ranked once."""
    builds_df = (
        history_df.filter(f"NOT {IS_AUDIT_BUILD}")
        .groupBy(*LOAD_LEVEL_KEYS, "build_id")
        .agg(*exprs("max(ts) AS stored_at"))
    )
    ranked_df = top_n_per_group(
        builds_df, LOAD_LEVEL_KEYS, "stored_at DESC, build_id", limit, "build_rank"
    )
    return ranked_df.select(*LOAD_LEVEL_KEYS, "build_rank", "build_id", "stored_at")


def get_build_rows(history_df: DataFrame, builds_df: DataFrame) -> DataFrame:
    """Return all history rows for the builds from `last_builds`, with the load level and rank in `builds_df`."""
    return builds_df.drop("stored_at").join(
        history_df.drop(*LOAD_LEVEL_KEYS), "build_id"
    )


def get_build_baselines(build_rows_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Return the baseline rows for each build in `build_rows_df`, with that build's ID in `for_build_id`."""
    return baseline_df.join(
        build_rows_df.selectExpr("build_id AS for_build_id", *TEST_ENV_KEYS).distinct(),
        TEST_ENV_KEYS,
    )


def summarize_history(
    builds_df: DataFrame,
    latest_rows_df: DataFrame,
    baselines_df: DataFrame,
    sla_counts_df: DataFrame,
) -> DataFrame:
    """Return one row per test and load level, with the number of recent builds and the latest build's results."""
    load_levels_df = builds_df.groupBy(*LOAD_LEVEL_KEYS).agg(
        *exprs(
            "count(*) AS builds",
            "min_by(build_id, build_rank) AS build_id",
            "max(stored_at) AS stored_at",
        )
    )
    row_counts_df = latest_rows_df.groupBy("build_id").agg(
        *exprs("count(*) AS summary_rows")
    )
    baseline_sizes_df = baselines_df.groupBy(*exprs("for_build_id AS build_id")).agg(
        *exprs("count(*) AS baseline_size")
    )
    return (
        load_levels_df.join(row_counts_df, "build_id")
        .join(baseline_sizes_df, "build_id", "left")
        .join(sla_counts_df, "build_id")
        .fillna(0, ["baseline_size"])
        .select(
            *load_levels_df.columns,
            "summary_rows",
            "baseline_size",
            "checked",
            "violated",
            "missed_rate",
        )
    )


def number_runs(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each run a `run_no` within its `keys` group, ordered by start time."""
    order_by = ["start_time", "report_id", "build_id"]
    return materialize(
        number_rows(runs_df.select(*keys, *order_by), keys, order_by, "run_no")
    )


def get_latency_series(history_df: DataFrame) -> DataFrame:
    """Return the most recently written 95th percentile per request and build, excluding audit builds."""
    latest_df = first_per_group(
        history_df.select(*SERIES_KEYS, *SERIES_ORDER, "pct95"), REQUEST_KEYS, "ts DESC"
    )
    return latest_df.filter(f"NOT {IS_AUDIT_BUILD}")


def with_preceding_values(
    series_df: DataFrame, lookback: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add each row's number in its series (`seq`), its `block`, and up to `lookback` previous values (`preceding`).

    Each series is split into blocks that overlap the last rows of the previous block, so a series of any length can
    be processed in parallel.
    """
    if lookback > block_rows:
        raise ValueError(
            "A block must hold at least as many rows as are looked back on"
        )
    current_block = f"(seq - 1) DIV {block_rows}"
    overlap_block = f"(seq - 1 + {lookback}) DIV {block_rows}"
    window = over_clause(
        [*SERIES_KEYS, "block"], "seq", f"{lookback} PRECEDING AND 1 PRECEDING"
    )
    return (
        number_rows(series_df, SERIES_KEYS, SERIES_ORDER, "seq")
        .selectExpr(
            "*", f"explode(sequence({current_block}, {overlap_block})) AS block"
        )
        .selectExpr("*", f"collect_list(pct95) {window} AS preceding")
        .filter(f"block = {current_block}")
    )


def request_trend(
    history_df: DataFrame, lookback: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each request's 95th percentile per build, with its change, trailing mean and consecutive increases."""
    streak_start_expr = f"max(IF(pct95 > previous_pct95, NULL, seq)) {over_clause([*SERIES_KEYS, 'block'], 'seq')}"
    series_df = materialize(
        with_preceding_values(get_latency_series(history_df), lookback, block_rows)
        .selectExpr("*", "try_element_at(preceding, -1) AS previous_pct95")
        .selectExpr("*", f"{streak_start_expr} AS streak_start")
    )
    blocks_df = series_df.groupBy(*SERIES_KEYS, "block").agg(
        *exprs("max(streak_start) AS streak_start")
    )
    previous_streaks_df = blocks_df.selectExpr(
        *SERIES_KEYS,
        "block + 1 AS block",
        f"max(streak_start) {over_clause(SERIES_KEYS, 'block')} AS carried",
    )
    return series_df.join(
        previous_streaks_df, [*SERIES_KEYS, "block"], "left"
    ).selectExpr(
        *REQUEST_KEYS,
        *TEST_ENV_KEYS,
        "test_type",
        "users",
        "CAST(seq AS INT) AS seq",
        "pct95",
        "previous_pct95",
        "try_divide(aggregate(preceding, 0D, (sum, value) -> sum + value), size(preceding)) AS trailing_mean",
        "try_divide(100D * (pct95 - previous_pct95), previous_pct95) AS change_pct",
        "CAST(seq - coalesce(streak_start, carried) AS INT) AS rises",
    )


def detect_anomalies(
    history_df: DataFrame, threshold: float = 5, min_builds: int = 8
) -> DataFrame:
    """Find builds where a request's `pct95` is over `threshold` median absolute deviations from its series' median.

    Medians are robust to the outliers being detected. `median` keeps a count per distinct value and supports partial
    aggregation, so memory use depends on the number of distinct millisecond values rather than the series length.
    """
    with_median_df = with_group_aggregates(
        get_latency_series(history_df),
        SERIES_KEYS,
        "count(*) AS builds",
        "median(pct95) AS usual",
    )
    with_mad_df = with_group_aggregates(
        with_median_df.filter(f"builds >= {min_builds}"),
        SERIES_KEYS,
        "median(abs(pct95 - usual)) AS spread",
    )
    scored_df = with_mad_df.selectExpr(
        *REQUEST_KEYS,
        "pct95",
        "usual",
        "spread",
        "try_divide(pct95 - usual, spread) AS score",
    )
    return scored_df.filter(f"abs(score) > {threshold}").selectExpr(
        "*", "IF(score > 0, 'slower', 'faster') AS direction"
    )
