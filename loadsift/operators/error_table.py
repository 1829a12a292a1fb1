"""Look up each run's errors in the platform's error table, which has test keys and timestamps but no build IDs.

This is a range join whose cost scales with its output size, however many runs overlap. The latest record per key is
precomputed for time slots of several lengths. Working back from its end, each run is then joined to the records in its
last minute, the latest records of each earlier minute in that half hour, of each half hour in that half day, and so on.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.functions.sql import exprs, stack_rows
from loadsift.functions.times import bucket_number
from loadsift.schemas import ERROR, ERROR_DETAIL_COLUMNS, TEST_KEYS

# A minute, half an hour, half a day and twelve days; each divides the next.
_SLOT_SECONDS = (60, 1800, 43_200, 1_036_800)
# Sentinel length for a one-minute slot that keeps each timestamp separate, since a run may end anywhere within it.
_INSTANT_SLOT_LENGTH = 0
_MAX_PUSHDOWN_TESTS = 1000


def get_latest_run_errors(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one error summary per run and error key, from the latest record between the run's start and end (if set)."""
    latest_per_slot = _get_latest_per_slot(
        records.select(*TEST_KEYS, "error_key", "ts", "record_id")
    )
    # Force sort-merge joins: based on the compressed table size, Spark would broadcast all slots or all record text.
    latest_ids = (
        _get_covering_slots(runs, records)
        .join(latest_per_slot.hint("merge"), [*TEST_KEYS, "length", "slot"])
        .filter("last.ts BETWEEN since AND until")
        .groupBy(*ERROR)
        .agg(*exprs("max(last).record_id AS record_id"))
    )
    return latest_ids.join(
        records.drop("error_key").hint("merge"), "record_id"
    ).selectExpr(
        *ERROR,
        "record_id",
        *(f"coalesce({column}, '') AS {column}" for column in ERROR_DETAIL_COLUMNS),
        "CAST(error_count AS BIGINT) AS error_count",
        "array(coalesce(params, '')) AS params",
        "array(coalesce(body, '')) AS bodies",
        "array(coalesce(message, '')) AS messages",
    )


def prefilter_by_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter `records` to the tests and time range of `runs`, using predicates that can be pushed down to the scan."""
    bounds = [
        "unix_micros(min(start_time))",
        "IF(count(end_time) = count(*), unix_micros(max(end_time)), NULL)",
    ]
    for comparison, micros in zip((">=", "<="), runs.selectExpr(*bounds).first()):
        if micros is not None:
            records = records.filter(f"ts {comparison} timestamp_micros({micros})")
    tests = runs.select(*TEST_KEYS).distinct().take(_MAX_PUSHDOWN_TESTS + 1)
    if len(tests) <= _MAX_PUSHDOWN_TESTS:
        for column in TEST_KEYS:
            records = records.filter(
                F.col(column).isin({test[column] for test in tests})
            )
    return records


def _get_latest_per_slot(records: DataFrame) -> DataFrame:
    slots = [(length, bucket_number("ts", length), "NULL") for length in _SLOT_SECONDS]
    slots.append((_INSTANT_SLOT_LENGTH, bucket_number("ts", _SLOT_SECONDS[0]), "ts"))
    return (
        records.selectExpr("*", f"{stack_rows(slots)} AS (length, slot, instant)")
        .groupBy("slot", "length", "instant", *TEST_KEYS, "error_key")
        .agg(*exprs("max(struct(ts, record_id)) AS last"))
    )


def _get_covering_slots(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the slots that cover each run, clipped to the time range of its test's records.

    Only the earliest slot may extend outside the run.
    """
    test_bounds = records.groupBy(*TEST_KEYS).agg(
        *exprs("min(ts) AS first_ts", "max(ts) AS last_ts")
    )
    run_intervals = runs.join(test_bounds, TEST_KEYS).selectExpr(
        *TEST_KEYS,
        "build_id",
        "greatest(start_time, first_ts) AS since",
        "least(end_time, last_ts) AS until",
    )
    last_minute = bucket_number("until", _SLOT_SECONDS[0])
    slot_ranges = [(_INSTANT_SLOT_LENGTH, last_minute, last_minute)]
    for length, next_length in zip_longest(_SLOT_SECONDS, _SLOT_SECONDS[1:]):
        first_slot = bucket_number("since", length)
        if next_length:
            first_slot = f"greatest({first_slot}, {bucket_number('until', next_length)} * {next_length // length})"
        slot_ranges.append(
            (length, first_slot, f"{bucket_number('until', length)} - 1")
        )
    return (
        run_intervals.selectExpr(
            "*", f"{stack_rows(slot_ranges)} AS (length, first_slot, last_slot)"
        )
        .filter("first_slot <= last_slot")
        .selectExpr("*", "explode(sequence(first_slot, last_slot)) AS slot")
    )
