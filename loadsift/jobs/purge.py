"""Jobs that delete the raw samples of runs flagged with `remove_raw_data`."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from loadsift.functions.labels import parse_boolean
from loadsift.functions.sql import exprs
from loadsift.plans.stages import run_stages
from loadsift.scratch import materialize
from loadsift.sinks.sample_store import SampleStore

_REMOVE_RAW_DATA_FLAG = parse_boolean("remove_raw_data")


def delete_flagged(store: SampleStore, runs: DataFrame) -> None:
    """Delete the samples of runs whose `remove_raw_data` parses as true. Only those runs' files are modified."""
    build_ids = runs.filter(_REMOVE_RAW_DATA_FLAG).select("build_id")
    run_stages(
        runs.sparkSession,
        {source: partial(store.delete, source, build_ids) for source in store.tables},
    )


def purge_raw_data(store: SampleStore, runs: DataFrame) -> DataFrame:
    """Purge flagged runs, and return the requested action and before/after row counts per source and build."""
    counts_before = materialize(_count_rows(store, "rows_before"))
    delete_flagged(store, runs)
    action_expr = f"CASE {_REMOVE_RAW_DATA_FLAG} WHEN true THEN 'remove' WHEN false THEN 'keep' ELSE 'invalid' END AS action"
    return (
        counts_before.join(
            _count_rows(store, "rows_after"), ["source", "build_id"], "left"
        )
        .join(runs, "build_id", "left")
        .selectExpr(
            "source",
            "build_id",
            action_expr,
            "rows_before",
            "coalesce(rows_after, 0) AS rows_after",
        )
    )


def _count_rows(store: SampleStore, count_column: str) -> DataFrame:
    counts = [
        store.read(source)
        .groupBy("build_id")
        .agg(*exprs(f"'{source}' AS source", f"count(*) AS {count_column}"))
        for source in store.tables
    ]
    return reduce(DataFrame.unionByName, counts)
