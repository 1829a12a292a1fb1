"""Batch jobs that write dashboard points and ingest exported request points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadsift.functions.times import micros_between
from loadsift.operators import downsampling
from loadsift.operators.downsampling import (
    REQUEST_POINT_KEYS,
    SERIES_KEYS,
    BUCKET_WIDTHS,
)
from loadsift.operators.traffic import summarize_ingestion_quality
from loadsift.scratch import Workspace, materialize
from loadsift.sinks.sample_store import SampleStore
from loadsift.sinks.table import Table
from loadsift.sources.points import UNREADABLE, stream_points
from loadsift.sources.tables import Tables
from loadsift.streaming.incremental import AVAILABLE_NOW, start_foreach_batch


def backfill_request_points(
    samples: DataFrame, folder: str, widths: Sequence[int] = BUCKET_WIDTHS
) -> DataFrame:
    """Overwrite the request points of each build in `samples` and return the table, partitioned by bucket width."""
    return _replace_points(
        downsampling.request_points(samples, widths), f"{folder}/request_points"
    )


def backfill_user_points(
    users: DataFrame, folder: str, widths: Sequence[int] = BUCKET_WIDTHS
) -> DataFrame:
    """Overwrite the user points of each build in `users` and return the table, partitioned by bucket width."""
    return _replace_points(
        downsampling.build_user_points(users, widths), f"{folder}/user_points"
    )


def merge_late_samples(
    tables: Tables, folder: str, late_after_s: int = 60, width_s: int = 60
) -> DataFrame:
    """Write points for on-time samples, merge in late-arriving samples, and return the affected points.

    Idempotent: each call compares all points with the stored ones and upserts only those that differ.
    """
    samples = tables["request_samples"]
    points_table = Table(
        tables.spark, f"{folder}/merged_points", REQUEST_POINT_KEYS, clock="bucket_end"
    )
    is_late = f"{micros_between('ts', 'stored_at')} > {late_after_s * 1_000_000}"
    on_time = materialize(
        downsampling.request_points(samples.filter(f"NOT ({is_late})"), [width_s])
    )
    recomputed = materialize(
        downsampling.recompute_affected_points(samples, is_late, [width_s])
    )
    if points_table.exists():
        current = recomputed.unionByName(
            on_time.join(recomputed, REQUEST_POINT_KEYS, "left_anti")
        )
        updates = materialize(current.subtract(points_table.read()))
    else:
        points_table.append(on_time)
        updates = recomputed
    if not updates.isEmpty():
        points_table.replace(updates)
    before_merge = on_time.selectExpr(
        *REQUEST_POINT_KEYS, "total AS stored", "pct95 AS pct95_before"
    )
    return recomputed.join(before_merge, REQUEST_POINT_KEYS, "left").selectExpr(
        *SERIES_KEYS,
        "bucket_end",
        "IF(stored IS NULL, 'insert', 'update') AS action",
        "total - coalesce(stored, 0) AS late_rows",
        "coalesce(stored, 0) AS total_before",
        "pct95_before",
        "total",
        "pct95",
    )


def ingest_points(spark: SparkSession, points_folder: str, folder: str) -> DataFrame:
    """Ingest new JSON files into the sample store under `folder`, and return a data quality summary of all its builds.

    Lines that aren't valid samples are quarantined in `unreadable_points`; suspect values are loaded and counted.
    """
    store = SampleStore(spark, f"{folder}/samples")
    requests_table = store.tables["requests"]
    quarantine_table = Table(spark, f"{folder}/unreadable_points")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The store measures its input before writing. Stage the batch as Parquet so lines are parsed only once.
        with Workspace(spark, f"{folder}/ingestion") as workspace:
            parsed = workspace.save(batch_df)
            requests_table.append(
                parsed.filter(f"{UNREADABLE} IS NULL").drop(UNREADABLE), batch_id
            )
            quarantine_table.append(
                parsed.filter(f"{UNREADABLE} IS NOT NULL").select(UNREADABLE), batch_id
            )

    points = stream_points(spark, points_folder)
    start_foreach_batch(
        points, write_batch, f"{folder}/ingestion", AVAILABLE_NOW
    ).awaitTermination()
    if not requests_table.exists():
        return summarize_ingestion_quality(
            spark.createDataFrame([], points.drop(UNREADABLE).schema)
        )
    return summarize_ingestion_quality(store.read("requests"))


def _replace_points(points: DataFrame, path: str) -> DataFrame:
    return (
        Table(points.sparkSession, path, ["build_id", "width_s"], ["width_s"])
        .replace(points)
        .read()
    )
