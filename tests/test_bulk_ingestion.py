"""Tests for bulk ingestion of exported points from many builds."""

from loadsift.jobs.points import ingest_points
from loadsift.sinks.sample_store import SampleStore
from loadsift.sources.points import export_points
from tests.rows import create_table_df, sample
from tests.support import assert_same_rows


def test_bulk_ingestion_of_compressed_points_limits_file_count(spark, tmp_path):
    samples_df = create_table_df(
        spark, "request_samples", [sample(build_id=f"b{i}") for i in range(150)] * 2
    )
    export_points(samples_df, f"{tmp_path}/exported", compression="snappy")
    report_df = ingest_points(spark, f"{tmp_path}/exported", str(tmp_path))
    assert report_df.filter("points = 2 AND repeats = 1").count() == 150
    assert len(list((tmp_path / "samples").rglob("*.parquet"))) <= 64
    assert_same_rows(
        SampleStore(spark, f"{tmp_path}/samples").read("requests"), samples_df
    )
