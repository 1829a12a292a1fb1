"""Tests that the sample store's file count stays bounded regardless of how many builds are loaded at once."""

from loadsift.jobs.finish import finish_runs
from loadsift.sinks.sample_store import SAMPLE_COPIES, SampleStore
from loadsift.sources.tables import Tables
from tests.rows import create_table_df, run, sample, write_tables
from tests.support import collect_tuples

BUILD_IDS = [f"b{i}" for i in range(150)]


def test_finishing_many_runs_writes_bounded_number_of_sample_files(spark, tmp_path):
    runs = [
        run(build_id, i, remove_raw_data="yes" if i < 5 else "no")
        for i, build_id in enumerate(BUILD_IDS)
    ]
    samples = [sample(build_id=build_id) for build_id in BUILD_IDS]
    tables = Tables(
        spark,
        write_tables(tmp_path / "tables", test_runs=runs, request_samples=samples),
    )
    assert finish_runs(tables, f"{tmp_path}/output").filter("total = 1").count() == len(
        BUILD_IDS
    )
    store_dir = tmp_path / "output" / SAMPLE_COPIES
    assert len(list((store_dir / "requests").rglob("*.parquet"))) <= 64
    retained_df = SampleStore(spark, str(store_dir)).read("requests")
    assert sorted(row.build_id for row in retained_df.collect()) == sorted(
        BUILD_IDS[5:]
    )


def test_build_is_read_and_replaced_across_dedicated_and_shared_partitions(
    spark, tmp_path, monkeypatch
):
    store = SampleStore(spark, str(tmp_path))
    table = store.tables["requests"]
    table.append(
        create_table_df(
            spark,
            "request_samples",
            [sample(0, 1, build_id=build_id) for build_id in BUILD_IDS],
        )
    )
    table.append(
        create_table_df(spark, "request_samples", [sample(0, 2, build_id="b7")])
    )
    assert collect_tuples(
        store.read("requests", build_id="b7").select("response_time")
    ) == [(1,), (2,)]
    monkeypatch.setattr("loadsift.sinks.table._MOST_PROBED_FOLDERS", 1)
    table.replace(
        create_table_df(spark, "request_samples", [sample(0, 3, build_id="b7")])
    )
    assert collect_tuples(
        store.read("requests", build_id="b7").select("response_time")
    ) == [(3,)]
    assert store.read("requests").count() == len(BUILD_IDS)
