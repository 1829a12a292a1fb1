"""Tests for purging builds that share data files with other builds."""

from loadsift.jobs.purge import purge_raw_data
from loadsift.operators import skew
from loadsift.sinks.sample_store import SampleStore
from loadsift.sources.tables import Tables
from tests.rows import run, sample, write_tables
from tests.support import assert_same_rows, get_file_mtimes, collect_tuples


def test_purge_deletes_build_from_shared_files_and_is_idempotent(spark, tmp_path):
    samples = [sample(build_id=f"b{i}") for i in range(150)] * 2
    input_dir = write_tables(
        tmp_path / "tables",
        test_runs=[run(remove_raw_data="yes")],
        request_samples=samples,
    )
    tables = Tables(spark, input_dir)
    store_path = tmp_path / "store"

    def run_purge() -> list[tuple]:
        report_df = purge_raw_data(
            SampleStore.copy_of(tables, str(store_path)), tables["test_runs"]
        )
        return collect_tuples(report_df.filter("rows_before <> rows_after"))

    assert run_purge() == [("requests", "b1", "remove", 2, 0)]
    assert len(list((store_path / "requests").rglob("*.parquet"))) <= 64
    expected_df = tables["request_samples"].filter("build_id <> 'b1'")
    assert_same_rows(
        spark.read.parquet(f"{store_path}/requests").select(expected_df.columns),
        expected_df,
    )
    mtimes_before = get_file_mtimes(store_path)
    assert run_purge() == [] and get_file_mtimes(store_path) == mtimes_before


def test_only_skewed_build_is_split_across_files_and_tasks_are_balanced(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 320)
    monkeypatch.setattr("loadsift.sinks.table.KEY_FOLDERS", 4)
    samples = [
        sample(second, build_id=f"b{i}") for i in range(300) for second in range(10)
    ]
    samples += [sample(second, build_id="crowded") for second in range(2000)]
    input_dir = write_tables(
        tmp_path / "tables",
        test_runs=[run(remove_raw_data="yes")],
        request_samples=samples,
    )
    tables = Tables(spark, input_dir)
    store = SampleStore.copy_of(tables, f"{tmp_path}/store")
    purge_raw_data(store, tables["test_runs"])
    assert_same_rows(
        store.read("requests"), tables["request_samples"].filter("build_id <> 'b1'")
    )
    stored_df = spark.read.parquet(f"{tmp_path}/store/requests").selectExpr(
        "build_id", "_metadata.file_path AS file"
    )
    file_counts = dict(stored_df.distinct().groupBy("build_id").count().collect())
    assert file_counts.pop("crowded") > 5 and set(file_counts.values()) == {1}
    assert (
        stored_df.groupBy("file")
        .count()
        .filter(f"count > {2 * skew.ROWS_PER_TASK}")
        .isEmpty()
    )


def test_skewed_keys_are_salted_even_when_key_list_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 160)
    counts_df = spark.sql(
        "SELECT * FROM VALUES ('a', 10), ('b', 11), ('c', 40), ('d', 70) AS sizes(key, count)"
    )

    def get_salt_bucket_counts() -> list[int]:
        return [
            num_buckets
            for _, num_buckets in collect_tuples(
                counts_df.select("key", skew.salt_buckets_per_key(counts_df, ["key"]))
            )
        ]

    assert get_salt_bucket_counts() == [1, 2, 4, 8]
    monkeypatch.setattr(skew, "MOST_LISTED_KEYS", 2)
    assert get_salt_bucket_counts() == [4, 4, 4, 8]
