from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from loadsift.filesystem import Folder
from loadsift.scratch import Workspace, resolve_output_folder, get_shared_folder
from loadsift.sinks.documents import DocumentStore
from loadsift.sinks.table import Table
from loadsift.sources.lines import read_lines
from tests.support import get_file_mtimes, read_documents, collect_tuples


@pytest.fixture
def pairs(spark):
    return lambda values: spark.sql(f"VALUES {values} AS t(k, v)")


def read_sorted_rows(table: Table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


@pytest.mark.parametrize(
    "layout",
    [{}, {"partition_by": ["v"]}, {"folder_per_key": True}, {"file_format": "json"}],
)
def test_replace_and_delete_affect_all_rows_of_a_key(spark, tmp_path, pairs, layout):
    table = Table(spark, str(tmp_path), ["k"], **layout).append(
        pairs("('a', 1), ('a', 2), ('b', 3), ('../ü', 4)")
    )
    table.replace(pairs("('a', 5), ('d', 6)"), cleared=pairs("('b', 0), ('d', 0)"))
    assert read_sorted_rows(table) == [("../ü", 4), ("a", 5), ("d", 6)]
    table.delete(pairs("('../ü', 0)")).add_missing(pairs("('a', 7), ('b', 8)"))
    assert read_sorted_rows(table) == [("a", 5), ("b", 8), ("d", 6)]
    assert collect_tuples(
        spark.read.load(table.path, table.file_format).select("k", "v")
    ) == read_sorted_rows(table)

    paths_before = set(get_file_mtimes(tmp_path))
    assert read_sorted_rows(table.rewrite(pairs("('e', 9)"))) == [("e", 9)]
    assert paths_before <= set(get_file_mtimes(tmp_path))


def test_replace_rewrites_only_files_with_matching_keys(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), ["k"]).append(pairs("('a', 1)"))
    mtimes_before = {
        file: mtime
        for file, mtime in get_file_mtimes(tmp_path).items()
        if file.suffix == ".parquet"
    }
    table.append(pairs("('b', 2)")).replace(pairs("('b', 3)"))
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_rewrite_rejects_folder_with_unmanaged_files(spark, tmp_path, pairs):
    pairs("('a', 1)").write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError):
        Table(spark, f"{tmp_path}/theirs").rewrite(pairs("('b', 2)"))
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/theirs")) == [("a", 1)]


def test_table_can_be_opened_by_path(spark, tmp_path, pairs):
    Table.of_json(spark, str(tmp_path), ["k"]).append(
        pairs("('a', 1), ('b', 2)")
    ).replace(pairs("('a', 3)"))
    table = Table.open(spark, str(tmp_path))
    assert read_sorted_rows(table) == [("a", 3), ("b", 2)]
    with pytest.raises(FileNotFoundError):
        Table.open(spark, f"{tmp_path}/missing")


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), ["k"]).append(pairs("('a', 1)"))
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error(string(id)) AS STRING) AS k"
    )
    with pytest.raises(PySparkException):
        table.replace(pairs("('a', 2)"), cleared=failing_df)
    assert read_sorted_rows(table) == [("a", 1)]
    assert read_sorted_rows(table.replace(pairs("('a', 3)"))) == [("a", 3)]


@pytest.mark.parametrize("renames", range(4))
def test_commit_is_atomic_when_interrupted_between_renames(
    spark, tmp_path, pairs, renames
):
    table = Table(spark, str(tmp_path), ["k"]).append(
        pairs("('a', 1), ('b', 2)").coalesce(1), 0
    )
    allowed_moves = iter([Folder.move] * renames)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Folder, "move", lambda *args: next(allowed_moves)(*args))
        table.replace(pairs("('a', 3)"), batch_id=1)
    assert ("b", 2) in read_sorted_rows(table)
    assert table.has_batch(1) == bool(renames)
    assert read_sorted_rows(table) == [("a", 3 if renames else 1), ("b", 2)]


def test_replayed_batch_is_ignored(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), ["k"], partition_by=["v"])
    for batch_id, value in [(0, 1), (1, 2), (1, 3), (0, 4)]:
        table.append(pairs(f"('a', {value})"), batch_id)
    table.replace(pairs("('a', 0)").limit(0), batch_id=2)
    assert read_sorted_rows(table) == [("a", 1), ("a", 2)]
    assert table.has_batch(2) and not table.has_batch(3)


def test_documents_preserve_line_order_and_are_fully_replaced(spark, tmp_path):
    store = DocumentStore(str(tmp_path), ["k"])
    lines_df = spark.range(3000).selectExpr(
        "IF(id < 2990, 'plain', '../ü') AS k", "-id AS position", "string(id) AS line"
    )
    store.replace(lines_df.repartition(5))
    paths_before = set(get_file_mtimes(tmp_path))
    store.replace(lines_df.filter("position = -2995"))
    store.replace(lines_df.limit(0))
    assert set(get_file_mtimes(tmp_path)) == paths_before
    docs = read_documents(store)
    assert docs.pop("plain").split() == [str(i) for i in reversed(range(2990))]
    assert list(docs.values()) == ["2995\n"]


def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, small_partitions
):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no} \r with ü"
        for line_no in range(1, 1500)
    ]
    for build_id, filename, line_ending in [
        ("b+1", "g 1.log", "\n"),
        ("b2", "g.2.log", "\r\n"),
    ]:
        (tmp_path / build_id).mkdir()
        (tmp_path / build_id / filename).write_bytes(line_ending.join(lines).encode())
    expected = [
        (*file_key, *line)
        for file_key in [("b+1", "g 1"), ("b2", "g.2")]
        for line in enumerate(lines, 1)
    ]
    assert sorted(map(tuple, read_lines(spark, str(tmp_path)).collect())) == expected
    assert read_lines(spark, str(tmp_path / "missing")).isEmpty()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_folder(spark, None).startswith(get_shared_folder(spark))
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)


def test_workspace_cleanup_deletes_only_its_own_tables(spark, tmp_path):
    (tmp_path / "other").touch()
    with Workspace(spark, str(tmp_path)) as workspace:
        assert (
            workspace.save(spark.range(3)).count() == 3
            and Path(workspace.path).exists()
        )
    assert list(tmp_path.iterdir()) == [tmp_path / "other"]
