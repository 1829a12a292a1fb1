"""Tests for publishing documents in bulk."""

import pytest

from loadsift.filesystem import Folder
from loadsift.sinks.documents import DocumentStore
from loadsift.sinks.staging import finish_publishing
from tests.support import read_documents


def lines(spark, count: int, text: str):
    return spark.range(count).selectExpr(
        "concat('d', id) AS k", "0 AS position", f"'{text}' AS line"
    )


def test_publishing_avoids_per_document_hadoop_rename(spark, tmp_path, monkeypatch):
    move_calls, original_move = [], Folder.move
    monkeypatch.setattr(
        Folder, "move", lambda *args: move_calls.append(original_move(*args))
    )
    store = DocumentStore(str(tmp_path / "two words"), ["k"])
    store.replace(lines(spark, 200, "ü"))
    assert read_documents(store) == {f"d{i}": "ü\n" for i in range(200)}
    assert len(move_calls) == 1


def test_documents_written_by_hadoop_remain_readable_after_replace(
    spark, tmp_path, monkeypatch
):
    store = DocumentStore(str(tmp_path), ["k"])
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "mounted_path", None)
        store.replace(lines(spark, 2, "old"))
    store.replace(lines(spark, 1, "new"))
    assert sorted(row.value for row in spark.read.text(str(tmp_path)).collect()) == [
        "new",
        "old",
    ]


def test_finish_publishing_recovers_staged_documents_after_failure(
    spark, tmp_path, monkeypatch
):
    store = DocumentStore(str(tmp_path), ["k"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_up", lambda *_: 1 / 0)
        store.replace(lines(spark, 20, "text"))
    assert not read_documents(store)
    finish_publishing(spark, store.path)
    assert len(read_documents(store)) == 20
