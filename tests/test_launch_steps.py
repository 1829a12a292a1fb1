"""Tests for the query plan of launch items, whose error logs can be large."""

import re

import pytest

from loadsift.queries import runs
from tests.rows import make_error_record, run, write_tables


@pytest.fixture(scope="module")
def items(spark, tmp_path_factory):
    overlapping_runs = [run(f"b{i}", i) for i in range(30)]
    folder = write_tables(
        tmp_path_factory.mktemp("launch"),
        test_runs=overlapping_runs,
        error_records=[make_error_record(1)],
    )
    return runs.portal_launches(spark, folder)


def test_listing_items_does_not_recompute_error_logs(items, capsys):
    items.explain()
    assert "Response code" not in capsys.readouterr().out


def test_steps_use_sort_merge_join_on_build_and_section(items, capsys):
    assert [row.name for row in items.collect() if row.parent] == ["Home GET 500"] * 30
    items.explain()
    join_strategies = re.findall(
        r"(\w+Join) \[build_id#\d+, section#", capsys.readouterr().out
    )
    assert set(join_strategies) == {"SortMergeJoin"}
