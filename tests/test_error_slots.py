"""Tests for the time-range join between runs and the error table."""

import re

from loadsift.operators.error_table import get_latest_run_errors
from loadsift.sources.tables import Tables
from tests.rows import make_error_record, run, write_tables
from tests.support import collect_tuples


def test_time_slot_and_record_id_joins_use_sort_merge_instead_of_broadcast(
    spark, tmp_path, capsys
):
    records = [make_error_record(1, 1), make_error_record(2, 2)]
    tables = Tables(
        spark, write_tables(tmp_path, test_runs=[run()], error_records=records)
    )
    errors_df = get_latest_run_errors(
        tables["error_records"], tables["test_runs"]
    ).select("build_id", "record_id")
    assert collect_tuples(errors_df) == [("b1", 2)]
    errors_df.explain()
    joins = re.findall(r"(\w+Join) \[[^\]]*(slot|record_id)#", capsys.readouterr().out)
    assert set(joins) == {("SortMergeJoin", "slot"), ("SortMergeJoin", "record_id")}
