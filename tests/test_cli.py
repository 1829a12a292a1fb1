import re

import pytest

from loadsift import cli
from loadsift.queries import catalog
from loadsift.sinks.table import Table
from tests.rows import make_log_line


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog())
    assert all(line.endswith(".") for line in lines)


def test_run_accepts_parameters_and_saves_result(spark, tables_dir, tmp_path):
    options = [
        "--tables",
        tables_dir,
        "--set",
        'limits={"response_time": 3}',
        "--save",
        f"{tmp_path}/result",
    ]
    assert cli.main(["run", "jtl_limit_checks", *options]) == 0
    assert {
        row.threshold for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {3, 5, 10}


def test_run_rejects_unknown_parameters(tables_dir):
    with pytest.raises(SystemExit, match="takes limit, not depth"):
        cli.main(["run", "last_builds", "--tables", tables_dir, "--set", "depth=3"])


def test_load_ingests_log_directory(tmp_path, capsys):
    (tmp_path / "logs" / "b7").mkdir(parents=True)
    (tmp_path / "logs" / "b7" / "g1.log").write_text(make_log_line("Pay_POST_503"))
    assert (
        cli.main(
            [
                "load",
                "error-lines",
                f"{tmp_path}/logs",
                "--output",
                f"{tmp_path}/output",
            ]
        )
        == 0
    )
    assert "Pay_POST_503" in capsys.readouterr().out


def test_show_prints_current_rows_matching_filter(spark, tmp_path, capsys):
    table = Table(spark, str(tmp_path), ["k"]).append(
        spark.sql("VALUES (1, 'old'), (2, 'other') AS t(k, v)")
    )
    table.replace(spark.sql("VALUES (1, 'new') AS t(k, v)"))
    assert cli.main(["show", str(tmp_path), "--where", "k = 1"]) == 0
    assert re.findall("old|other|new", capsys.readouterr().out) == ["new"]
