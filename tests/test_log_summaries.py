"""Tests that error log summarization avoids unnecessary computation and never broadcasts the log texts."""

from loadsift.functions import similarity
from loadsift.operators.errors import summarize_logs
from loadsift.sources.error_logs import parse_error_logs
from tests.rows import create_table_df, make_log_line, make_line_rows
from tests.support import collect_tuples


def test_example_texts_are_not_broadcast(spark, capsys):
    lines = make_line_rows(
        [make_log_line(body=body) for body in ("aaaaaaaa", "aaaaaaab", "zzzzzzzz")]
    )
    summaries_df = summarize_logs(
        parse_error_logs(create_table_df(spark, "error_log_lines", lines))
    )
    summaries_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_tuples(summaries_df.select("error_count", "bodies")) == [
        (3, ["aaaaaaaa", "zzzzzzzz"])
    ]


def test_similarity_models_are_built_lazily(monkeypatch):
    model_calls, original_model = [], similarity.Model
    monkeypatch.setattr(
        similarity,
        "Model",
        lambda text: model_calls.append(text) or original_model(text),
    )
    texts = ["aaaaaaaa", "aaaaaaab", "zzzzzzzz"]
    assert similarity.select_dissimilar(texts, [1], 0.7, None) == [1]
    assert similarity.select_dissimilar(texts, range(3), 0.7, 1) == [0]
    assert model_calls == []
    assert similarity.select_dissimilar(texts, range(3), 0.7, None) == [0, 2]
    assert model_calls == ["aaaaaaaa"]
