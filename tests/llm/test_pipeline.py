import pytest

import corpus_pipeline
from loadsift.llm.pieces import SentencePieceCodec, decode_pieces
from loadsift.llm.queries import piece_model_path
from tests.llm.corpus import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_text("aa" if n % 2 else "bb", 150, n) for n in range(40)}
    long_text = generate_text("aa", 60_000, "long")
    rows = [
        (n, text, "en" if n % 2 else "de", f"src{n % 5}", len(text))
        for n, text in clean_texts.items()
    ]
    rows += [
        (40, None, "en", "src1", None),
        (41, "", None, None, 0),
        (42, "12 + 3", "de", "src1", 6),
    ]
    rows += [
        (43, clean_texts[1], "en", "src2", 0),
        (44, f"{clean_texts[3]}\n{long_text}", None, None, None),
    ]
    rows += [(45, clean_texts[5] + " kalo", "en", "src0", 0), rows[7]]
    input_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "domain",
        "score",
        "kept",
        "n_tokens",
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_df.dtypes[:5] for df in stage_dfs)
    language_filtered, line_deduped, doc_deduped, mixture = (
        sorted(df.collect()) for df in stage_dfs
    )
    assert [row.doc_id for row in language_filtered] == sorted(
        [*clean_texts, 7, 43, 44, 45]
    )
    assert [row.doc_id for row in line_deduped] == sorted([*clean_texts, 7, 44, 45])
    assert list(map(tuple, doc_deduped)) == [
        *rows[:40],
        (44, long_text, "en", None, len(long_text)),
    ]
    assert set(mixture) <= set(doc_deduped) and mixture != doc_deduped
    decoded_df = decode_pieces(tokens_df, SentencePieceCodec.load(piece_model_path()))
    assert sorted(decoded_df.select(corpus_pipeline.COLUMNS).collect()) == mixture


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_all_null_row(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), "").collect() == []
    output_rows = stage(
        spark, spark.createDataFrame([(None,) * 5], DOCUMENTS_SCHEMA), ""
    ).collect()
    assert len(output_rows) == (name not in ("language_id", "mixing"))


def test_language_filter_on_unlabeled_input_drops_only_texts_without_letters(spark):
    df = spark.createDataFrame(
        [(1, "kalo", None, "a", 4), (2, "12", None, "a", 2)], DOCUMENTS_SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, df, "").collect()
    ] == [1]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def make_stage(name: str, text_expr: str) -> tuple:
        return name, lambda spark, docs, sf_dir: docs.selectExpr(f"{text_expr} AS text")

    spark.sql("SELECT 'a' AS text").write.parquet(f"{tmp_path}/documents.parquet")
    args = spark, str(tmp_path), f"{tmp_path}/out"
    failing_stages = [
        make_stage("one", "text || 'b'"),
        make_stage("two", "string(raise_error(text))"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(*args)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("one", "'run again'"), make_stage("two", "text || 'c'")],
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(*args)
    assert [corpus_pipeline.run(*args, resume=True).collect() for _ in range(2)] == [
        [("abc",)]
    ] * 2
