"""Tests for the corpus queries, run against the generated tables."""

import html
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from loadsift.llm import __main__ as command_line
from loadsift.llm import queries
from tests.support import assert_same_rows, data_dir, collect_dicts

SCALE_FACTOR = "sf0.01"


def table(name: str, key_column: str) -> dict[int, dict]:
    return {
        row[key_column]: row
        for row in pq.read_table(f"{data_dir(SCALE_FACTOR)}/{name}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def docs():
    return table("documents", "doc_id")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.near_copies, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact_copies", "nearest_vectors", "near_copies"],
)
def test_query_matches_reference_sql(spark, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir(SCALE_FACTOR)}/{name}.parquet").create_view(
            name
        )
    assert_same_rows(
        query(spark, data_dir(SCALE_FACTOR)), connection.sql(statement).to_arrow_table()
    )


def test_language_id_is_accurate_on_held_out_documents(spark, docs):
    predictions = collect_dicts(
        queries.document_languages(spark, data_dir(SCALE_FACTOR))
    )
    is_correct = [
        row["lang_pred"] == docs[row["doc_id"]]["lang"]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(docs)
        and len(is_correct) > 150
        and sum(is_correct) / len(is_correct) > 0.95
    )


def test_token_ids_match_sentencepiece(spark, docs):
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(queries.piece_model_path())
    )
    rows = collect_dicts(queries.document_pieces(spark, data_dir(SCALE_FACTOR)))
    assert {row["doc_id"]: row["token_ids"] for row in rows} == {
        n: reference_tokenizer.encode(docs[n]["text"]) for n in docs
    }
    assert all(row["round_trip"] for row in rows) and {
        row["parity"] for row in rows
    } == {True}


def test_extracts_article_blocks_from_every_page(spark):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    actual = {
        row["page_id"]: row["text"]
        for row in collect_dicts(queries.page_texts(spark, data_dir(SCALE_FACTOR)))
    }
    assert actual == {
        page_id: extract_article_text(page["html"])
        for page_id, page in table("pages", "page_id").items()
    }


def test_detects_license_only_in_documents_with_notice(spark, docs):
    licensed_ids = {
        row["doc_id"]
        for row in collect_dicts(
            queries.document_licenses(spark, data_dir(SCALE_FACTOR))
        )
        if row["license"]
    }
    assert licensed_ids == {
        doc_id
        for doc_id, row in docs.items()
        if re.search("Licens|rights reserved", row["text"])
    }
    assert licensed_ids


def test_loss_spans_cover_each_non_system_message_once(spark):
    turns = pq.read_table(f"{data_dir(SCALE_FACTOR)}/conversations.parquet").to_pylist()
    examples = collect_dicts(queries.chat_examples(spark, data_dir(SCALE_FACTOR)))
    span_counts = Counter(
        row["text"][span["start"] : span["end"]]
        for row in examples
        for span in row["loss_spans"]
    )
    assert span_counts == Counter(
        turn["text"] + "<|im_end|>" for turn in turns if turn["role"] != "system"
    )


def test_deduplicates_long_lines_and_preserves_all_distinct_lines(spark, docs):
    rows = collect_dicts(
        queries.documents_without_repeats(spark, data_dir(SCALE_FACTOR))
    )
    line_counts = Counter(
        line.strip() for row in rows for line in row["text"].split("\n") if line.strip()
    )
    assert len(rows) == len(docs)
    assert set(line_counts) == {
        line.strip() for row in docs.values() for line in row["text"].split("\n")
    } - {""}
    assert all(count == 1 for line, count in line_counts.items() if len(line) >= 50)


def test_training_mix_matches_token_budget_and_domain_weights(spark, docs):
    tokens_by_domain = Counter()
    for row in collect_dicts(queries.training_mix(spark, data_dir(SCALE_FACTOR))):
        tokens_by_domain[row["domain"]] += row["tokens_used"]
    assert tokens_by_domain.total() == int(
        0.7 * sum(len(row["text"].encode().split()) for row in docs.values())
    )
    shares = {
        domain: tokens / tokens_by_domain.total()
        for domain, tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(queries.DEFAULT_MIXTURE.levels[0].weights, abs=1e-4)


def test_query_runs_from_cli(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    command_line.main(
        ["document_licenses", data_dir(SCALE_FACTOR), f"{tmp_path}/licenses"]
    )
    assert spark.read.parquet(f"{tmp_path}/licenses").count() == len(docs)
