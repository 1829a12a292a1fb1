import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loadsift.llm import near_dedup
from loadsift.llm.linking import build_spanning_edges
from loadsift.llm.minhash import MinHasher
from loadsift.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from loadsift.operators import skew
from loadsift.scratch import Workspace
from tests.llm.corpus import (
    create_documents_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

ALL = slice(None)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    shingle_sets, roots = list(map(shingles, texts)), list(range(len(texts)))
    for doc_id, doc_shingles in enumerate(shingle_sets):
        for other_id, other_shingles in enumerate(shingle_sets[:doc_id]):
            if doc_shingles and 100 * len(
                doc_shingles & other_shingles
            ) >= threshold_pct * len(doc_shingles | other_shingles):
                min_root, max_root = sorted((roots[doc_id], roots[other_id]))
                roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(doc_shingles), root, root == doc_id)
        for doc_id, (doc_shingles, root) in enumerate(zip(shingle_sets, roots))
    ]


def make_numbered_words(prefix: object, start: int, stop: int) -> str:
    return " ".join(f"{prefix}w{i}" for i in range(start, stop))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = str(rng.random())
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("shift", "similarity"), [(300, 0), (100, 0.5), (20, 0.875)])
def test_jaccard_estimates_correct_for_random_collisions(bits, shift, similarity):
    hasher = MinHasher(bits=bits)
    texts = [
        make_numbered_words(pair_id, start, start + 304)
        for start in (0, shift)
        for pair_id in range(100)
    ]
    _, _, signatures, _ = hasher.sketch(pa.array(texts))
    assert len(signatures[0]) == 256 * bits // 8
    estimates = hasher.estimates(signatures, slice(100), slice(100, None)).diagonal()
    assert estimates.mean() == pytest.approx(similarity, abs=0.02)


def test_pairs_at_threshold_share_lsh_band_and_pass_similarity_filter():
    hasher = MinHasher(0.85)
    for pair_id in range(2000):
        _, _, signatures, bands = hasher.sketch(
            pa.array(
                [
                    make_numbered_words(pair_id, 0, 24),
                    make_numbered_words(pair_id, 0, 21),
                ]
            )
        )
        assert (
            set(bands[0].as_py()) & set(bands[1].as_py())
            and hasher.may_be_similar(signatures, ALL, ALL).all()
        )


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = generate_text("dd", 120_000, 1)
    texts = [
        None,
        "",
        " \n",
        "",
        "One two",
        "ONE\ttwo ",
        "one",
        "É b",
        "é b",
        "a b",
        "a b",
        "x " * 5,
        "x " * 50,
    ]
    texts += [
        make_numbered_words("at", 0, 24),
        make_numbered_words("at", 0, 21),
        make_numbered_words("under", 0, 1004),
        make_numbered_words("under", 0, 853),
    ]
    texts += [
        long_text,
        long_text + " end",
        long_text[:100_000] + generate_text("aa", 100_000, 1),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, texts), "id", "digest", "group", "kept"
    )
    assert list(
        map(tuple, collect_sorted(find_near_duplicates(df, MinHasher(0.85))))
    ) == brute_force_near_dedup(texts, 85)


def test_groups_exceeding_chunk_size_match_brute_force(
    spark, small_partitions, monkeypatch
):
    monkeypatch.setattr(near_dedup, "SIGNATURES_PER_PIECE", 16)
    monkeypatch.setattr(near_dedup, "TEXTS_PER_PIECE", 12)
    rng = random.Random(1)
    original = generate_text("aa", 150, 1)
    texts = [apply_random_edits(original, rng.randint(0, 5), rng) for _ in range(160)]
    texts += [
        make_numbered_words("chain", start, start + 100) for start in range(0, 240, 8)
    ]
    texts += [
        f"{make_numbered_words('passage', 0, 40)} {generate_text('bb', rng.randint(2, 25), n)}"
        for n in range(90)
    ]
    rng.shuffle(texts)
    assert list(
        map(
            tuple,
            collect_sorted(find_near_duplicates(create_documents_df(spark, texts))),
        )
    ) == brute_force_near_dedup(texts, 80)


def test_comparison_count_is_linear_for_duplicate_group(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def compare(payloads, rows, columns):
        assert len(payloads) < 100
        comparison_count.add(len(payloads[rows]) * len(payloads[columns]))
        return np.True_

    members_df = spark.range(20_000).selectExpr(
        "1L AS group", "id", "0 AS centrality", "1 / 50 AS load"
    )
    with Workspace(spark) as workspace:
        edges_df = build_spanning_edges(
            members_df,
            members_df.selectExpr("id", "binary('') AS payload"),
            compare,
            workspace,
        )
        assert edges_df.count() == 19_999
    assert comparison_count.value < 60 * 20_000


def test_drops_duplicates_and_keeps_all_null_id_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "d"),
        (3, "c"),
        (4, "d"),
        (None, "a b"),
        (None, "a b"),
        (5, None),
    ]
    rows = with_conflicting_columns(
        spark.createDataFrame(rows, "key long, body string"), "doc_id", "row", "kept"
    )
    deduplicated_df = drop_near_duplicates(rows, id_column="key", text_column="body")
    assert deduplicated_df.columns == rows.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == {
        (1, "a b"): 1,
        (3, "c"): 1,
        (None, "a b"): 2,
        (5, None): 1,
    }


def test_handles_near_duplicates_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 4096)
    texts = [f"{make_numbered_words(i % 150, 0, 60)} {i}" for i in range(250)]
    assert [
        row.text
        for row in collect_sorted(
            drop_near_duplicates(create_documents_df(spark, texts))
        )
    ] == texts[:150]


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
