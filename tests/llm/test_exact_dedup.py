import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadsift.llm.exact_dedup import find_exact_duplicates
from loadsift.llm.quotient_filter import QuotientFilter
from loadsift.operators import skew
from tests.llm.corpus import (
    create_documents_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)


def brute_force_exact_dedup(texts: list[str | None]) -> list[tuple]:
    texts = [text or "" for text in texts]
    contents = [b"".join(text.encode().split()) for text in texts]
    rows = []
    for doc_id, content in enumerate(contents):
        group = [
            other_id for other_id in range(len(texts)) if contents[other_id] == content
        ]
        canonical_id = min(
            group, key=lambda other_id: (-len(texts[other_id]), other_id)
        )
        rows.append(
            (
                doc_id,
                canonical_id,
                len(group),
                canonical_id == doc_id,
                hashlib.sha256(content).hexdigest(),
            )
        )
    return rows


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    bits=st.sampled_from([2, 3, 6, 12, 48, 60]),
    parts=st.lists(
        st.lists(st.tuples(st.integers(0, 2**60 - 1), st.integers(1, 700)), min_size=1),
        min_size=1,
    ),
)
def test_filter_merge_is_lossless(bits, parts):
    parts = [
        [value % 2**bits for value, count in part for _ in range(count)]
        for part in parts
    ]
    serialized = [QuotientFilter.of(np.array(part), bits).to_bytes() for part in parts]
    entries = QuotientFilter.merged(
        map(QuotientFilter.from_bytes, serialized)
    ).entries()
    assert list(zip(*entries)) == sorted(
        Counter(value for part in parts for value in part).items()
    )


def test_merges_many_filters_incrementally():
    values = np.random.default_rng(1).integers(2**20, size=400_000)
    merged = QuotientFilter.merged(
        QuotientFilter.of(part, 20) for part in np.split(values, 80)
    )
    assert np.array_equal(merged.entries(), np.unique(values, return_counts=True))
    assert QuotientFilter.merged([]) is None


def test_filter_stores_duplicates_compactly():
    assert len(QuotientFilter.of(np.full(10**6, 77), 48).to_bytes()) < 40


@pytest.mark.parametrize(
    "bits", [48, 3], ids=["few collisions", "all fingerprints collide"]
)
def test_duplicate_groups_match_brute_force(spark, small_partitions, bits):
    long_text = generate_text("dd", 100_000, 1)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "a b",
        "ab",
        "a\nb",
        "AB",
        "a b",
        "a\x1cb",
        "🦜 x",
        "🦜x",
    ]
    texts += (
        [long_text, long_text + " ", long_text + "."]
        + ["hot copy"] * 150
        + [generate_text("aa", 2, n) for n in range(200)]
    )
    random.Random(1).shuffle(texts)
    df = with_conflicting_columns(
        create_documents_df(spark, texts), "n_chars", "fingerprint", "content", "kept"
    )
    assert list(
        map(tuple, collect_sorted(find_exact_duplicates(df, fingerprint_bits=bits)))
    ) == brute_force_exact_dedup(texts)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, "c")], "key long, body string"
    )
    result = (
        find_exact_duplicates(df, id_column="key", text_column="body")
        .drop("text_sha256")
        .collect()
    )
    expected = [
        (1, 1, 2, True),
        (1, 1, 2, True),
        (1, 1, 1, True),
        (None, None, 2, True),
        (2, None, 2, False),
    ]
    assert Counter(map(tuple, result)) == Counter(expected)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_handles_duplicates_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 4096)
    texts = [
        generate_text("aa", 12, min(i % 300, 250)) + " " * (i % 7) for i in range(400)
    ]
    assert list(
        map(
            tuple,
            collect_sorted(find_exact_duplicates(create_documents_df(spark, texts))),
        )
    ) == brute_force_exact_dedup(texts)
