import random
from collections import Counter
from dataclasses import replace

import pytest

from loadsift.llm import mixing
from loadsift.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    compute_leaf_budgets,
    mix_sources,
)
from tests.llm.corpus import with_conflicting_columns

DOCUMENT_SIZES_SCHEMA = (
    "doc_id long, domain string, lang string, source string, size long"
)
LEVELS = (
    MixtureLevel("domain"),
    MixtureLevel("lang", {"en": 3, "de": 1}),
    MixtureLevel("source"),
)
AVAILABLE_SIZE_BY_SOURCE = {
    ("web", "en", "crawl"): 10_000,
    ("web", "en", "forum"): 100,
    ("web", "de", "crawl"): 1000,
    ("books", "en", "novels"): 700,
    ("books", "de", "poems"): 100,
}


def compute_budgets(spark, config: MixtureConfig) -> list[int]:
    df = spark.createDataFrame(
        [(1, *leaf, tokens) for leaf, tokens in AVAILABLE_SIZE_BY_SOURCE.items()],
        DOCUMENT_SIZES_SCHEMA,
    )
    budget_by_leaf = {
        row[:3]: row.budget
        for row in compute_leaf_budgets(df, config, tokens_column="size").collect()
    }
    return [budget_by_leaf[leaf] for leaf in AVAILABLE_SIZE_BY_SOURCE]


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        pytest.param(400, [75, 75, 50, 150, 50], id="weights multiply down the tree"),
        pytest.param(
            800,
            [200, 100, 100, 300, 100],
            id="a source's shortage stays in its language",
        ),
        pytest.param(
            1200,
            [350, 100, 150, 500, 100],
            id="a language's shortage stays in its domain",
        ),
        pytest.param(
            2400, [1100, 100, 400, 700, 100], id="a domain's shortage goes to the other"
        ),
        pytest.param(
            10**15,
            list(AVAILABLE_SIZE_BY_SOURCE.values()),
            id="everything is too little",
        ),
    ],
)
def test_redistributes_unused_budget_to_siblings_first(spark, total, expected):
    assert compute_budgets(spark, MixtureConfig(LEVELS, total)) == expected


def test_budgets_handle_path_weights_zero_weights_epochs_and_rounding(spark):
    levels = (
        MixtureLevel("domain"),
        MixtureLevel("lang", {"en": 3, ("books", "en"): 0}),
        MixtureLevel("source", {"forum": 0}),
    )
    assert compute_budgets(spark, MixtureConfig(levels, 1001, max_epochs=2.5)) == [
        564,
        0,
        187,
        0,
        250,
    ]


def test_fills_leaf_budgets_by_epoch_in_seeded_order(
    spark, small_partitions, monkeypatch
):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_RANGE", 8)
    rng = random.Random(1)
    leaves = rng.choices(list(AVAILABLE_SIZE_BY_SOURCE), [60, 2, 20, 10, 3], k=600)
    df = spark.createDataFrame(
        [(n, *leaf, rng.randint(1, 60)) for n, leaf in enumerate(leaves)],
        DOCUMENT_SIZES_SCHEMA,
    )
    config = MixtureConfig(LEVELS, 9001, max_epochs=3, seed=7)
    remaining_budget = {
        row[:3]: row.budget
        for row in compute_leaf_budgets(df, config, tokens_column="size").collect()
    }
    epochs_df = df.selectExpr("*", "explode(array(0L, 1L, 2L)) AS epoch")
    expected = []
    for row in (
        epochs_df.selectExpr("*", "xxhash64(7L, epoch, doc_id) >>> 1 AS key")
        .orderBy("epoch", "key")
        .collect()
    ):
        if tokens_used := min(row.size, remaining_budget[row[1:4]]):
            remaining_budget[row[1:4]] -= tokens_used
            expected.append((row.doc_id, row.epoch, tokens_used))

    def collect_mixture(config: MixtureConfig) -> list[tuple]:
        mixture_df = mix_sources(df.repartition(5), config, tokens_column="size")
        return sorted(
            map(tuple, mixture_df.select("doc_id", "epoch", "tokens_used").collect())
        )

    assert (
        collect_mixture(config)
        == sorted(expected)
        != collect_mixture(replace(config, seed=8))
    )
    assert sum(tokens_used for *_, tokens_used in expected) == 9001 and {
        epoch for _, epoch, _ in expected
    } == {0, 1, 2}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \n", "b"),
        (4, " é x\ty ", None),
        (None, "w " * 300_000, "a"),
    ]
    rows = spark.createDataFrame(
        rows + [(5, "twice", "b")] * 2, "doc_id long, text string, source string"
    )
    rows = with_conflicting_columns(
        rows, "epoch", "n_tokens", "id", "document", "node_0", "budget"
    )
    result = mix_sources(
        rows, MixtureConfig([MixtureLevel("source")], corpus_share=2, max_epochs=2)
    ).collect()
    assert Counter(
        (row.doc_id, row.n_tokens, row.tokens_used, row.budget) for row in result
    ) == {
        (4, 2, 2, "extra"): 2,
        (5, 1, 1, "extra"): 4,
        (None, 300_000, 300_000, "extra"): 2,
    }


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        mix_sources(
            spark.createDataFrame([], DOCUMENT_SIZES_SCHEMA),
            MixtureConfig(LEVELS, 100),
            tokens_column="size",
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        MixtureConfig([MixtureLevel("source", {"a": -1})])
