"""Tests for percentiles, row numbering and connected components against reference results, including skewed data."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pyarrow as pa

from loadsift.operators.components import find_component_roots
from loadsift.operators.percentiles import (
    count_values,
    aggregate_value_counts,
    linear_percentile,
    nearest_rank_percentile,
)
from loadsift.operators.ranking import number_rows
from tests.support import collect_dicts

PERCENTILES = (50, 75, 90, 95, 99)


def interpolate_percentile(values: list[int], percent: int) -> int:
    position = Fraction((len(values) - 1) * percent, 100)
    lower = values[math.floor(position)]
    upper = values[math.ceil(position)]
    return math.trunc(lower + (upper - lower) * (position % 1))


def test_percentiles_match_reference_implementation(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randint(-30, 30) ** 3 for _ in range(size))
        for size in [*range(1, 120), 20_000]
    }
    groups[0] = [-(2**63), 2**63 - 2, 2**63 - 1]
    df = spark.createDataFrame(
        pa.Table.from_pylist([{"g": g, "x": x} for g in groups for x in groups[g]])
    )
    agg_exprs = [
        f"array({linear_percentile(p, 'DECIMAL(22, 0)')}, {nearest_rank_percentile(p)}) AS p{p}"
        for p in PERCENTILES
    ]
    actual = collect_dicts(
        aggregate_value_counts(count_values(df, ["g"], "x"), ["g"], *agg_exprs)
    )
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row["g"]]
        for percent in PERCENTILES:
            rank = math.floor(Fraction(len(values) * percent, 100) + Fraction(1, 2))
            assert row[f"p{percent}"] == [
                interpolate_percentile(values, percent),
                values[rank - 1],
            ]


def test_percentiles_stay_exact_for_a_trillion_samples(spark):
    counts_df = spark.sql(
        "VALUES (0, 0, 950000000000L), (0, 2000000000, 50000000000L) AS t(g, value, n)"
    )
    assert (
        aggregate_value_counts(counts_df, ["g"], f"{linear_percentile(95)} AS p")
        .first()
        .p
        == 100_000_000
    )


def test_rows_are_numbered_across_partitions(spark, small_partitions):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, -1, id % 50) AS g", "hash(id) AS x", "id"
    )
    expected_df = df.selectExpr(
        "id", "row_number() OVER (PARTITION BY g ORDER BY x, id) AS k"
    )
    assert dict(
        number_rows(df, ["g"], ["x", "id"], "k").select("id", "k").collect()
    ) == dict(expected_df.collect())


def test_finds_connected_components_in_chains_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges_by_graph = {
        "chain": list(zip(chain, chain[1:])),
        "random": [rng.sample(range(400), 2) for _ in range(230)],
    }
    expected = {}
    for graph, edges in edges_by_graph.items():
        components = defaultdict(set)
        for edge in edges:
            merged = components[edge[0]] | components[edge[1]] | set(edge)
            components.update(dict.fromkeys(merged, merged))
        expected |= {
            (graph, node): min(component)
            for node, component in components.items()
            if node != min(component)
        }
    edge_rows = [
        {"g": graph, "node": max(edge), "parent": min(edge)}
        for graph in edges_by_graph
        for edge in edges_by_graph[graph]
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(pa.Table.from_pylist(edge_rows)), ["g"]
    )
    assert {
        (row["g"], row["node"]): row["root"] for row in collect_dicts(roots_df)
    } == expected
