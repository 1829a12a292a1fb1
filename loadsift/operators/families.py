"""Cluster similar error messages into families, so that variants of the same fault are investigated once.

Each test's patterns are sorted by length and split into blocks. A task compares one or two blocks and returns at most
one edge per pattern rather than every similar pair. No connection is missed, since a block pair is skipped only if

* the pattern lengths differ too much to reach the similarity threshold, or
* comparing adjacent blocks has already put both entirely in one family, as happens with many near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.similarity import SIMILARITY_THRESHOLD, similarity_component_ids
from loadsift.functions.sql import exprs
from loadsift.operators.components import find_component_roots
from loadsift.operators.ranking import (
    number_rows,
    over_clause,
    repartition_by_keys,
    with_group_aggregates,
)
from loadsift.schemas import TEST_KEYS
from loadsift.scratch import materialize

BLOCK_SIZE = 256

_BLOCK_KEYS = [*TEST_KEYS, "block"]
_PARTNER_KEYS = [*TEST_KEYS, "partner"]


def cluster_messages(
    records_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row per test and message pattern (digits masked), with the family it belongs to.

    A family is a connected component of the similarity graph, named after its lexicographically smallest pattern.
    """
    patterns_df = (
        records_df.filter("message IS NOT NULL")
        .groupBy(
            *exprs(*TEST_KEYS, "regexp_replace(message, '[0-9]+', '#') AS pattern")
        )
        .agg(*exprs("count(*) AS records"))
    )
    numbered_df = number_rows(
        patterns_df, TEST_KEYS, ["length(pattern)", "pattern"], "node"
    )
    nodes_df = materialize(
        numbered_df.selectExpr("*", f"(node - 1) DIV {block_size} AS block")
    )
    blocks_df = nodes_df.groupBy(*_BLOCK_KEYS).agg(
        *exprs("sort_array(collect_list(struct(node, pattern))) AS members")
    )
    candidate_ranges_df = materialize(_find_last_candidate_blocks(nodes_df, threshold))

    adjacent_pairs_df = candidate_ranges_df.selectExpr(
        *_BLOCK_KEYS,
        "explode(sequence(block, least(block + 1, last_partner))) AS partner",
    )
    roots_df = find_component_roots(
        _build_similarity_edges(adjacent_pairs_df, blocks_df, threshold), TEST_KEYS
    )
    if not (
        wide_ranges_df := candidate_ranges_df.filter("last_partner > block + 1")
    ).isEmpty():
        nonadjacent_pairs_df = wide_ranges_df.selectExpr(
            *_BLOCK_KEYS, "explode(sequence(block + 2, last_partner)) AS partner"
        )
        edges_df = _build_similarity_edges(
            _filter_unconnected_pairs(
                nonadjacent_pairs_df, _with_roots(nodes_df, roots_df)
            ),
            blocks_df,
            threshold,
        )
        roots_df = find_component_roots(
            edges_df.unionByName(roots_df.withColumnRenamed("root", "parent")),
            TEST_KEYS,
        )

    family_aggregates = [
        "min(pattern) AS family",
        "count(*) AS family_patterns",
        "sum(records) AS family_records",
    ]
    members_df = _with_roots(nodes_df, roots_df).select(*patterns_df.columns, "root")
    return with_group_aggregates(
        members_df, [*TEST_KEYS, "root"], *family_aggregates
    ).drop("root")


def _with_roots(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return nodes_df.join(roots_df, [*TEST_KEYS, "node"], "left").selectExpr(
        *nodes_df.columns, "coalesce(root, node) AS root"
    )


def _find_last_candidate_blocks(nodes_df: DataFrame, threshold: float) -> DataFrame:
    """For each block, find the last block with patterns short enough to be similar to its own.

    Texts of lengths a <= b have a similarity of at most 2a / (a + b), which gives each block an upper bound on the
    length of a match. Sorting these bounds together with the blocks' minimum lengths yields `last_partner`.
    """
    lengths_df = nodes_df.groupBy(*_BLOCK_KEYS).agg(
        *exprs("min(length(pattern)) AS shortest", "max(length(pattern)) AS longest")
    )
    max_match_length = f"longest * {(2 - threshold) / threshold}D + 1"
    bounds_df = lengths_df.selectExpr(
        *_BLOCK_KEYS,
        f"stack(2, CAST(shortest AS DOUBLE), false, {max_match_length}, true) AS (length, is_reach)",
    )
    ranges_df = bounds_df.selectExpr(
        "*",
        f"max(IF(is_reach, NULL, block)) {over_clause(TEST_KEYS, 'length')} AS last_partner",
    )
    return ranges_df.filter("is_reach").select(*_BLOCK_KEYS, "last_partner")


def _filter_unconnected_pairs(pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return the block pairs whose members are not yet known to be in a single connected component."""
    block_roots_df = members_df.groupBy(*_BLOCK_KEYS).agg(
        *exprs("IF(min(root) = max(root), min(root), NULL) AS home")
    )
    partner_roots_df = block_roots_df.selectExpr(
        *TEST_KEYS, "block AS partner", "home AS partner_home"
    )
    return (
        pairs_df.join(block_roots_df, _BLOCK_KEYS)
        .join(partner_roots_df, _PARTNER_KEYS)
        .filter("coalesce(home <> partner_home, true)")
    )


def _build_similarity_edges(
    pairs_df: DataFrame, blocks_df: DataFrame, threshold: float
) -> DataFrame:
    """Build a minimal edge set connecting similar patterns between each block and its `partner`, which may be itself."""
    partners_df = blocks_df.selectExpr(
        *TEST_KEYS, "block AS partner", "members AS partner_members"
    )
    pair_members_df = (
        pairs_df.join(blocks_df, _BLOCK_KEYS)
        .join(partners_df, _PARTNER_KEYS)
        .selectExpr(
            *_BLOCK_KEYS,
            "partner",
            "IF(block = partner, members, concat(members, partner_members)) AS members",
            "IF(block = partner, 0, size(members)) AS divide",
        )
    )
    component_ids = similarity_component_ids("members.pattern", "divide", threshold)
    components_df = repartition_by_keys(
        pair_members_df, *_BLOCK_KEYS, "partner"
    ).withColumn("roots", component_ids)
    edges_expr = "zip_with(members, roots, (member, root) -> struct(member.node AS node, members[root].node AS parent))"
    return components_df.selectExpr(*TEST_KEYS, f"inline({edges_expr})").filter(
        "node <> parent"
    )
