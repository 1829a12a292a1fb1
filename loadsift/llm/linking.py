"""Find connected components within groups of any size, without materializing all pairs.

A large group is hash-partitioned into chunks (the `piece` column), and its most central member, the pivot, is
replicated to every chunk. Members connected to the pivot within their chunk are transitively connected and need not be
compared with each other, so a group of near-duplicates takes linear time. Only the remaining, unmatched members
(`is_stray`) are then compared with every other chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadsift.functions.sql import exprs
from loadsift.llm.batches import as_bytes, rebatch_by_group
from loadsift.operators.ranking import repartition_by_keys
from loadsift.scratch import Workspace

Comparison = Callable[[list[bytes], slice, slice], np.ndarray]
"""Takes a tile's payloads, a row slice and a column slice, and returns a boolean matrix of matching pairs."""

_TILE_KEYS = ["group", "piece", "block"]


def build_spanning_edges(
    members: DataFrame, payloads: DataFrame, compare: Comparison, workspace: Workspace
) -> DataFrame:
    """Return edges that yield the same connected components as an all-pairs comparison within each group.

    Each edge points from a `node` to a `parent` with a smaller id. `members` has the columns `group`, `id`,
    `centrality` and `load` (the fraction of a chunk's capacity that the member uses). `payloads` maps each `id` to the
    binary `payload` passed to `compare`.
    """
    members = workspace.save(members)
    groups = members.groupBy("group").agg(
        *exprs(
            "max(struct(centrality, id)).id AS pivot",
            "ceil(sum(least(load, 1))) AS pieces",
        )
    )
    chunk_ids_expr = "IF(id = pivot, sequence(0, pieces - 1), array(pmod(xxhash64(id, group), pieces)))"
    assignments = members.join(workspace.save(groups), "group").selectExpr(
        "group",
        "id",
        "load",
        "pieces",
        f"explode({chunk_ids_expr}) AS piece",
        "0L AS block",
        "id = pivot AS leads",
    )
    local_components = workspace.save(
        _connect_within_tiles(assignments, payloads, compare, leaders_only=False)
    )

    components = local_components
    chunked_members = local_components.filter("pieces > 1")
    if not chunked_members.filter("is_stray").isEmpty():
        components = local_components.unionByName(
            _connect_within_tiles(
                _build_unmatched_tiles(chunked_members, workspace),
                payloads,
                compare,
                leaders_only=True,
            )
        )
    return components.filter("root < id").selectExpr("id AS node", "root AS parent")


def min_component_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's connected component, given a symmetric adjacency matrix."""
    roots = ids.copy()
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)[:1]
        component = []
        while len(frontier):
            unvisited[frontier] = False
            component += frontier.tolist()
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        roots[component] = ids[component].min()
    return roots


def _build_unmatched_tiles(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Build one tile per chunk and block of its group's unmatched members, with `leads` set on the latter."""
    block_counts = (
        members.filter("is_stray")
        .groupBy("group")
        .agg(*exprs("ceil(sum(least(load, 1))) AS blocks"))
    )
    members = workspace.save(members.join(workspace.save(block_counts), "group"))
    base_columns = ["group", "id", "load", "pieces"]
    chunk_rows = members.selectExpr(
        *base_columns,
        "piece",
        "explode(sequence(0, blocks - 1)) AS block",
        "false AS leads",
    )
    unmatched_rows = members.filter("is_stray").selectExpr(
        *base_columns,
        "explode(array_remove(sequence(0, pieces - 1), piece)) AS piece",
        "pmod(xxhash64(id), blocks) AS block",
        "true AS leads",
    )
    return chunk_rows.unionByName(unmatched_rows)


def _connect_within_tiles(
    assignments: DataFrame, payloads: DataFrame, compare: Comparison, leaders_only: bool
) -> DataFrame:
    """Add each row's component `root` within its tile, and set `is_stray` if it differs from the first leader's.

    Leaders are the rows with `leads` set. All pairs in a tile are compared, unless `leaders_only` restricts the
    comparison to pairs of a leader and a non-leader.
    """

    def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in rebatch_by_group(batches, _TILE_KEYS):
            ids = batch["id"].to_numpy()
            is_leader = batch["leads"].to_numpy(zero_copy_only=False)
            roots = np.empty_like(ids)
            is_unmatched = np.empty_like(is_leader)
            for tile in tiles:
                leader_count = np.count_nonzero(is_leader[tile])
                slices = (
                    (slice(leader_count), slice(leader_count, None))
                    if leaders_only
                    else (slice(None), slice(None))
                )
                adjacency = np.zeros((tile.stop - tile.start,) * 2, bool)
                adjacency[slices] = compare(as_bytes(batch["payload"][tile]), *slices)
                roots[tile] = min_component_ids(adjacency | adjacency.T, ids[tile])
                is_unmatched[tile] = roots[tile] != roots[tile.start]
            output_batch = batch.drop_columns("payload")
            yield output_batch.append_column("root", pa.array(roots)).append_column(
                "is_stray", pa.array(is_unmatched)
            )

    with_payloads = assignments.join(payloads, "id").select(
        *assignments.columns, "payload"
    )
    base_schema = ", ".join(f"{name} {dtype}" for name, dtype in assignments.dtypes)
    tiles = repartition_by_keys(with_payloads, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, ~with_payloads["leads"]
    )
    return tiles.mapInArrow(
        label_components, f"{base_schema}, root long, is_stray boolean"
    )
