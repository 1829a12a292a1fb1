"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates and queries are hash-partitioned into blocks of bounded size. For each pair of blocks (a tile), one task
sorts the candidates by every dimension and scans those lists for each query. Only each tile's top k per query are
shuffled to the final ranking.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsift.operators.ranking import top_n_per_group

_LONG = np.iinfo(np.int64)
# Below this block size, per-query call overhead outweighs the gain in parallelism.
_MIN_CANDIDATES = 4096


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component to `floor(scale * x)`, clamped to 64 bits. Return null if any is null, NaN or infinite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own_id: bool = True,
    block_values: int = 2**21,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query, as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Ids and components are integers (see `quantize`), and a block holds about `block_values` components. Ties go to the
    smaller id. Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are
    clamped to 64 bits. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    query_blocks = _choose_block_count(queries, block_values, 1)
    candidate_blocks = _choose_block_count(
        candidates, block_values, math.ceil(parallelism / query_blocks)
    )
    num_tiles = query_blocks * candidate_blocks

    def replicate_to_tiles(df: DataFrame, blocks: int, tile_expr: str) -> DataFrame:
        replicated = df.selectExpr(
            "*",
            f"pmod(xxhash64(id), {blocks}) AS own",
            f"explode(sequence(0, {num_tiles // blocks - 1})) AS other",
        )
        return replicated.selectExpr(
            f"int({tile_expr}) AS tile", "id", "vector"
        ).repartitionById(num_tiles, "tile")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, skip_own_id)

    query_tiles = replicate_to_tiles(
        queries, query_blocks, f"own * {candidate_blocks} + other"
    ).groupBy("tile")
    candidate_tiles = replicate_to_tiles(
        candidates, candidate_blocks, f"other * {candidate_blocks} + own"
    ).groupBy("tile")
    hits = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    return top_n_per_group(hits, ["query_id"], "score DESC, vec_id", k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


class SortedLists:
    """An index over a block of vectors, with positions sorted ascending and descending by each dimension."""

    def __init__(self, vectors: np.ndarray):
        ascending = np.argsort(vectors.T, axis=1)
        self._vectors = vectors
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def best(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the positions and scores of the top `k` vectors that aren't `excluded`, and the scan depth reached.

        The lists are scanned in lockstep, each from its highest-scoring end, and every vector seen is scored in full.
        The last values read give an upper bound on unseen scores; an unseen vector could equal it and win the tie.
        """
        dimensions = np.flatnonzero(query)
        if not len(dimensions):
            positions = np.flatnonzero(~excluded)[:k]
            return positions, np.zeros_like(positions), 0
        weights = query[dimensions]
        directions = (weights > 0).astype(int)
        seen, depth = excluded.copy(), 0
        positions = scores = np.empty(0, np.int64)
        while not seen.all():
            entries = self._lists[directions, dimensions, depth : 2 * depth + 16]
            depth += entries.shape[1]
            previously_seen = seen.copy()
            seen[entries] = True
            new_positions = np.flatnonzero(seen ^ previously_seen)
            new_scores = _as_long(self._vectors.take(new_positions, axis=0) @ query)
            positions, scores = _select_top_k(
                np.append(positions, new_positions), np.append(scores, new_scores), k
            )
            upper_bound = int(self._vectors[entries[:, -1], dimensions] @ weights)
            if len(scores) == k and max(upper_bound, _LONG.min) < scores[-1]:
                break
        return positions, scores, depth


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    if df.schema["vector"].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError(f"{vector_column} must hold integers; quantize it first")
    return df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _choose_block_count(df: DataFrame, block_values: int, target_blocks: int) -> int:
    """Return the block count needed to bound memory, increased towards `target_blocks` if there are enough rows."""
    count, width = df.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0) + 1"
    ).first()
    return max(
        math.ceil(count * width / block_values),
        min(target_blocks, count // _MIN_CANDIDATES),
        1,
    )


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if query_table.num_rows and candidate_table.num_rows:
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_table, candidate_table)
        )
        (query_ids, queries), (ids, vectors) = _to_matrix(
            query_table, width
        ), _to_matrix(candidate_table, width)
        dtype = _choose_exact_dtype(queries, vectors)
        index = SortedLists(vectors.astype(dtype))
        for query_id, query in zip(query_ids, queries.astype(dtype)):
            positions, scores, _ = index.best(query, k, (ids == query_id) & skip_own_id)
            hits.append(
                np.stack([np.full(len(positions), query_id), ids[positions], scores])
            )
    return pa.table(
        dict(zip(["query_id", "vec_id", "score"], np.concatenate(hits, axis=1)))
    )


def _to_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order, and their vectors as a zero-padded matrix."""
    matrix = np.zeros((table.num_rows, 1 + width), np.int64)
    matrix[:, 0] = table["id"].to_numpy()
    has_value = (
        np.arange(width) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[:, 1:][has_value] = pc.list_flatten(table["vector"]).to_numpy()
    matrix = np.unique(matrix, axis=0)
    ids, first_indices = np.unique(matrix[:, 0], return_index=True)
    return ids, matrix[first_indices, 1:]


def _choose_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that keeps all partial sums exact, using the product of the largest norms as a bound."""
    upper_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max() + 1 for matrix in (queries, vectors)
    )
    return (
        np.float32
        if upper_bound < 2**23
        else np.float64 if upper_bound < 2**52 else object
    )


def _as_long(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_LONG.min, _LONG.max) if scores.dtype == object else scores
    ).astype(np.int64)


def _select_top_k(
    positions: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        positions = positions[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((positions, ~scores))[:k]
    return positions[order], scores[order]
