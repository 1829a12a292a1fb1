"""Near-duplicate detection using b-bit MinHash.

Identical shingle sets are deduplicated first. Sets that share an LSH band are compared by their packed signatures, and
candidate matches are grouped into clusters. Texts are fetched once, and only for clustered documents, to verify the
matches on the full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.functions.sql import exprs
from loadsift.llm.batches import add_columns
from loadsift.llm.linking import build_spanning_edges
from loadsift.llm.minhash import SKETCH_SCHEMA, MinHasher
from loadsift.operators.components import find_component_roots
from loadsift.operators.skew import split_by_keys
from loadsift.scratch import Workspace, materialize

# Limits on what one comparison holds in memory. Larger groups are split into chunks, which doesn't affect the result.
SIGNATURES_PER_PIECE = 1024
TEXTS_PER_PIECE = 256
BYTES_PER_CHUNK = 2**22


def find_near_duplicates(
    documents: DataFrame,
    hasher: MinHasher | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the connected component's minimum id) and `kept` for every row.

    Two documents match if the Jaccard similarity of their shingle sets meets the threshold of `hasher` (by default,
    0.8 on five-word shingles). There are no false positives, and the false negative rate for a pair exactly at the
    threshold is below 1 in 100,000.

    Ids must be integers. Rows with a null id, a null text or no words never match. Rows that share an id are treated
    as one node, so duplicate rows get the same result. Other columns are ignored. Empty input returns an empty result.
    """
    hasher = hasher or MinHasher()
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    with Workspace(documents.sparkSession) as workspace:
        texts_with_size = texts.selectExpr("*", "octet_length(text) AS n_bytes")
        sketches = workspace.save(
            add_columns(texts_with_size, ["text"], SKETCH_SCHEMA, hasher.sketch).drop(
                "text"
            )
        )
        distinct_sketches = workspace.save(
            sketches.filter("id IS NOT NULL AND n_shingles > 0")
            .groupBy("digest")
            .agg(
                *exprs(
                    "min(id)", "min_by(n_bytes, id)", "first(signature)", "first(bands)"
                )
            )
            .toDF("digest", "id", "n_bytes", "signature", "bands")
        )
        clusters = workspace.save(
            _find_candidate_clusters(distinct_sketches, hasher, workspace)
        )
        roots = _find_verified_roots(clusters, texts, hasher, workspace)
        canonical_ids = distinct_sketches.join(
            roots, F.expr("id = node"), "left"
        ).selectExpr("digest", "coalesce(root, id) AS leader")
        components = sketches.join(
            workspace.save(canonical_ids), "digest", "left"
        ).selectExpr(
            "id AS doc_id", "n_shingles", "IF(leader < id, leader, id) AS component_id"
        )
        return materialize(components).selectExpr(
            "*", "doc_id <=> component_id AS kept"
        )


def drop_near_duplicates(
    documents: DataFrame,
    hasher: MinHasher | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per component found by `find_near_duplicates`.

    Rows with a null id are always kept. If several rows share a retained id, the one whose text sorts first is kept.
    """
    components = find_near_duplicates(
        documents, hasher, id_column=id_column, text_column=text_column
    )
    id_stats = (
        components.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*exprs("bool_or(kept) AS kept", "count(*) AS n"))
    )
    duplicate_ids = materialize(id_stats.filter("NOT kept OR n > 1").drop("n"))
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.struct("*").alias("row")
    )
    _, deduplicated = split_by_keys(rows, duplicate_ids, "doc_id")
    if not duplicate_ids.filter("kept").isEmpty():
        shared_id_rows, _ = split_by_keys(rows, duplicate_ids.filter("kept"), "doc_id")
        first_row = F.min_by("row", F.coalesce(F.col("row")[text_column], F.lit("")))
        deduplicated = deduplicated.union(
            shared_id_rows.groupBy("doc_id").agg(first_row.alias("row"))
        )
    return deduplicated.select("row.*")


def _find_candidate_clusters(
    sketches: DataFrame, hasher: MinHasher, workspace: Workspace
) -> DataFrame:
    """Cluster sketches by LSH band and estimated similarity.

    Returns `group`, `id`, `centrality` and `n_bytes` for each sketch with at least one candidate match.
    """
    bands = sketches.selectExpr("id", "explode(bands) AS group")
    # Near-duplicates collide in many bands, so keep only one bucket per distinct set of members.
    buckets = (
        bands.groupBy("group")
        .agg(*exprs("count(*) AS size", "bit_xor(xxhash64(id)) AS members"))
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(*exprs("min(group) AS group"))
    )
    bucket_entries = workspace.save(
        bands.join(workspace.save(buckets.drop("members")), "group")
    )
    # The source document of many near-duplicates is in the largest bucket of every band, making it the best pivot.
    centralities = bucket_entries.groupBy("id").agg(*exprs("sum(size) AS centrality"))
    candidates = workspace.save(
        sketches.select("id", "n_bytes", "signature").join(centralities, "id")
    )

    members = bucket_entries.join(candidates, "id").selectExpr(
        "group", "id", "centrality", f"1 / {SIGNATURES_PER_PIECE} AS load"
    )
    edges = build_spanning_edges(
        members,
        candidates.selectExpr("id", "signature AS payload"),
        hasher.may_be_similar,
        workspace,
    )
    roots = find_component_roots(edges, [])
    clusters = roots.selectExpr("root AS group", "node AS id").union(
        roots.select("root", "root").distinct()
    )
    return clusters.join(candidates.drop("signature"), "id")


def _find_verified_roots(
    clusters: DataFrame, texts: DataFrame, hasher: MinHasher, workspace: Workspace
) -> DataFrame:
    """Return the component `root` of each `node` connected to a smaller id by verified Jaccard matches."""
    candidate_texts, _ = split_by_keys(texts, clusters, "id")
    payloads = workspace.save(
        candidate_texts.filter(F.col("text").rlike(r"\S")).selectExpr(
            "id", "binary(text) AS payload"
        )
    )
    load_expr = f"greatest(1 / {TEXTS_PER_PIECE}, n_bytes / {BYTES_PER_CHUNK})"
    members = clusters.selectExpr("group", "id", "centrality", f"{load_expr} AS load")
    return find_component_roots(
        build_spanning_edges(members, payloads, hasher.are_similar, workspace), []
    )
