"""Exact deduplication using counting quotient filters.

Each partition counts document fingerprints in one small filter per shard, and the filters are then merged by shard.
A document whose fingerprint occurs once is guaranteed unique. Only the remaining candidates are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.functions.sql import exprs
from loadsift.llm.quotient_filter import QuotientFilter
from loadsift.operators.skew import join_skewed_groups, split_by_keys
from loadsift.scratch import Workspace, materialize

WHITESPACE = " \t\n\v\f\r"

_ROWS_PER_SHARD = 2**20
_BATCHES_PER_FILTER = 256
_ROWS_PER_SALT_BUCKET = 64


def find_exact_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored_characters: str = WHITESPACE,
    fingerprint_bits: int = 48,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the normalised text) for every row.

    Texts are duplicates if they are identical after removing `ignored_characters`; null is treated as empty. Each
    group keeps the text with the most code points, breaking ties by lowest id (nulls first). Lowering
    `fingerprint_bits` (2 to 60) shrinks the filters at the cost of more text comparisons, but never changes the result.

    Duplicate rows each count towards `group_size` and get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 2 <= fingerprint_bits <= 60:
        raise ValueError("A fingerprint has 2 to 60 bits")
    texts = documents.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    digests = materialize(
        _fingerprint_texts(texts, ignored_characters, fingerprint_bits).drop(
            "content", "n_chars"
        )
    )
    duplicate_fingerprints = materialize(
        _find_duplicate_fingerprints(digests.select("fingerprint"), fingerprint_bits)
    )

    candidate_texts, _ = split_by_keys(
        texts,
        digests.join(duplicate_fingerprints, "fingerprint", "left_semi"),
        "doc_id",
    )
    candidates = join_skewed_groups(
        _fingerprint_texts(candidate_texts, ignored_characters, fingerprint_bits),
        duplicate_fingerprints,
        ["fingerprint"],
        "copies",
    )
    with Workspace(documents.sparkSession) as workspace:
        verified = materialize(_verify_duplicates(workspace.save(candidates)))

    unique = digests.join(duplicate_fingerprints, "fingerprint", "left_anti")
    result = verified.unionByName(
        unique.selectExpr(
            "doc_id", "doc_id AS keep_id", "1L AS group_size", "text_sha256"
        )
    )
    return result.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def _fingerprint_texts(
    texts: DataFrame, ignored_characters: str, bits: int
) -> DataFrame:
    content = reduce(
        lambda text, character: F.replace(text, F.lit(character)),
        ignored_characters,
        F.col("text"),
    )
    return (
        texts.select(
            "doc_id",
            F.length("text").alias("n_chars"),
            content.cast("binary").alias("content"),
        )
        .selectExpr("*", "sha2(content, 256) AS text_sha256")
        .selectExpr(
            "*",
            f"shiftright(bigint(conv(left(text_sha256, 15), 16, 10)), {60 - bits}) AS fingerprint",
        )
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return each duplicated `fingerprint` with its count as `copies`. Only the serialised filters are shuffled."""
    num_shards = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        fingerprints.count() // _ROWS_PER_SHARD + 1,
    )

    def build_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_FILTER):
            values = np.concatenate(
                [batch["fingerprint"].to_numpy() for batch in batch_group]
            )
            values = values[np.argsort(values % num_shards)]
            shard_ids, offsets = np.unique(values % num_shards, return_index=True)
            filters = [
                QuotientFilter.of(shard_values, bits).to_bytes()
                for shard_values in np.split(values, offsets[1:])
            ]
            yield pa.record_batch(
                {"shard": shard_ids.astype(np.int32), "filter": filters}
            )

    def merge_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialised_filters = (
            data for batch in batches for data in batch["filter"].to_pylist()
        )
        if merged_filter := QuotientFilter.merged(
            map(QuotientFilter.from_bytes, serialised_filters)
        ):
            values, counts = merged_filter.entries()
            yield pa.record_batch(
                {"fingerprint": values[counts > 1], "copies": counts[counts > 1]}
            )

    filters = fingerprints.mapInArrow(build_filters, "shard int, filter binary")
    return filters.repartitionById(num_shards, "shard").mapInArrow(
        merge_filters, "fingerprint long, copies long"
    )


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Group candidates by content, then join each group's result back, replicated per salt bucket to avoid skew."""
    candidates = candidates.selectExpr(
        "*", f"ceil(copies / {_ROWS_PER_SALT_BUCKET}) AS pieces"
    )
    group_results = (
        candidates.groupBy("fingerprint", "pieces", "content")
        .agg(
            *exprs(
                "min(struct(-n_chars, doc_id)).doc_id AS keep_id",
                "count(*) AS group_size",
            )
        )
        .selectExpr(
            "fingerprint",
            "content",
            "keep_id",
            "group_size",
            "explode(sequence(0, pieces - 1)) AS piece",
        )
    )
    salted = candidates.selectExpr("*", "pmod(xxhash64(doc_id), pieces) AS piece")
    return salted.join(group_results, ["fingerprint", "piece", "content"]).select(
        "doc_id", "keep_id", "group_size", "text_sha256"
    )
