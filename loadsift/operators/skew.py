"""Skew-aware joins between a very large table, where one key may hold a third of all rows, and its aggregates.

Spark can't estimate an aggregate's size in advance and would shuffle the large table before learning it, so the
aggregates are materialized and measured first.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsift.functions.sql import literals
from loadsift.scratch import materialize

MOST_BROADCAST_BYTES = 32 * 2**20
MOST_LISTED_BUILDS = 1000
# This many samples take about 100 MB in a sort or a hash table.
ROWS_PER_TASK = 500_000
MOST_LISTED_KEYS = 10_000

# Approximate a row's in-memory size as the length of its string form plus the hash table entry overhead.
_ROW_BYTES = "(octet_length(CAST(struct(*) AS STRING)) + 64L)"
# Each Bloom filter block is one Spark bitmap. Two bytes per key give a false positive rate of 1 in 200.
_BLOCK_BYTES = 4096
_BYTES_PER_KEY = 2
_PROBES_PER_KEY = 3
# With this many salt buckets per task, hash partitioning balances the tasks roughly evenly.
_SALT_BUCKETS_PER_TASK = 16


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether `rows` can be broadcast. This scans the DataFrame, so materialize it first."""
    return (
        _is_broadcast_enabled(rows)
        and _collect_sums(rows, _ROW_BYTES)[0] <= MOST_BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if it is small enough. Otherwise joins shuffle as usual."""
    rows = materialize(rows)
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def estimate_num_partitions(rows: DataFrame, count: int | None = None) -> int:
    """Return a partition count that gives each task at most about `ROWS_PER_TASK` rows and each core a task.

    Spark sizes splits and partitions by compressed size, but a sample of a few compressed bytes takes on the order of
    a hundred in memory.
    """
    count = rows.count() if count is None else count
    return max(
        math.ceil(count / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def salt_buckets_per_key(key_counts: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets per key, based on its `count`, so each bucket is a small part of a task.

    Most keys are left unsalted, since co-located rows compress well and sort fast regardless of the number of tasks.
    If there are too many hot keys to list, all remaining keys use the bucket count of the smallest listed key.
    """
    bucket_size = math.ceil(ROWS_PER_TASK / _SALT_BUCKETS_PER_TASK)
    hash_expr = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        key_counts.filter(f"count > {bucket_size}")
        .selectExpr(hash_expr, "count")
        .orderBy(F.desc("count"))
    )
    top_keys = hot_keys.take(MOST_LISTED_KEYS)
    hashes_by_num_buckets = defaultdict(list)
    for key_hash, count in top_keys:
        hashes_by_num_buckets[2 ** math.ceil(math.log2(count / bucket_size))].append(
            f"{key_hash}L"
        )
    default_buckets = (
        min(hashes_by_num_buckets) if len(top_keys) == MOST_LISTED_KEYS else 1
    )
    cases = " ".join(
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {num_buckets}"
        for num_buckets, hashes in hashes_by_num_buckets.items()
    )
    return F.expr(f"CASE {cases} ELSE {default_buckets} END") if top_keys else F.lit(1)


def join_with_bounded_partitions(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join with a materialized `lookup`, broadcasting it if small and otherwise shuffling into bounded partitions.

    Uses an inner join because Spark would push a semi join below the repartition that bounds the partition size.
    """
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys))
    num_partitions = estimate_num_partitions(rows, rows.count() + lookup.count())
    return rows.repartition(num_partitions, *keys).join(
        lookup.repartition(num_partitions, *keys), list(keys)
    )


def join_skewed_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Join `rows` with `groups`, which has one row per key and that key's row count in the column named by `size`.

    If `groups` is small it is broadcast and `rows` is not shuffled. Otherwise a group is broadcast only if its share
    of all rows exceeds its share of the broadcast limit. Those groups always fit, and no remaining key is hot.
    """
    keys, groups = list(keys), materialize(groups)
    if not _is_broadcast_enabled(groups):
        return rows.join(groups, keys)
    total_bytes, total_rows = _collect_sums(groups, _ROW_BYTES, size)
    if total_bytes <= MOST_BROADCAST_BYTES:
        return rows.join(F.broadcast(groups), keys)
    hot_groups = F.broadcast(
        groups.filter(f"{size} / {total_rows} > {_ROW_BYTES} / {MOST_BROADCAST_BYTES}")
    )
    return rows.join(hot_groups, keys).unionByName(
        rows.join(hot_groups, keys, "left_anti").join(groups, keys)
    )


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (matched, unmatched) by whether `key` is in `lookup`, using null-safe equality.

    A small lookup is broadcast. For a larger one, a bounded-size Bloom filter is broadcast instead, so only matches
    and false positives are shuffled. Beyond about 100 million keys the filter saturates and false positives increase.
    """
    lookup = materialize(
        lookup.select(F.col(key).cast(rows.schema[key].dataType).alias("_listed"))
    )
    join_condition = F.col(key).eqNullSafe(F.col("_listed"))
    excluded_rows = rows.limit(0)
    if is_broadcastable(lookup):
        lookup = F.broadcast(lookup)
    elif _is_broadcast_enabled(lookup):
        blocks, might_contain = _build_bloom_filter(lookup, key)
        rows, excluded_rows = (
            rows.join(blocks, might_contain, how) for how in ("left_semi", "left_anti")
        )
    return rows.join(lookup, join_condition, "left_semi"), rows.join(
        lookup, join_condition, "left_anti"
    ).union(excluded_rows)


def prefilter_builds(rows: DataFrame, target_builds: DataFrame) -> DataFrame:
    """Filter `rows` to `target_builds` unless that requires a shuffle. This is best-effort, so callers must still join.

    A short list of builds becomes an IN predicate, which lets the scan skip whole files and row groups.
    """
    builds = target_builds.select("build_id").distinct()
    build_ids = [row.build_id for row in builds.take(MOST_LISTED_BUILDS + 1)]
    if len(build_ids) <= MOST_LISTED_BUILDS:
        return rows.filter(
            f"build_id IN ({literals(build_ids)})" if build_ids else "false"
        )
    builds = materialize(builds)
    return (
        rows.join(F.broadcast(builds), "build_id", "left_semi")
        if is_broadcastable(builds)
        else rows
    )


def _build_bloom_filter(lookup: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Build a Bloom filter on `_listed` and return its blocks and a join condition testing whether `key` may be in it."""
    num_blocks = max(
        min(lookup.count() * _BYTES_PER_KEY, MOST_BROADCAST_BYTES) // _BLOCK_BYTES, 1
    )

    def bit_position_exprs(column: str) -> list[str]:
        return [
            f"int(pmod(xxhash64({probe}, {column}), {8 * _BLOCK_BYTES}))"
            for probe in range(_PROBES_PER_KEY)
        ]

    set_bits = lookup.selectExpr(
        f"pmod(xxhash64(_listed), {num_blocks}) AS _block",
        f"explode(array({', '.join(bit_position_exprs('_listed'))})) AS bit",
    )
    blocks = materialize(
        set_bits.groupBy("_block").agg(F.bitmap_construct_agg("bit").alias("_bits"))
    )
    bit_checks = [
        f"getbit(int(conv(hex(substr(_bits, {bit} DIV 8 + 1, 1)), 16, 10)), {bit} % 8) = 1"
        for bit in bit_position_exprs(key)
    ]
    return F.broadcast(blocks), F.expr(
        " AND ".join([f"_block = pmod(xxhash64({key}), {num_blocks})", *bit_checks])
    )


def _is_broadcast_enabled(rows: DataFrame) -> bool:
    """Return whether broadcast joins are enabled in the session."""
    return not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _collect_sums(rows: DataFrame, *expressions: str) -> Sequence[int]:
    return rows.selectExpr(
        *(f"coalesce(sum({expression}), 0)" for expression in expressions)
    ).first()
