"""Per-group ranking, row numbering and aggregation without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.functions.sql import exprs
from loadsift.operators.skew import join_skewed_groups
from loadsift.scratch import materialize


def over_clause(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build an OVER clause, where `frame` is the text after ROWS BETWEEN.

    Intended for groups whose size doesn't grow with request volume.
    """
    clauses = {
        "PARTITION BY": ", ".join(keys),
        "ORDER BY": order_by,
        "ROWS BETWEEN": frame,
    }
    return f"OVER ({' '.join(f'{keyword} {text}' for keyword, text in clauses.items() if text)})"


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions ahead of compute-intensive work.

    The partition count is explicit because adaptive query execution would otherwise coalesce partitions by byte size.
    The keys are hashed first because Spark skips the shuffle if the rows are already partitioned by the same keys.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, F.xxhash64(*keys))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    For limits below 1000, Spark applies the limit in each map task (WindowGroupLimit) before the shuffle.
    """
    return df.selectExpr(
        "*", f"row_number() {over_clause(keys, order_by)} AS {rank_column}"
    ).filter(f"{rank_column} <= {int(limit)}")


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Number each group's rows from 1, ascending by `order_by`, like `row_number` but for groups of any size.

    Range partitioning splits large groups into segments, which are numbered in parallel.
    """
    sort_columns = exprs(f"xxhash64({', '.join(keys)})", *keys, *order_by)
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return number_partitioned_rows(
        sorted_df.selectExpr("*", "spark_partition_id() AS _piece"),
        keys,
        "_piece",
        output_column,
    )


def number_partitioned_rows(
    df: DataFrame, keys: Sequence[str], segment_column: str, output_column: str
) -> DataFrame:
    """Number the rows of groups that are already split into segments, ordered by `segment_column`.

    Each segment must be a contiguous, sorted range of rows within one partition.
    """
    # Checkpoint the nondeterministic row IDs, which could change if recomputed after an executor loss.
    indexed_df = materialize(
        df.selectExpr("*", "monotonically_increasing_id() AS _position")
    )
    offsets_df = (
        indexed_df.groupBy(*keys, segment_column)
        .agg(*exprs("count(*) AS _rows", "max(_position) AS _last"))
        .selectExpr(
            *keys,
            segment_column,
            f"sum(_rows) {over_clause(keys, segment_column)} - _last AS _shift",
        )
    )
    numbered_df = indexed_df.join(offsets_df, [*keys, segment_column]).selectExpr(
        "*", f"_position + _shift AS {output_column}"
    )
    return numbered_df.drop(segment_column, "_position", "_shift")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never shuffles a skewed group to a single task."""
    df = materialize(df)
    aggregated_df = df.groupBy(*keys).agg(*exprs(*aggregates, "count(*) AS _members"))
    return join_skewed_groups(df, aggregated_df, keys, "_members").drop("_members")
