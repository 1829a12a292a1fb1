"""Exact percentiles of integers, computed from value counts.

Samples are first aggregated to one row per group and distinct value. This happens map-side, before the shuffle, and
spreads a hot key over many tasks. Only the aggregated rows are ranked, using a sort that can spill, so a group's cost
depends on its number of distinct millisecond values rather than its sample count. All arithmetic is on integers.

Small groups gain little from pre-aggregation, so a task may hold as many counts as input rows. If `tasks` is set, both
steps first repartition their input into that many partitions, which bounds memory per task.

    counts_df = count_values(samples_df, keys, "response_time")
    aggregate_value_counts(counts_df, keys, f"{TOTAL} AS total", f"{linear_percentile(95)} AS pct95")
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from loadsift.functions.sql import exprs
from loadsift.operators.ranking import over_clause

TOTAL = "sum(n)"
MIN = "CAST(min(value) AS BIGINT)"
MAX = "CAST(max(value) AS BIGINT)"
SUM = "sum(n * value)"
MEAN = f"{SUM} / {TOTAL}"


def count_values(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    *aggregates: str,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per group and distinct `value`, with its row count `n` and any additional aggregates."""
    df = df.repartition(tasks, *exprs(*keys, value_expr)) if tasks else df
    return df.groupBy(*exprs(*keys, f"{value_expr} AS value")).agg(
        *exprs("count(*) AS n", *aggregates)
    )


def sum_exprs(columns: Iterable[str]) -> list[str]:
    """Build a sum expression for each column, aliased to the same name."""
    return [f"sum({column}) AS {column}" for column in columns]


def aggregate_value_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    *aggregates: str,
    tasks: int | None = None,
    of_group: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate value counts to one row per group. A value may appear in more than one input row.

    `aggregates` may use `count_where`, `linear_percentile` and `nearest_rank_percentile`. They may also reference the
    aliases in `of_group`, each of which maps to a window aggregate over the whole group.
    """
    # Sorting is much faster when the sort key starts with a number that distinguishes most groups.
    group_keys = ["group_hash", *keys]
    hashed_df = counts_df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS group_hash")
    group_window = over_clause(
        group_keys, "value", "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    ranked_df = (
        hashed_df.repartition(tasks, "group_hash") if tasks else hashed_df
    ).selectExpr(
        "*",
        f"sum(n) {over_clause(group_keys, 'value', 'UNBOUNDED PRECEDING AND CURRENT ROW')} AS last_rank",
        f"sum(n) {group_window} AS group_size",
        *(
            f"{aggregate} {group_window} AS {alias}"
            for alias, aggregate in (of_group or {}).items()
        ),
    )
    # Find the highest percentiles whose lower and upper interpolation samples, respectively, are at most this value.
    bounds_df = ranked_df.selectExpr(
        "*",
        "IF(last_rank = group_size, 100, (last_rank * 100 - 1) DIV (group_size - 1)) AS lower_reach",
        "IF(last_rank = group_size, 100, (last_rank * 100 - 100) DIV (group_size - 1)) AS upper_reach",
    )
    return bounds_df.groupBy(*group_keys).agg(*exprs(*aggregates)).drop("group_hash")


def count_where(condition: str) -> str:
    """Return SQL that counts the samples in the value count rows matching `condition`."""
    return f"sum(IF({condition}, n, 0))"


def linear_percentile(percent: int, value_type: str = "BIGINT") -> str:
    """Return SQL for the percentile interpolated at zero-based position (n - 1) * percent / 100, truncated toward zero.

    Use a decimal `value_type` to avoid overflow if values may come within a factor of 100 of the BIGINT limits.
    """
    lower_value = (
        f"CAST(min(IF(lower_reach >= {percent}, value, NULL)) AS {value_type})"
    )
    upper_value = (
        f"CAST(min(IF(upper_reach >= {percent}, value, NULL)) AS {value_type})"
    )
    weight_pct = f"({TOTAL} - 1) * {percent} % 100"
    return f"(({lower_value} * 100 + ({upper_value} - {lower_value}) * ({weight_pct})) DIV 100)"


def nearest_rank_percentile(percent: int) -> str:
    """Return SQL for the observed value at one-based rank floor(n * percent / 100 + 0.5)."""
    return f"CAST(min(IF(last_rank >= (group_size * {percent} + 50) DIV 100, value, NULL)) AS BIGINT)"


def array_linear_percentile(sorted_array: str, percent: int) -> str:
    """Return SQL that computes `linear_percentile` over a sorted array."""
    scaled_index = f"(size({sorted_array}) - 1L) * {percent}"
    lower_value, upper_value = (
        f"CAST({sorted_array}[({scaled_index} + {rounding_offset}) DIV 100] AS BIGINT)"
        for rounding_offset in (0, 99)
    )
    return f"(({lower_value} * 100 + ({upper_value} - {lower_value}) * ({scaled_index} % 100)) DIV 100)"


def array_nearest_rank_percentile(sorted_array: str, percent: int) -> str:
    """Return SQL that computes `nearest_rank_percentile` over a sorted array."""
    return f"CAST({sorted_array}[greatest((size({sorted_array}) * {percent}L + 50) DIV 100, 1) - 1] AS BIGINT)"


def array_value_counts(sorted_array: str) -> str:
    """Return SQL for the value counts of a non-empty sorted array, as an array of (`value`, `n`) structs."""
    last_ranks = f"filter(sequence(1, size({sorted_array})), rank -> NOT {sorted_array}[rank - 1] <=> get({sorted_array}, rank))"
    count_struct = f"struct({sorted_array}[rank - 1] AS value, rank - coalesce(get(ends, k - 1), 0) AS n)"
    return f"transform(array({last_ranks}), ends -> transform(ends, (rank, k) -> {count_struct}))[0]"
