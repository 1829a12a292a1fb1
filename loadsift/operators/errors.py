"""Error summaries: one row per error key with its count, request details and lists of example texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.functions.similarity import SIMILARITY_THRESHOLD, similarity
from loadsift.functions.sql import exprs
from loadsift.operators.exemplars import (
    BATCH_SIZE,
    select_dissimilar,
    deduplicate_selected,
)
from loadsift.operators.history import number_runs
from loadsift.operators.ranking import (
    number_rows,
    repartition_by_keys,
    top_n_per_group,
    with_group_aggregates,
)
from loadsift.schemas import (
    ERROR,
    ERROR_DETAIL_COLUMNS,
    ERROR_EXAMPLE_COLUMNS,
    GENERATOR_KEYS,
    TEST_KEYS,
    TEST_ENV_KEYS,
)
from loadsift.scratch import materialize

LOGGED_ERROR_KEYS = [*GENERATOR_KEYS, "error_key"]


def summarize_logs(
    logs_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Summarize each load generator's parsed log by error key, taking the details from the key's first line.

    Examples are deduplicated in stages. A line's body is selected unless it is similar to an earlier example. Its
    params are checked the same way only if the body was selected, and its message only if the params were too. A
    duplicate body can therefore never add an example, so each distinct body is evaluated only once.
    """
    first_line_expr = f"min(struct(line_no, params, message, {', '.join(ERROR_DETAIL_COLUMNS)})) AS first_line"
    bodies_df = materialize(
        logs_df.groupBy(*LOGGED_ERROR_KEYS, "body").agg(
            *exprs("count(*) AS lines", first_line_expr)
        )
    )
    candidates_df = bodies_df.selectExpr(
        *LOGGED_ERROR_KEYS,
        """struct(first_line.line_no AS position, body AS text,
                  first_line.params AS params, first_line.message AS message) AS offer""",
    )
    examples_df = select_dissimilar(
        candidates_df, LOGGED_ERROR_KEYS, threshold, batch_size=batch_size
    )
    later_stages = {"new_params": "params", "new_messages": "message"}
    examples_df = deduplicate_selected(
        examples_df, LOGGED_ERROR_KEYS, later_stages, threshold, batch_size
    )
    errors_df = bodies_df.groupBy(*LOGGED_ERROR_KEYS).agg(
        *exprs("sum(lines) AS error_count", "min(first_line) AS first_line")
    )
    # Force a sort-merge join: Spark estimates size from the compressed logs and would broadcast all example texts.
    return errors_df.join(examples_df.hint("merge"), LOGGED_ERROR_KEYS).selectExpr(
        *LOGGED_ERROR_KEYS,
        *(f"first_line.{column}" for column in ERROR_DETAIL_COLUMNS),
        "error_count",
        "new_params.params AS params",
        "kept.text AS bodies",
        "new_messages.message AS messages",
    )


def select_representative_bodies(
    logs_df: DataFrame,
    limit: int = 20,
    threshold: float = SIMILARITY_THRESHOLD,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Select up to `limit` dissimilar bodies per build and error key, most frequent first.

    Each body is compared with at most about `limit` others. If fewer than `limit` are returned, every log line's body
    is similar to one of them.
    """
    bodies_df = materialize(
        logs_df.groupBy(*ERROR, "body").agg(*exprs("count(*) AS lines"))
    )
    sort_key = "struct(-lines AS rarity, sha2(body, 256) AS digest)"
    candidates_df = bodies_df.selectExpr(
        *ERROR, f"struct({sort_key} AS position, body AS text) AS offer"
    )
    errors_df = bodies_df.groupBy(*ERROR).agg(
        *exprs("sum(lines) AS error_count", "count(*) AS distinct_bodies")
    )
    examples_df = select_dissimilar(candidates_df, ERROR, threshold, limit, batch_size)
    return errors_df.join(examples_df.selectExpr(*ERROR, "kept.text AS bodies"), ERROR)


def compute_body_similarity(
    logs_df: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Compute the similarity of each distinct body in a log to the first body with the same error key."""
    bodies_df = logs_df.groupBy(*LOGGED_ERROR_KEYS, "body").agg(
        *exprs("min(line_no) AS line_no", "count(*) AS occurrences")
    )
    pairs_df = repartition_by_keys(
        with_group_aggregates(
            bodies_df, LOGGED_ERROR_KEYS, "min_by(body, line_no) AS first_body"
        ),
        *GENERATOR_KEYS,
        "line_no",
    )
    return pairs_df.withColumn(
        "similarity", similarity("body", "first_body")
    ).selectExpr(
        *GENERATOR_KEYS,
        "line_no",
        "error_key",
        "occurrences",
        "similarity",
        f"similarity > {threshold}D AS similar",
    )


def merge_summaries(summaries_df: DataFrame, order_by: str = "upload_id") -> DataFrame:
    """Merge summaries per build and error key, summing counts and taking other fields from the first by `order_by`."""
    first_summary_expr = f"min_by(struct({', '.join([*ERROR_DETAIL_COLUMNS, *ERROR_EXAMPLE_COLUMNS])}), {order_by}) AS first"
    merged_df = summaries_df.groupBy(*ERROR).agg(
        *exprs(
            "count(*) AS uploads",
            "try_sum(coalesce(error_count, 0)) AS error_count",
            first_summary_expr,
        )
    )
    detail_columns, example_columns = (
        [f"first.{column}" for column in columns]
        for columns in (ERROR_DETAIL_COLUMNS, ERROR_EXAMPLE_COLUMNS)
    )
    return merged_df.select(
        *ERROR, "uploads", *detail_columns, "error_count", *example_columns
    )


def merge_generator_error_summaries(
    logs_df: DataFrame, uploads_df: DataFrame, combine_examples: bool = False
) -> DataFrame:
    """Merge each build's errors across load generators, ordering logs by generator name and then uploads by ID.

    Examples come from the first summary, as in `merge_summaries`. With `combine_examples`, examples from the other
    summaries are appended unless they are similar to one already selected.
    """
    log_summaries_df = summarize_logs(logs_df).selectExpr(
        "*", "struct(1 AS kind, 0L AS upload_id, lg_id) AS source"
    )
    upload_summaries_df = uploads_df.selectExpr(
        "*", "struct(2 AS kind, upload_id, lg_id) AS source"
    ).drop("upload_id")
    summaries_df = materialize(log_summaries_df.unionByName(upload_summaries_df))
    merged_df = merge_summaries(summaries_df, "source").withColumnRenamed(
        "uploads", "summaries"
    )
    if not combine_examples:
        return merged_df
    combined_df = merged_df.drop(*ERROR_EXAMPLE_COLUMNS).join(
        _merge_examples(summaries_df), ERROR, "left"
    )
    return combined_df.withColumns(
        {column: F.coalesce(column, F.array()) for column in ERROR_EXAMPLE_COLUMNS}
    )


def _merge_examples(summaries_df: DataFrame) -> DataFrame:
    list_keys = [*ERROR, "list"]
    candidates_df = (
        summaries_df.unpivot([*ERROR, "source"], ERROR_EXAMPLE_COLUMNS, "list", "texts")
        .selectExpr(
            *list_keys, "source", "posexplode(array_compact(texts)) AS (place, text)"
        )
        .groupBy(*list_keys, "text")
        .agg(*exprs("struct(min(struct(source, place)) AS position, text) AS offer"))
    )
    examples_df = select_dissimilar(materialize(candidates_df.drop("text")), list_keys)
    return (
        examples_df.groupBy(*ERROR)
        .pivot("list", ERROR_EXAMPLE_COLUMNS)
        .agg(F.first("kept.text"))
    )


def get_top_errors(
    logs_df: DataFrame, uploads_df: DataFrame, runs_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each test's most frequent error keys across all runs, counting both log lines and uploaded summaries."""
    occurrences_df = logs_df.selectExpr(*ERROR, "1L AS occurrences").unionByName(
        uploads_df.selectExpr(*ERROR, "coalesce(error_count, 0) AS occurrences")
    )
    total_expr = "sum(occurrences) AS occurrences"
    build_totals_df = (
        occurrences_df.groupBy(*ERROR).agg(*exprs(total_expr)).join(runs_df, "build_id")
    )
    test_totals_df = build_totals_df.groupBy(*TEST_KEYS, "error_key").agg(
        *exprs(total_expr, "count(*) AS builds", "max(start_time) AS last_seen")
    )
    ranked_df = top_n_per_group(
        test_totals_df, TEST_KEYS, "occurrences DESC, error_key", limit
    )
    return ranked_df.select(
        *TEST_KEYS, "place", "error_key", "occurrences", "builds", "last_seen"
    )


def classify_error_recurrence(errors_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Classify each run's errors as 'new', 'persisting' or 'returned', or as 'gone' since the previous run."""
    numbered_runs_df = number_runs(runs_df, TEST_ENV_KEYS)
    recurrence_keys = [*TEST_ENV_KEYS, "error_key"]
    occurrences_df = (
        errors_df.select(*ERROR)
        .join(numbered_runs_df, "build_id")
        .select(*recurrence_keys, "run_no", "build_id")
    )
    occurrences_df = materialize(
        number_rows(occurrences_df, recurrence_keys, ["run_no"], "sighting_no")
    )

    # Emit two rows per occurrence, for its own run and the next, each with the number of earlier occurrences.
    expanded_df = occurrences_df.selectExpr(
        *recurrence_keys,
        "stack(2, run_no, true, sighting_no - 1, run_no + 1, false, sighting_no) AS (run_no, own, earlier_runs)",
    )
    states_df = expanded_df.groupBy(*recurrence_keys, "run_no").agg(
        *exprs(
            "bool_or(own) AS now",
            "bool_or(NOT own) AS just_before",
            "max(earlier_runs) AS earlier_runs",
        )
    )
    first_seen_df = occurrences_df.filter("sighting_no = 1").selectExpr(
        *recurrence_keys, "build_id AS first_build_id"
    )
    return (
        states_df.join(first_seen_df, recurrence_keys)
        .join(numbered_runs_df, [*TEST_ENV_KEYS, "run_no"])
        .selectExpr(
            *ERROR,
            """CASE WHEN just_before THEN IF(now, 'persisting', 'gone')
                    ELSE IF(earlier_runs > 0, 'returned', 'new') END AS state""",
            "earlier_runs",
            "first_build_id",
        )
    )
