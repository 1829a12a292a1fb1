"""Greedy selection of mutually dissimilar texts, for groups of any size.

The greedy algorithm is inherently sequential: scan a group in order and select each text that is not similar to any
already selected. This module distributes it over multiple passes. In each pass, one task deduplicates the group's next
`batch_size` texts. All remaining texts are then compared with the selected ones in parallel, and near-duplicates are
dropped. The result is identical to the sequential one. Error pages come from few templates, so one or two passes are
usually enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from loadsift.functions.similarity import (
    SIMILARITY_THRESHOLD,
    dissimilar_indices,
    dissimilar_to_all,
)
from loadsift.functions.sql import exprs
from loadsift.operators.ranking import repartition_by_keys, top_n_per_group
from loadsift.operators.skew import join_skewed_groups
from loadsift.scratch import Workspace, materialize

BATCH_SIZE = 500
CHUNK_SIZE = 100


def select_dissimilar(
    candidates_df: DataFrame,
    keys: Sequence[str],
    threshold: float = SIMILARITY_THRESHOLD,
    limit: int | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return one row per group with an ordered array `kept` of dissimilar candidates, capped at `limit` if given.

    `candidates_df` must contain the keys and an `offer` struct. The struct's first field, `position`, is a sort key
    unique within the group, `text` is the value to compare, and other fields are passed through. The input is read
    twice, so it should be materialized.
    """
    pending_df = candidates_df.selectExpr(*keys, "offer", "0 AS taken")
    pass_results = []
    with Workspace(candidates_df.sparkSession) as workspace:
        while True:
            processed_df = materialize(
                _process_next_batch(pending_df, keys, threshold, limit, batch_size)
            )
            pass_results.append(processed_df.select(*keys, "kept"))
            unfinished_df = processed_df.filter(
                "batch_was_full"
                if limit is None
                else f"batch_was_full AND taken < {limit}"
            )
            if unfinished_df.isEmpty():
                break
            # Avoid a checkpoint here: it propagates the size estimate, which grows so fast that query planning stalls.
            pending_df = workspace.save(
                _filter_dissimilar_candidates(
                    pending_df, unfinished_df, keys, threshold
                )
            )
    if len(pass_results) == 1:
        return pass_results[0]
    selected_expr = "sort_array(flatten(collect_list(kept)))"
    selected_expr = (
        selected_expr if limit is None else f"slice({selected_expr}, 1, {limit})"
    )
    return (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy(*keys)
        .agg(*exprs(f"{selected_expr} AS kept"))
    )


def deduplicate_selected(
    selected_df: DataFrame,
    keys: Sequence[str],
    stages: Mapping[str, str],
    threshold: float,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Apply `deduplicate_in_stages` to the output of `select_dissimilar`.

    Arrays longer than `batch_size` are exploded at each stage to distribute the work.
    """
    exceeds_batch_size = f"size(kept) > {batch_size}"
    small_groups_df = deduplicate_in_stages(
        repartition_by_keys(selected_df.filter(f"NOT {exceeds_batch_size}"), *keys),
        "kept",
        stages,
        threshold,
    )
    large_groups_df = selected_df.filter(exceeds_batch_size)
    input_column = "kept"
    if large_groups_df.isEmpty():
        return small_groups_df
    for output_column, field in stages.items():
        items_df = large_groups_df.selectExpr(*keys, f"explode({input_column}) AS item")
        candidates_df = items_df.selectExpr(
            *keys,
            f"struct(item.position AS position, item.{field} AS text, item) AS offer",
        )
        deduplicated_df = select_dissimilar(
            materialize(candidates_df), keys, threshold, batch_size=batch_size
        )
        large_groups_df = large_groups_df.join(
            deduplicated_df.selectExpr(*keys, f"kept.item AS {output_column}"),
            list(keys),
        )
        input_column = output_column
    return small_groups_df.unionByName(large_groups_df)


def deduplicate_in_stages(
    df: DataFrame,
    array_column: str,
    stages: Mapping[str, str],
    threshold: float = SIMILARITY_THRESHOLD,
    limit: int | None = None,
) -> DataFrame:
    """Remove near-duplicates from `array_column` in stages, adding one column per stage.

    `stages` maps each output column to the struct field to compare. Each stage filters the previous stage's output,
    keeping an element only if its field is not similar to that of any element the stage has already kept.
    """
    fields_expr = (
        f"array({', '.join(f'{array_column}.{field}' for field in stages.values())})"
    )
    stage_exprs = [
        f"transform(_places[{stage}], place -> {array_column}[place]) AS {output_column}"
        for stage, output_column in enumerate(stages)
    ]
    indexed_df = df.withColumn(
        "_places", dissimilar_indices(fields_expr, threshold, limit)
    )
    return indexed_df.selectExpr(*df.columns, *stage_exprs)


def _filter_dissimilar_candidates(
    pending_df: DataFrame,
    processed_df: DataFrame,
    keys: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return the candidates after the processed batch that are not similar to any text selected from it.

    Candidates are hashed into chunks of about `CHUNK_SIZE`, so the selected texts are shuffled once per chunk rather
    than once per candidate.
    """
    remaining_df = pending_df.join(
        processed_df.select(*keys, "settled_up_to"), list(keys)
    ).filter("offer.position > settled_up_to")
    group_sizes_df = remaining_df.groupBy(*keys).agg(*exprs("count(*) AS offers"))
    chunks_df = (
        join_skewed_groups(remaining_df, group_sizes_df, keys, "offers")
        .groupBy(
            *exprs(
                *keys,
                f"pmod(xxhash64(offer.position), offers DIV {CHUNK_SIZE} + 1) AS lot",
            )
        )
        .agg(*exprs("collect_list(offer) AS batch"))
        .join(
            processed_df.selectExpr(*keys, "taken", "kept.text AS models"), list(keys)
        )
    )
    flagged_df = repartition_by_keys(chunks_df, *keys, "lot").withColumn(
        "news", dissimilar_to_all("batch.text", "models", threshold)
    )
    return flagged_df.selectExpr(
        *keys, "explode(filter(batch, (offer, place) -> news[place])) AS offer", "taken"
    )


def _process_next_batch(
    pending_df: DataFrame,
    keys: Sequence[str],
    threshold: float,
    limit: int | None,
    batch_size: int,
) -> DataFrame:
    batches_df = (
        top_n_per_group(pending_df, keys, "offer.position", batch_size)
        .groupBy(*keys)
        .agg(*exprs("sort_array(collect_list(offer)) AS batch", "max(taken) AS taken"))
    )
    return deduplicate_in_stages(
        repartition_by_keys(batches_df, *keys),
        "batch",
        {"kept": "text"},
        threshold,
        limit,
    ).selectExpr(
        *keys,
        "kept",
        "taken + size(kept) AS taken",
        "element_at(batch, -1).position AS settled_up_to",
        f"size(batch) = {batch_size} AS batch_was_full",
    )
