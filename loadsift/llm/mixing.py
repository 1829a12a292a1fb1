"""Mix data sources to target weights using hierarchical token budgets.

The token budget is allocated top-down through a hierarchy, such as domain, language and source. Each node splits its
budget among its children by weight. Budget that exceeds a child's capacity is redistributed to its siblings, and moves
to other branches only when all siblings are exhausted. Each leaf then samples its documents in seeded shuffle order,
epoch by epoch, until its budget is met. The document text is never sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.functions.sql import exprs, literal
from loadsift.llm.batches import add_columns, as_bytes
from loadsift.operators.ranking import over_clause
from loadsift.operators.skew import join_skewed_groups
from loadsift.scratch import Workspace, materialize

UNKNOWN = "unknown"
DOCUMENTS_PER_RANGE = 1024

_CUMULATIVE_FRAME = "UNBOUNDED PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that identifies its nodes, and their weights relative to their siblings.

    Keys of `weights` are node names or full paths from the root; paths take precedence. Weights are rounded to six
    decimal places.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0


@dataclass(frozen=True)
class MixtureConfig:
    """Data mixture settings. The budget is `total_tokens` if set, otherwise `corpus_share` of the corpus's tokens."""

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight
            for level in self.levels
            for weight in (level.default_weight, *level.weights.values())
        ]
        if (
            not self.levels
            or min(self.total_tokens or 0, self.corpus_share, self.max_epochs, *weights)
            < 0
        ):
            raise ValueError(
                "A recipe needs a level, and none of its weights and amounts may be negative"
            )

    @property
    def path(self) -> list[str]:
        """The internal column name for each level."""
        return [f"node_{depth}" for depth in range(len(self.levels))]


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_column: str | None = None,
) -> DataFrame:
    """Return the sampled documents with all their columns, one row per 0-based `epoch` in which they are sampled.

    `n_tokens` comes from `tokens_column` if given, and is otherwise the number of words split on ASCII whitespace.
    `shuffle_key` orders a leaf's documents within an epoch. The document that exhausts a leaf's budget is not
    truncated; `tokens_used` is the number of its tokens that fit the budget. If all leaves reach `max_epochs`, the
    result falls short of the budget.

    Null node names become `unknown`. Documents with no tokens and nodes with weight 0 are never sampled. Rows with a
    duplicate or null id are counted individually but sampled together, which can exceed a budget. Existing columns
    with the same names as the added ones are overwritten. Empty input returns an empty result.
    """
    rows = _with_token_counts(documents, config, id_column, text_column, tokens_column)
    with Workspace(documents.sparkSession) as workspace:
        token_counts = workspace.save(rows.drop("document"))
        budgets = workspace.save(
            _allocate_budgets(
                workspace.save(_aggregate_leaves(token_counts, config)), config
            )
        )
        sampling_plan = budgets.join(
            workspace.save(_compute_cutoffs(token_counts, budgets, config)),
            config.path,
            "left",
        )
        rows_with_plan = join_skewed_groups(
            rows, sampling_plan.filter("budget > 0"), config.path, "documents"
        )

    epoch_count = (
        f"full_epochs + IF({_shuffle_key(config, 'full_epochs')} <= cutoff, 1, 0)"
    )
    is_at_cutoff = "epoch = full_epochs AND shuffle_key = cutoff"
    return (
        rows_with_plan.filter(f"{epoch_count} > 0")
        .selectExpr("*", f"explode(sequence(0, {epoch_count} - 1)) AS epoch")
        .selectExpr("*", f"{_shuffle_key(config, 'epoch')} AS shuffle_key")
        .selectExpr(
            "document.*",
            "epoch",
            "shuffle_key",
            "n_tokens",
            f"IF({is_at_cutoff}, least(n_tokens, last_tokens), n_tokens) AS tokens_used",
        )
    )


def compute_leaf_budgets(
    documents: DataFrame,
    config: MixtureConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_column: str | None = None,
) -> DataFrame:
    """Return each leaf's path, its `documents` and `tokens` counts, and the `budget` `mix_sources` would allocate."""
    rows = _with_token_counts(documents, config, id_column, text_column, tokens_column)
    level_columns = [
        F.col(node).alias(level.column)
        for node, level in zip(config.path, config.levels)
    ]
    return _allocate_budgets(
        materialize(_aggregate_leaves(rows, config)), config
    ).select(*level_columns, "documents", "tokens", "budget")


def _with_token_counts(
    documents: DataFrame,
    config: MixtureConfig,
    id_column: str,
    text_column: str,
    tokens_column: str | None,
) -> DataFrame:
    """Return each `document` struct with its `id`, path and `n_tokens`, dropping documents with no tokens."""
    path_columns = [
        F.coalesce(F.col(level.column).cast("string"), F.lit(UNKNOWN))
        for level in config.levels
    ]
    document = F.struct(
        documents.drop("epoch", "shuffle_key", "n_tokens", "tokens_used")["*"]
    )
    count_source = (
        F.col(tokens_column).cast("long") if tokens_column else F.col(text_column)
    )
    rows = documents.select(document, id_column, count_source, *path_columns).toDF(
        "document", "id", "n_tokens", *config.path
    )
    with_counts = (
        rows
        if tokens_column
        else add_columns(rows, ["n_tokens"], "n_tokens long", _count_words)
    )
    return with_counts.filter("n_tokens > 0")


def _count_words(texts: pa.Array) -> Iterable:
    texts = as_bytes(texts)
    byte_values = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    is_space = (byte_values == ord(" ")) | (byte_values - ord("\t") < 5)
    word_ends = np.flatnonzero(is_space[1:] > is_space[:-1])
    return [
        np.diff(
            np.searchsorted(
                word_ends, np.cumsum([0, *(len(text) + 1 for text in texts)])
            )
        )
    ]


def _aggregate_leaves(rows: DataFrame, config: MixtureConfig) -> DataFrame:
    return rows.groupBy(*config.path).agg(
        *exprs("count(*) AS documents", "sum(n_tokens) AS tokens")
    )


def _allocate_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each leaf's token `budget`, also split into `full_epochs` and the remaining tokens (`rest`)."""
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = int(
            config.corpus_share
            * leaves.selectExpr("coalesce(sum(tokens), 0)").first()[0]
        )
    weights = [_weight_expr(config, depth) for depth in range(len(config.levels))]
    eligible_leaves = leaves.filter(" AND ".join(f"{weight} > 0" for weight in weights))

    budgets = None
    for depth, weight in enumerate(weights):
        parent_path = config.path[:depth]
        path = config.path[: depth + 1]
        nodes = eligible_leaves.groupBy(*path).agg(
            *exprs(f"sum(floor(tokens * {float(config.max_epochs)}D)) AS capacity")
        )
        nodes = (
            nodes.join(budgets, parent_path)
            if depth
            else nodes.selectExpr("*", f"{int(total_budget)}L AS budget")
        )
        budgets = _allocate_to_children(
            nodes.selectExpr("*", f"{weight} AS weight"), path
        )
    return (
        leaves.join(budgets, config.path, "left")
        .fillna(0, ["budget"])
        .selectExpr("*", "budget DIV tokens AS full_epochs", "budget % tokens AS rest")
    )


def _weight_expr(config: MixtureConfig, depth: int) -> str:
    """Build the SQL expression for a node's weight in millionths, cast to decimal so that allocation is exact."""
    level = config.levels[depth]
    cases = ["WHEN false THEN 0"]
    for key, weight in sorted(
        level.weights.items(), key=lambda entry: isinstance(entry[0], str)
    ):
        column_values = (
            [(config.path[depth], key)]
            if isinstance(key, str)
            else zip(config.path[: depth + 1], key, strict=True)
        )
        condition = " AND ".join(
            f"{column} = {literal(value)}" for column, value in column_values
        )
        cases.append(f"WHEN {condition} THEN {round(weight * 10**6)}")
    return f"CAST(CASE {' '.join(cases)} ELSE {round(level.default_weight * 10**6)} END AS DECIMAL(20))"


def _allocate_to_children(nodes: DataFrame, path: list[str]) -> DataFrame:
    """Replace the parent's `budget` with each child's allocation, using weighted water-filling.

    Siblings are exhausted in order of capacity per unit of weight. Exhausted nodes get their full capacity, and the
    others split the remainder by weight. Rounding the cumulative sum ensures that the allocations add up exactly.
    """
    parent_path = path[:-1]
    order_by = f"capacity / double(weight), {path[-1]}"
    cumulative_window = over_clause(parent_path, order_by, _CUMULATIVE_FRAME)
    remaining_budget = f"(budget - sum(capacity) {cumulative_window} + capacity)"
    remaining_weight = f"(sum(weight) {over_clause(parent_path)} - sum(weight) {cumulative_window} + weight)"
    return (
        nodes.selectExpr(
            "*",
            f"capacity * {remaining_weight} <= {remaining_budget} * weight AS runs_dry",
        )
        .selectExpr(
            "*",
            f"budget - sum(IF(runs_dry, capacity, 0)) {over_clause(parent_path)} AS spare",
            f"sum(IF(runs_dry, 0, weight)) {over_clause(parent_path)} AS all_weight",
            f"sum(IF(runs_dry, 0, weight)) {cumulative_window} AS weight_so_far",
        )
        .selectExpr(
            *path,
            "IF(runs_dry, capacity, "
            "spare * weight_so_far DIV all_weight - spare * (weight_so_far - weight) DIV all_weight) AS budget",
        )
    )


def _compute_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Find the shuffle key that ends each leaf's partial epoch (`cutoff`) and the tokens used at it (`last_tokens`).

    Tokens are first aggregated by key range, and only the range that exhausts the budget is sorted. This avoids
    sorting an entire skewed leaf, such as one that holds a third of the corpus.
    """
    keyed_rows = (
        join_skewed_groups(
            token_counts, budgets.filter("rest > 0"), config.path, "documents"
        )
        .selectExpr("*", f"{_shuffle_key(config, 'full_epochs')} AS key")
        .selectExpr(
            "*",
            f"key DIV ({2**63 - 1} DIV ceil(documents / {DOCUMENTS_PER_RANGE})) AS key_range",
        )
    )
    boundary_ranges = _find_budget_boundary(keyed_rows, config.path, "key_range")
    boundary_rows = join_skewed_groups(
        keyed_rows.drop("rest"), boundary_ranges, [*config.path, "key_range"], "size"
    )
    boundary_keys = _find_budget_boundary(boundary_rows, config.path, "key")
    return boundary_keys.selectExpr(
        *config.path, "key AS cutoff", "rest AS last_tokens"
    )


def _find_budget_boundary(
    rows: DataFrame, path: list[str], order_column: str
) -> DataFrame:
    """Find the `order_column` value that exhausts each leaf's `rest` budget, and the budget remaining before it."""
    totals = rows.groupBy(*path, "rest", order_column).agg(
        *exprs("sum(n_tokens) AS tokens", "count(*) AS size")
    )
    remaining_budget = f"rest - sum(tokens) {over_clause(path, order_column, _CUMULATIVE_FRAME)} + tokens"
    boundaries = totals.selectExpr("*", f"{remaining_budget} AS still_left").filter(
        "still_left BETWEEN 1 AND tokens"
    )
    return boundaries.selectExpr(*path, order_column, "size", "still_left AS rest")


def _shuffle_key(config: MixtureConfig, epoch_expr: str) -> str:
    return f"shiftrightunsigned(xxhash64({int(config.seed)}L, {epoch_expr}, id), 1)"
