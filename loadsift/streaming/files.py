"""Streaming metrics from the files that load generators are still writing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.sql import exprs
from loadsift.operators import result_files
from loadsift.operators.gates import FIXED_LIMITS, Limits
from loadsift.schemas import ERROR
from loadsift.sinks.table import Table
from loadsift.sources import jtl
from loadsift.sources.error_logs import parse_error_logs
from loadsift.sources.tables import Tables
from loadsift.streaming.incremental import Rollup, RunningAggregate

_EXAMPLE_COLUMNS = ["request_name", "response_code", "url", "message"]


class ErrorCounts(RunningAggregate):
    """Count errors per build and error key, keeping each key's earliest line as an example."""

    name = "error_counts"
    sources = ("error_log_lines",)
    key = ERROR

    def prepare(self, lines: DataFrame, /) -> DataFrame:
        example_expr = (
            f"min(struct(line_no, lg_id, {', '.join(_EXAMPLE_COLUMNS)})) AS example"
        )
        agg_exprs = exprs(
            "count(*) AS error_count",
            "bigint(size(collect_set(lg_id))) AS generators",
            example_expr,
        )
        return parse_error_logs(lines).groupBy(*ERROR).agg(*agg_exprs)

    def results_of(self, batch: DataFrame) -> DataFrame:
        return batch.select(
            *ERROR,
            "error_count",
            "generators",
            *(f"example.{column}" for column in _EXAMPLE_COLUMNS),
        )


class LabelMetrics(Rollup):
    """Compute pass/fail counts, p95 and threshold status per build and label. Unparsed lines are quarantined."""

    name = "label_figures"
    sources = ("jtl_lines",)
    key = scope = ("build_id", "request_name")

    def __init__(self, inputs: Tables, folder: str, limits: Limits = FIXED_LIMITS):
        super().__init__(inputs, folder)
        self.limits = limits
        self.unparsed = Table(inputs.spark, f"{self.folder}/unparsed_lines")

    def prepare(self, lines: DataFrame, /) -> DataFrame:
        required_columns = ["line_no", "kind", "response_time", "ok", "unparsed_text"]
        return jtl.parse_results(lines).select(
            *result_files.FILE_LABEL_KEYS, *required_columns
        )

    def add(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.unparsed.append(jtl.get_unparsed_lines(batch), batch_id)
            super().add(batch, batch_id)
        finally:
            batch.unpersist()

    def condense(self, batch: DataFrame) -> DataFrame:
        return result_files.count_by_label(batch, self.scope)

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.scope, "value").agg(
            *exprs("sum(n) AS n", "sum(ok) AS ok")
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        label_metrics = result_files.summarize_labels(partials, self.scope)
        return label_metrics.selectExpr(
            "*",
            f"IF(pct95 > {self.limits.response_time}, 'FAILED', 'PASSED') AS status",
        )
