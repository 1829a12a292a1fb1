"""Incremental maintenance of exact result tables from streams. No watermark is used, since it would drop late rows.

Additive metrics use `RunningAggregate`: a native Spark streaming aggregation whose updated rows are upserted.
Percentiles and episodes need more state than a few numbers per result. A `Rollup` pre-aggregates each batch into a
second Parquet table and recomputes only the affected groups. All writes include the batch ID, so replaying a batch
after a restart is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadsift.plans.stages import run_stages
from loadsift.schemas import TABLE_SCHEMAS
from loadsift.scratch import Workspace
from loadsift.sinks.table import Table
from loadsift.sources.tables import Tables

DEFAULT_INTERVAL = "60 seconds"
# Pass as the trigger interval to process all available data, then stop.
AVAILABLE_NOW = None


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch to `process_batch`, resuming from the checkpoint under `folder`."""
    trigger = (
        {"availableNow": True}
        if interval is AVAILABLE_NOW
        else {"processingTime": interval}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


class LiveTable(ABC):
    """A table at `<folder>/live_<name>/results`, incrementally updated from one or more streams."""

    name: str
    sources: Sequence[str]
    """The input tables to stream from, unless other streams with the same columns are provided."""
    key: Sequence[str]
    """The upsert key of the results. If it includes `bucket_end`, the table is partitioned by day."""
    partition_by: Sequence[str] = ()
    arranged: bool = False
    """Whether the results are already clustered into few days per task, so writes can skip the shuffle."""

    def __init__(self, inputs: Tables, folder: str):
        self.inputs = inputs
        self.folder = f"{folder}/live_{self.name}"
        time_column = "bucket_end" if "bucket_end" in self.key else None
        self.results = Table(
            inputs.spark,
            f"{self.folder}/results",
            self.key,
            self.partition_by,
            clock=time_column,
            arranged=self.arranged,
        )

    def prepare(self, stream: DataFrame, /) -> DataFrame:
        """Transform the input streams before they reach `foreachBatch`."""
        return stream

    @abstractmethod
    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the results. Batch IDs must increase; a replayed batch is ignored."""

    @abstractmethod
    def results_of(self, batch: DataFrame) -> DataFrame:
        """Compute the results from `batch` alone, without writing anything."""

    def start(
        self, *streams: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query, resuming from this table's checkpoint if there is one."""
        streams = streams or tuple(map(self.inputs.stream, self.sources))
        return start_foreach_batch(
            self.prepare(*streams), self.add, self.folder, interval
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the results."""
        self.start(*streams, interval=AVAILABLE_NOW).awaitTermination()
        if self.results.exists():
            return self.results.read()
        empty_inputs = [
            self.inputs.spark.createDataFrame([], TABLE_SCHEMAS[source])
            for source in self.sources
        ]
        return self.results_of(self.prepare(*empty_inputs))


class RunningAggregate(LiveTable):
    """A live table backed by a streaming aggregation in `prepare`. Each batch has the new totals of updated groups."""

    def results_of(self, batch: DataFrame) -> DataFrame:
        return batch

    def add(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch even if it is already committed: Spark's state only advances once it is fully consumed.
        with Workspace(self.inputs.spark) as workspace:
            self.results.replace(
                self.results_of(workspace.save(batch)), batch_id=batch_id
            )


class Rollup(LiveTable):
    """A live table computed from the partial aggregates stored in `<folder>/live_<name>/partials`."""

    scope: Sequence[str]
    """The grouping columns of the partials, including `build_id`. Each group is recomputed as a unit."""
    clock: str | None = None
    """An optional timestamp column in `scope`, used to prune partials outside a batch's time range."""
    retracts: bool = False
    """Whether new rows can retract an existing result. If so, `key` must equal `scope`."""

    def __init__(self, inputs: Tables, folder: str):
        super().__init__(inputs, folder)
        self.partials = Table(
            inputs.spark, f"{self.folder}/partials", self.scope, clock=self.clock
        )

    @abstractmethod
    def condense(self, batch: DataFrame) -> DataFrame:
        """Compute the partial aggregates of a batch."""

    @abstractmethod
    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge a batch's partials (flagged `fresh`) with those stored for the same groups, as if from one batch."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Compute the final results for each group in the merged partials."""

    def results_of(self, batch: DataFrame) -> DataFrame:
        return self.combine(self.condense(batch))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        if not (self.partials.exists() and self.results.exists()):
            initial_writes = {
                "partials": lambda: self.partials.append(
                    self.condense(batch), batch_id
                ),
                "results": lambda: self.results.append(
                    self.results_of(batch), batch_id
                ),
            }
            run_stages(self.inputs.spark, initial_writes)
        if self.results.has_batch(batch_id):
            return
        with Workspace(self.inputs.spark) as workspace:
            new_partials = workspace.save(
                self.condense(batch).withColumn("fresh", F.lit(True))
            )
            affected_keys = new_partials.select(*self.scope).distinct()
            partials = self.partials.matching(affected_keys)
            if not self.partials.has_batch(batch_id):
                partials = workspace.save(
                    self.merge(
                        new_partials.unionByName(
                            partials.withColumn("fresh", F.lit(False))
                        )
                    )
                )
                self.partials.replace(partials, batch_id=batch_id)
            self.results.replace(
                self.combine(partials),
                affected_keys if self.retracts else None,
                batch_id,
            )
