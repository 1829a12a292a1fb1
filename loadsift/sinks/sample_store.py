"""Storage for raw request and user samples."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsift.functions.sql import literal
from loadsift.functions.text import safe_file_name
from loadsift.operators.skew import broadcast_if_small
from loadsift.plans.stages import run_stages
from loadsift.scratch import materialize
from loadsift.sinks.table import Table, sorted_by
from loadsift.sources.tables import Tables

SOURCE_TABLES = {"requests": "request_samples", "users": "user_samples"}
# Output subfolder where jobs keep a copy of the input samples, so that purging never modifies the input.
SAMPLE_COPIES = "sample_copies"


class SampleStore:
    """The 'requests' and 'users' sample tables, stored in files sorted by build and timestamp.

    Each build has its own partition, except for bulk-loaded builds, which share a few partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        layout = sorted_by("part", "build_id", "ts")
        self.tables = {
            source: Table(
                spark,
                f"{path}/{source}",
                ["build_id"],
                layout=layout,
                folder_per_key=True,
            )
            for source in SOURCE_TABLES
        }
        self._purged = {
            source: Table(spark, f"{path}/purged_{source}", ["build_id"])
            for source in SOURCE_TABLES
        }

    @classmethod
    def copy_of(cls, tables: Tables, path: str) -> SampleStore:
        """Open the store at `path` and copy in each input build that hasn't already been stored or purged."""
        store = cls(tables.spark, path)

        def copy_new_builds(source: str) -> None:
            table = store.tables[source]
            samples = tables[SOURCE_TABLES[source]]
            if table.exists():
                existing_partitions = tables.spark.createDataFrame(
                    [(part,) for part in table.parts()], "part string"
                )
                samples = samples.join(
                    existing_partitions,
                    F.expr(f"part = {safe_file_name(table.key)}"),
                    "left_anti",
                )
                for existing_table in filter(
                    Table.exists, (table, store._purged[source])
                ):
                    known_builds = broadcast_if_small(
                        existing_table.read().selectExpr("build_id AS held").distinct()
                    )
                    samples = samples.join(
                        known_builds, F.expr("build_id <=> held"), "left_anti"
                    )
                if samples.isEmpty():
                    return
            table.append(samples)

        run_stages(
            tables.spark,
            {source: partial(copy_new_builds, source) for source in SOURCE_TABLES},
        )
        return store

    def delete(self, source: str, builds: DataFrame) -> None:
        """Delete the samples of `builds`. Stored builds are tombstoned first so that `copy_of` never restores them."""
        table = self.tables[source]
        if table.exists():
            stored_builds = (
                table.read(table.parts_of(builds)).select("build_id").distinct()
            )
            builds_to_delete = materialize(
                stored_builds.intersect(builds.select("build_id"))
            )
            if not builds_to_delete.isEmpty():
                self._purged[source].add_missing(builds_to_delete)
                table.delete(builds_to_delete)

    def read(
        self,
        source: str,
        *,
        after: datetime | None = None,
        until: datetime | None = None,
        **filters: str,
    ) -> DataFrame:
        """Read the samples with `after < ts <= until` that match the equality filters, such as `build_id="..."`.

        A `build_id` filter prunes to that build's own and shared partitions. All predicates are pushed down to Parquet.
        """
        table, partitions = self.tables[source], None
        if "build_id" in filters:
            partitions = table.parts_of(
                table.spark.sql(f"SELECT {literal(filters['build_id'])} AS build_id")
            )
        samples = table.read(partitions)
        if after is not None:
            samples = samples.filter(F.col("ts") > after)
        if until is not None:
            samples = samples.filter(F.col("ts") <= until)
        for column, value in filters.items():
            samples = samples.filter(F.col(column) == value)
        return samples
