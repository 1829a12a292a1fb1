"""Output tables stored as plain Parquet or JSON directories, where any reader sees one current copy of each row.

New rows are appended as new files. Upserts are copy-on-write: only files containing the affected keys are rewritten. A
marker file next to the data records the table's schema and the last committed batch.
"""

from __future__ import annotations

import json
import math
import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadsift.filesystem import Folder
from loadsift.functions.sql import literals
from loadsift.functions.text import safe_file_name
from loadsift.functions.times import utc_day
from loadsift.operators.skew import (
    broadcast_if_small,
    salt_buckets_per_key,
    prefilter_builds,
    estimate_num_partitions,
)
from loadsift.sinks.staging import StagingArea, finish_publishing

# Each file costs as much as thousands of rows, so writes with more keys than this hash them into this many partitions.
KEY_FOLDERS = 64

_MOST_PROBED_FOLDERS = 1000
_COMPLETION_MARKER = "_COMPLETE"
_JSON_OPTIONS = {"maxStringLen": "2147483647", "mode": "FAILFAST"}
_DEFINITION_FIELDS = (
    "key",
    "partition_by",
    "file_format",
    "options",
    "clock",
    "folder_per_key",
)


@dataclass
class Table:
    """A table stored at `path`. The `key` need not be unique; rows sharing a key are replaced or deleted together.

    Writes with a `batch_id` are idempotent: they are skipped if that batch is already committed.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    layout: Callable[[DataFrame], DataFrame] | None = None
    """A transformation applied just before writing, such as a sort."""
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    clock: str | None = None
    """A timestamp column in the key. Partitions the table by UTC day (`part=<day>`), so updates prune other days."""
    folder_per_key: bool = False
    """Whether to partition by key (`part=<key>`), so that a key can be deleted without reading other keys' rows.

    A write with more than `KEY_FOLDERS` keys hashes them into shared partitions instead.
    """
    arranged: bool = False
    """Whether incoming rows are already clustered into few output partitions per task, so writes skip the shuffle."""

    @classmethod
    def of_json(
        cls,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        keep_nulls: bool = False,
    ) -> Table:
        """Define a JSON Lines table for records consumed by a downstream system."""
        options = {**_JSON_OPTIONS, "ignoreNullFields": str(not keep_nulls)}
        return cls(spark, path, key, file_format="json", options=options)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table with the key, partitioning and format it was written with."""
        return cls(spark, path, **cls(spark, path)._marker()["definition"])

    def exists(self) -> bool:
        """Return whether the table exists. Like the write methods, this first completes any interrupted commit."""
        finish_publishing(self.spark, self.path)
        return Folder(self.spark, self.path).has(_COMPLETION_MARKER)

    def has_batch(self, batch_id: int) -> bool:
        return self.exists() and batch_id <= self._marker()["last_batch"]

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given `part=` partitions. The table must be read again after any write."""
        return self._scan(
            self.path, None if parts is None else self._existing(parts)
        ).drop(*self._part)

    def parts(self) -> list[str]:
        """List the `part=` partition values, including partitions whose rows have all been deleted."""
        names = Folder(self.spark, self.path).names()
        return [
            name.removeprefix("part=") for name in names if name.startswith("part=")
        ]

    def parts_of(self, keys: DataFrame) -> list[str]:
        """List the per-key and shared `part=` partitions that may contain these keys in a `folder_per_key` table."""
        parts_df = keys.selectExpr(
            f"explode(array({self._part['part']}, {self._shared_part})) AS part"
        )
        candidates = parts_df.distinct().take(_MOST_PROBED_FOLDERS + 1)
        if len(candidates) > _MOST_PROBED_FOLDERS:
            candidates = (
                parts_df.filter(f"part IN ({literals(['', *self.parts()])})")
                .distinct()
                .collect()
            )
        return [part for (part,) in candidates]

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the table rows that match any of these keys."""
        rows = self._near(keys).drop("_file", *self._part)
        return rows.join(keys, list(self.key), "left_semi").select(rows.columns)

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the input rows whose key is not in the table."""
        if not self.exists():
            return rows
        return rows.join(
            self.read().select(*self.key), list(self.key), "left_anti"
        ).select(rows.columns)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> Table:
        """Append rows without checking for existing keys."""
        return self._change(rows, batch_id)

    def add_missing(self, rows: DataFrame) -> Table:
        """Insert only the rows whose key is not yet in the table."""
        return self.append(self.missing(rows))

    def replace(
        self,
        rows: DataFrame,
        cleared: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> Table:
        """Upsert `rows`, replacing all rows with the same keys. Also delete existing rows for the keys in `cleared`."""

        def stage_deletes(staging: StagingArea) -> list[str]:
            keys = self._scan(f"{staging.path}/new", schema=rows.schema).select(
                *self.key
            )
            return self._stage_without(
                keys if cleared is None else keys.union(cleared.select(*self.key)),
                staging,
            )

        return self._change(rows, batch_id, stage_deletes)

    def delete(self, keys: DataFrame) -> Table:
        """Delete all rows that match these keys."""
        if self.exists():
            with StagingArea(self.spark, self.path) as staging:
                if stale_files := self._stage_without(keys.select(*self.key), staging):
                    staging.publish(self._targets(staging, stale_files))
        return self

    def rewrite(self, rows: DataFrame) -> Table:
        """Overwrite the entire table with `rows`."""
        return self._change(
            rows, None, lambda _: self._files_of(self._scan(self.path, with_file=True))
        )

    @property
    def _part(self) -> dict[str, str]:
        """The top-level `part` partition column mapped to its SQL expression; empty if the table has none."""
        if self.folder_per_key:
            return {"part": safe_file_name(self.key)}
        return {"part": f"string({utc_day(self.clock)})"} if self.clock else {}

    @property
    def _shared_number(self) -> str:
        key_strings = ", ".join(f"string({column})" for column in self.key)
        return f"int(pmod(xxhash64({key_strings}), {KEY_FOLDERS}))"

    @property
    def _shared_part(self) -> str:
        """SQL for a shared partition name, distinct from any per-key name. The number leads for faster prefix sorts."""
        return f"concat({self._shared_number}, '~shared')"

    def _change(
        self,
        rows: DataFrame,
        batch_id: int | None,
        stage_deletes: Callable[[StagingArea], list[str]] | None = None,
    ) -> Table:
        """Stage and commit `rows`. `stage_deletes` returns the files to replace and stages their retained rows."""
        existed = self.exists()
        last_batch = self._marker()["last_batch"] if existed else -1
        if batch_id is not None and batch_id <= last_batch:
            return self
        if not existed and any(
            name[0] not in "_." for name in Folder(self.spark, self.path).names()
        ):
            raise FileExistsError(
                f"{self.path} holds files that aren't a table of this library"
            )
        marker = {
            "schema": rows.schema.jsonValue(),
            "last_batch": last_batch if batch_id is None else batch_id,
            "definition": {name: getattr(self, name) for name in _DEFINITION_FIELDS},
        }
        with StagingArea(self.spark, self.path) as staging:
            key_counts = (
                staging.save(rows.groupBy(*self.key).count())
                if self.folder_per_key
                else None
            )
            if key_counts is not None and key_counts.count() > KEY_FOLDERS:
                self._save(
                    self._into_shared_folders(rows, key_counts), f"{staging.path}/new"
                )
            else:
                self._write(rows, f"{staging.path}/new", self.arranged)
            stale_files = stage_deletes(staging) if existed and stage_deletes else []
            staging.files.create(_COMPLETION_MARKER, json.dumps(marker).encode())
            staging.publish(
                {
                    **self._targets(staging, stale_files),
                    _COMPLETION_MARKER: _COMPLETION_MARKER,
                }
            )
        return self

    def _stage_without(self, keys: DataFrame, staging: StagingArea) -> list[str]:
        """Return the files that contain any of these keys, and stage their non-matching rows."""
        keys = staging.save(keys.distinct())
        if self.folder_per_key:
            return self._stage_folders_without(keys, staging)
        stale_files = self._files_of(
            self._near(keys).join(keys, list(self.key), "left_semi")
        )
        if stale_files:
            rows = self._scan(self.path, stale_files).drop(*self._part)
            self._write(
                rows.join(keys, list(self.key), "left_anti").select(rows.columns),
                f"{staging.path}/kept",
            )
        return stale_files

    def _stage_folders_without(
        self, keys: DataFrame, staging: StagingArea
    ) -> list[str]:
        """Implement `_stage_without` for `folder_per_key` tables, where only shared files can have rows to retain."""
        delete_keys = keys.selectExpr(
            *(f"{column} AS _gone_{column}" for column in self.key), "true AS _gone"
        )
        join_cond = F.expr(
            " AND ".join(f"{column} <=> _gone_{column}" for column in self.key)
        )
        file_keys = staging.save(
            self._near(keys)
            .groupBy("_file", *self.key)
            .count()
            .join(delete_keys, join_cond, "left")
        )
        file_stats = file_keys.groupBy("_file").agg(
            F.count("_gone").alias("gone"), F.count("*").alias("held")
        )
        stale_files = dict(
            file_stats.filter("gone > 0").selectExpr("_file", "held > gone").collect()
        )
        if to_rewrite := [
            name for name, has_retained_rows in stale_files.items() if has_retained_rows
        ]:
            retained_rows = (
                self._scan(self.path, to_rewrite)
                .drop(*self._part)
                .join(broadcast_if_small(delete_keys), join_cond, "left_anti")
            )
            retained_keys = file_keys.filter(
                f"_gone IS NULL AND _file IN ({literals(to_rewrite)})"
            )
            key_counts = retained_keys.groupBy(*self.key).agg(
                F.sum("count").alias("count")
            )
            self._save(
                self._into_shared_folders(retained_rows, key_counts),
                f"{staging.path}/kept",
            )
        return sorted(stale_files)

    def _near(self, keys: DataFrame) -> DataFrame:
        """Return candidate rows for `keys`, with their `_file`, pruned by partition and Parquet statistics."""
        if not self._part:
            rows = self._scan(self.path, with_file=True)
        elif self.folder_per_key:
            return self._scan(
                self.path, self._existing(self.parts_of(keys)), with_file=True
            )
        else:
            micros = F.unix_micros(self.clock)
            part_ranges = (
                keys.groupBy(F.expr(self._part["part"]))
                .agg(F.min(micros), F.max(micros))
                .collect()
            )
            rows = self._scan(
                self.path,
                self._existing([part for part, _, _ in part_ranges]),
                with_file=True,
            )
            if part_ranges:
                bounds = min(min_ts for _, min_ts, _ in part_ranges), max(
                    max_ts for _, _, max_ts in part_ranges
                )
                rows = rows.filter(
                    F.col(self.clock).between(
                        *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
                    )
                )
        return prefilter_builds(rows, keys) if "build_id" in self.key else rows

    def _targets(
        self, staging: StagingArea, stale_files: Sequence[str]
    ) -> dict[str, str]:
        """Map staged paths to target paths. Each stale file is overwritten by a staged file or an empty one."""
        table_dir = Folder(self.spark, self.path)
        reusable_paths = defaultdict(list)
        for name in stale_files:
            reusable_paths[posixpath.dirname(name)].append(name)

        def assign_targets(
            staged_dir: str, target_dir: str
        ) -> Iterator[tuple[str, str]]:
            for name in staging.files.names(staged_dir):
                source = f"{staged_dir}/{name}"
                target = posixpath.join(target_dir, name)
                if name.startswith("part-"):
                    yield source, (
                        reusable_paths[target_dir].pop()
                        if reusable_paths[target_dir]
                        else target
                    )
                elif "=" in name:
                    yield from (
                        assign_targets(source, target)
                        if table_dir.has(target)
                        else [(source, target)]
                    )

        targets = dict([*assign_targets("kept", ""), *assign_targets("new", "")])
        if to_truncate := [name for names in reusable_paths.values() for name in names]:
            empty_files = {f"blank-{i}": name for i, name in enumerate(to_truncate)}
            content = self._blank_file(staging)
            with ThreadPoolExecutor(8) as pool:
                list(
                    pool.map(
                        lambda name: staging.files.create(name, content), empty_files
                    )
                )
            targets |= empty_files
        return targets

    def _blank_file(self, staging: StagingArea) -> bytes:
        empty_df = self._scan(self.path, []).drop(*self._part, *self.partition_by)
        empty_df.write.save(f"{staging.path}/blank", self.file_format)
        [name] = (
            name for name in staging.files.names("blank") if name.startswith("part-")
        )
        return staging.files.read(f"blank/{name}")

    def _into_shared_folders(self, rows: DataFrame, key_counts: DataFrame) -> DataFrame:
        """Add the shared `part` column and repartition `rows` evenly, using the `count` of each key.

        Hash buckets are split into slices, which are packed into consecutive tasks. Only skewed keys span slices.
        """
        rows_per_bucket = dict(
            key_counts.groupBy(F.expr(self._shared_number))
            .agg(F.sum("count"))
            .collect()
        )
        bucket_sizes = [rows_per_bucket.get(bucket, 0) for bucket in range(KEY_FOLDERS)]
        num_partitions = estimate_num_partitions(rows, sum(bucket_sizes))
        weights = [num_partitions * size / sum(bucket_sizes) for size in bucket_sizes]

        def get_bucket_value(values: Iterable[float]) -> Column:
            return F.expr(
                f"array({', '.join(f'{value}D' for value in values)})[_folder]"
            )

        num_salts = salt_buckets_per_key(key_counts, self.key)
        salted_hash = F.xxhash64(
            F.when(
                num_salts > 1, F.pmod(F.xxhash64(*rows.columns), num_salts)
            ).otherwise(0),
            *self.key,
        )
        num_slices = F.greatest(F.ceil(2 * get_bucket_value(weights)), F.lit(1))
        partition_id = (
            get_bucket_value(accumulate(weights, initial=0))
            + get_bucket_value(weights) * F.pmod(salted_hash, num_slices) / num_slices
        )
        repartitioned = rows.withColumn(
            "_folder", F.expr(self._shared_number)
        ).repartitionById(num_partitions, partition_id.cast("int"))
        return repartitioned.select(
            *rows.columns, F.expr(self._shared_part).alias("part")
        )

    def _write(self, rows: DataFrame, path: str, skip_shuffle: bool = False) -> None:
        if self._part:
            rows = rows.withColumn("part", F.expr(self._part["part"]))
            rows = (
                rows
                if skip_shuffle
                else rows.hint("rebalance", "part", *self.partition_by)
            )
        self._save(rows, path)

    def _save(self, rows: DataFrame, path: str) -> None:
        rows = self.layout(rows) if self.layout else rows
        rows.write.options(**self.options).save(
            path, self.file_format, partitionBy=[*self._part, *self.partition_by]
        )

    def _scan(
        self,
        root: str,
        subpaths: Sequence[str] | None = None,
        schema: StructType | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read `root`, or only the given `subpaths` under it, including the `part` column if the table has one."""
        schema = StructType(
            list(schema or StructType.fromJson(self._marker()["schema"]))
        )
        if self._part:
            schema.add("part", "string")
        paths = (
            [root]
            if subpaths is None
            else [f"{root}/{subpath}" for subpath in subpaths]
        )
        rows = self.spark.read.load(
            paths, self.file_format, schema, basePath=root, **self.options
        )
        depth = len(self._part) + len(self.partition_by) + 1
        file_columns = (
            [F.substring_index("_metadata.file_path", "/", -depth).alias("_file")]
            if with_file
            else []
        )
        return rows.select(*schema.names, *file_columns)

    def _existing(self, parts: Sequence[str]) -> list[str]:
        return list(
            filter(
                Folder(self.spark, self.path).has, (f"part={part}" for part in parts)
            )
        )

    @staticmethod
    def _files_of(rows: DataFrame) -> list[str]:
        return sorted(name for (name,) in rows.select("_file").distinct().collect())

    def _marker(self) -> dict:
        table_dir = Folder(self.spark, self.path)
        if not table_dir.has(_COMPLETION_MARKER):
            raise FileNotFoundError(
                f"{self.path} is no table that this library has written"
            )
        return json.loads(table_dir.read(_COMPLETION_MARKER))


def sorted_by(*columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a layout that sorts each file, so that filters on the leading columns skip most row groups."""
    return lambda rows: rows.sortWithinPartitions(*columns)
