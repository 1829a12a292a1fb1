"""The input tables of one installation, each stored as `<folder>/<table>.parquet` (a file or a directory)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadsift.schemas import TABLE_SCHEMAS

# A partially read table would look complete and could, for example, cause known issues to be filed again.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
# By default a stream skips files more than a week older than the newest, which could drop backfilled files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


@dataclass(frozen=True)
class Tables:
    """`tables["test_runs"]` reads a table with its declared schema; `tables.stream(...)` reads it incrementally."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            .options(**_STRICT_READ_OPTIONS)
            .parquet(self.path(name))
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream(self, name: str, max_bytes_per_batch: int = 256 * 2**30) -> DataFrame:
        """Read the table as a file stream, processing any backlog in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        # The braces make the path a glob; the file source rejects a plain path to a single file.
        return reader.options(
            **UNLIMITED_FILE_AGE_OPTIONS, **_STRICT_READ_OPTIONS
        ).parquet(f"{self.folder}/{{{name}.parquet}}")
