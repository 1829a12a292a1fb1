"""Persist intermediate results on shared storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from loadsift.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="loadsift-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return `folder`, or a unique path in the shared folder for callers that only need the returned rows."""
    return folder or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint so that downstream consumers don't recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """A temporary folder of intermediate Parquet tables, deleted when the `with` block exits.

    Unlike a checkpoint, a table supports column pruning and gives the planner accurate size statistics. A result that
    outlives the block must be materialized inside it.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._folder = f"{parent or get_shared_folder(spark)}/work-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._folder

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        fs, folder = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(folder, True)

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to the workspace as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
