"""Commit the files of a completed Spark write to an output folder.

Spark's overwrite modes delete entire folders first, regardless of contents, and lose data if the job fails at that
point. Output is therefore staged in a subfolder and renamed into place, adding or replacing individual files.
Renames are first recorded in a manifest so that the next job can finish an interrupted commit. Concurrent writers to
the same folder are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from loadsift.filesystem import Folder
from loadsift.scratch import Workspace

# Rename target that moves a staged folder's files to the root of the output folder.
ROOT_DIR = "."

# Spark, like most readers, ignores files and folders whose names start with an underscore.
_STAGING_DIR = "_staging"
_RENAME_MANIFEST = "_renames"


class StagingArea(Workspace):
    """A workspace inside the output folder `path` for staging files before they are published there."""

    def __init__(self, spark: SparkSession, path: str):
        finish_publishing(spark, path)
        super().__init__(spark, f"{path}/{_STAGING_DIR}")
        self.files = Folder(spark, self.path)
        self._output = Folder(spark, path)

    def publish(self, renames: Mapping[str, str]) -> None:
        """Write the manifest, then move staged files or folders to their targets in the output folder, in order."""
        self.files.create(f"{_RENAME_MANIFEST}.draft", json.dumps(renames).encode())
        self.files.move(f"{_RENAME_MANIFEST}.draft", _RENAME_MANIFEST)
        staging_prefix = self.path.removeprefix(f"{self._output.path}/")
        for source, target in renames.items():
            _rename(self._output, f"{staging_prefix}/{source}", target)

    def __exit__(self, exc_type, *exc_details) -> None:
        if exc_type is None or not self.files.has(_RENAME_MANIFEST):
            super().__exit__(exc_type, *exc_details)


def finish_publishing(spark: SparkSession, path: str) -> None:
    """Apply the pending renames in any manifests left by interrupted jobs."""
    output = Folder(spark, path)
    for workspace in output.names(_STAGING_DIR):
        if output.has(f"{_STAGING_DIR}/{workspace}/{_RENAME_MANIFEST}"):
            for source, target in json.loads(
                output.read(f"{_STAGING_DIR}/{workspace}/{_RENAME_MANIFEST}")
            ).items():
                if output.has(f"{_STAGING_DIR}/{workspace}/{source}"):
                    _rename(output, f"{_STAGING_DIR}/{workspace}/{source}", target)


def _rename(output: Folder, source: str, target: str) -> None:
    if target == ROOT_DIR:
        output.move_up(source)
    else:
        output.move(source, target)
