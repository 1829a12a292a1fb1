"""Report document sink that writes one `<key>.<extension>` file per run or result file.

A document is never assembled in memory: its lines are rows, which Spark sorts and streams to the file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from loadsift.functions.text import safe_file_name
from loadsift.operators.ranking import repartition_by_keys
from loadsift.sinks.staging import ROOT_DIR, StagingArea


@dataclass(frozen=True)
class DocumentStore:
    """A store of documents under `path`, identified by the `key` columns."""

    path: str
    key: Sequence[str]
    extension: str = "xml"

    def replace(self, lines: DataFrame) -> None:
        """Write documents from rows of key, `position` and `line`, overwriting existing documents with the same key.

        Lines with the same position are sorted alphabetically.
        """
        document_lines = lines.selectExpr(
            f"{safe_file_name(self.key)} AS document", "position", "line"
        )
        sorted_lines = repartition_by_keys(
            document_lines, "document"
        ).sortWithinPartitions("document", "position", "line")
        with StagingArea(lines.sparkSession, self.path) as staging:
            stage_documents = (
                self._stage_directly
                if staging.files.mounted_path
                else self._stage_through_hadoop
            )
            staging.publish(stage_documents(sorted_lines.drop("position"), staging))

    def _stage_directly(self, lines: DataFrame, staging: StagingArea) -> dict[str, str]:
        """Write each task attempt's documents to a new folder. Only the folders of successful attempts are published.

        This avoids the per-document overhead of Spark's writer: a folder, a checksum, `chmod` processes and renames.
        """
        root = staging.files.mounted_path
        extension = self.extension

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            folder = uuid.uuid4().hex
            os.makedirs(f"{root}/{folder}")
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for name, document_rows in groupby(rows, itemgetter(0)):
                with open(f"{root}/{folder}/{name}.{extension}", "xb") as file:
                    file.writelines(map(itemgetter(1), document_rows))
            yield pa.record_batch({"folder": [folder]})

        encoded_lines = lines.selectExpr(
            "document", r"binary(concat(coalesce(line, ''), '\n')) AS line"
        )
        return {
            folder: ROOT_DIR
            for (folder,) in encoded_lines.mapInArrow(
                write_partition, "folder string"
            ).collect()
        }

    def _stage_through_hadoop(
        self, lines: DataFrame, staging: StagingArea
    ) -> dict[str, str]:
        lines.write.partitionBy("document").text(f"{staging.path}/new")
        return {
            f"new/{folder}/{file}": f"{folder.removeprefix('document=')}.{self.extension}"
            for folder in staging.files.names("new")
            if folder.startswith("document=")
            for file in staging.files.names(f"new/{folder}")
        }
