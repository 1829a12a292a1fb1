"""Directory listing, small-file I/O and renames on any Hadoop file system available to the Spark session."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A folder that may not exist yet. File names are relative paths and may include subfolders."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files, self._root = resolve_hadoop_path(spark, path)

    @property
    def mounted_path(self) -> str | None:
        """The absolute local path of this folder, or None if it isn't on a locally mounted file system."""
        if self._files.getUri().getScheme() != "file":
            return None
        return self._files.makeQualified(self._root).toUri().getPath()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in this folder or in `subfolder`."""
        entries = (
            self._files.listStatus(self._child(subfolder))
            if self.has(subfolder)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, overwriting any existing file at the destination."""
        source = self._child(name)
        target = self._child(new_name)
        fs = self._files
        if fs.exists(target):
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            if fs.getUri().getScheme() != "file":
                options = self._spark.sparkContext._gateway.new_array(
                    hadoop.Options.Rename, 1
                )
                options[0] = hadoop.Options.Rename.OVERWRITE
                hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                    source, target, options
                )
                return
            # Hadoop's LocalFileSystem overwrites atomically on rename; Hive's wrapper rejects an existing target.
            fs = hadoop.LocalFileSystem()
            fs.initialize(self._files.getUri(), self._files.getConf())
        if not fs.rename(source, target):
            raise OSError(f"Couldn't rename {name} to {new_name} in {self.path}")

    def move_up(self, subfolder: str) -> None:
        """Move all files from `subfolder` into this folder, keeping their names and overwriting existing files."""
        root = self.mounted_path
        for name in (
            os.listdir(f"{root}/{subfolder}") if root else self.names(subfolder)
        ):
            # Files written by Hadoop have a .crc checksum sidecar, which only Hadoop's rename keeps in sync.
            if root and not os.path.exists(f"{root}/.{name}.crc"):
                os.replace(f"{root}/{subfolder}/{name}", f"{root}/{name}")
            else:
                self.move(f"{subfolder}/{name}", name)

    def _child(self, name: str):
        return self._new_path(self._root, name)
