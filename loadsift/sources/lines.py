"""Readers for text files written by load generators, laid out as `<folder>/<build_id>/<lg_id>.<extension>`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsift.filesystem import Folder
from loadsift.functions.sql import literal
from loadsift.operators.ranking import number_partitioned_rows, number_rows
from loadsift.schemas import GENERATOR_KEYS, LINES_SCHEMA, TABLE_SCHEMAS


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all UTF-8 files as `build_id, lg_id, line_no, line` rows. Return no rows if the folder is missing.

    Large files are read in parallel splits, with line numbers offset by the row counts of the preceding splits.
    """
    if not Folder(spark, folder).exists():
        return spark.createDataFrame([], LINES_SCHEMA)
    carriage_return = literal(r"\r\z")
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        *_generator_key_exprs(),
        f"regexp_replace(value, {carriage_return}, '') AS line",
        "struct(_metadata.file_path, _metadata.file_block_start) AS split",
    )
    return number_partitioned_rows(lines, GENERATOR_KEYS, "split", "line_no").select(
        *GENERATOR_KEYS, "line_no", "line"
    )


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as one upload, numbered by file name within its build. Return no rows if the folder is missing."""
    if not Folder(spark, folder).exists():
        return spark.createDataFrame([], TABLE_SCHEMAS["error_uploads"])
    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    ).selectExpr(
        *_generator_key_exprs(),
        "_metadata.file_modification_time AS uploaded_at",
        "value AS content",
    )
    return number_rows(files, ["build_id"], ["lg_id", "content"], "upload_id").select(
        "upload_id", *files.columns
    )


def _generator_key_exprs() -> list[str]:
    extension = literal(r"\.[^.]*\z")
    return [
        f"{_path_part(-2)} AS build_id",
        f"regexp_replace({_path_part(-1)}, {extension}, '') AS lg_id",
    ]


def _path_part(index: int) -> str:
    # File paths are percent-encoded, but a plus sign is literal and must not be decoded as a space.
    return f"url_decode(replace(split_part(_metadata.file_path, '/', {index}), '+', '%2B'))"
