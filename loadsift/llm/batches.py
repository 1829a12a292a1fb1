"""Helpers for applying Python functions to Arrow batches in size-bounded chunks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_SIZE = 2**19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    schema: str,
    compute: Callable[..., Iterable],
) -> DataFrame:
    """Add the columns in `schema` to `df` using an Arrow UDF, replacing existing columns of the same name.

    `compute` receives one Arrow array per input and returns the values of each new column. It is called on chunks
    sized by content rather than row count: roughly `CHUNK_SIZE` bytes or list elements of the first input.

    Sets the session's Arrow batch limit to 2 MB unless one is already configured. With Spark's default, text batches
    can reach tens of megabytes, and the JVM and the Python worker each hold several copies.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            input_arrays = batch.flatten()
            for start, stop in _chunk_ranges(input_arrays[0]):
                columns = compute(*(array[start:stop] for array in input_arrays))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Catalyst doesn't re-evaluate it for every filter on its result.
    udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    result_column = f"result_{uuid.uuid4().hex}"
    result_df = df.withColumn(result_column, udf(F.struct(*inputs)))
    return (
        result_df.drop(*result_type.names)
        .select("*", f"{result_column}.*")
        .drop(result_column)
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array, without creating a Python object per element."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Align batches sorted by numeric `keys` to group boundaries, and yield each batch with its group slices.

    For millions of small groups this is far cheaper than `applyInArrow`, which sends a batch per group.
    """
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_columns = [batch[key].to_numpy() for key in keys]
        key_changed = np.any(
            [column[1:] != column[:-1] for column in key_columns], axis=0
        )
        group_starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        remainder = batch[group_starts[-1] :]
        if group_starts[-1]:
            yield batch[: group_starts[-1]], [
                slice(*bounds) for bounds in pairwise(group_starts)
            ]
    if remainder:
        yield remainder, [slice(0, len(remainder))]


def _chunk_ranges(values: pa.Array) -> Iterable[tuple[int, int]]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // CHUNK_SIZE)) + 1
    return pairwise([0, *split_indices.tolist(), len(values)]) if len(values) else ()
