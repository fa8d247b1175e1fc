"""Run NumPy and Arrow code over a column in batches of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Batch sizes in bytes. Small batches fit in the CPU cache. Large ones amortise work that is done
# once per distinct word or shingle in a batch.
SMALL_BATCH, LARGE_BATCH = 1 << 18, 1 << 21

# Fixed per-row overhead, so that a batch of empty rows is bounded as well.
_ROW_OVERHEAD_BYTES = 16

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def batch_by_bytes(
    arrays: Iterable[pa.Array], max_bytes: int = SMALL_BATCH
) -> Iterator[pa.Array]:
    """Slice arrays of strings or id lists into batches of at most ``max_bytes``, preserving order.

    A row that exceeds the limit is yielded as its own batch.
    """
    for array in arrays:
        if pa.types.is_list(array.type):
            row_sizes = 4 * pc.list_value_length(array).fill_null(0).to_numpy().astype(
                np.int64
            )
        else:
            row_sizes = pc.binary_length(array).to_numpy()
        offsets = lengths_to_offsets(row_sizes + _ROW_OVERHEAD_BYTES)
        start = 0
        while start < len(array):
            max_stop = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            stop = max(start + 1, int(max_stop))
            yield array.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def append_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterable[Sequence[Any]]],
    max_bytes: int = SMALL_BATCH,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name.

    ``compute`` is called once per task with batches of ``input_col``, and yields one array per new
    column for each batch. Only ``input_col`` is sent to Python, and there is no shuffle.

    Spark buffers its Arrow batches off-heap several times on their way to Python, so this sets a
    small batch size limit on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        conf.set(_ARROW_MAX_BYTES_CONF, 4 * LARGE_BATCH - SMALL_BATCH)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batch_by_bytes(arrays, max_bytes)):
            typed_columns = [
                (
                    column.cast(field.type)
                    if isinstance(column, pa.Array)
                    else pa.array(column, field.type)
                )
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(typed_columns, fields=fields)

    # The UDF is marked nondeterministic only to stop Spark re-evaluating it for a later filter.
    temp_col = f"result_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, compute_udf.asNondeterministic()(input_col))
    return df.withColumns(
        {name: col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)
