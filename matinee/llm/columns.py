"""Column helpers: text UDFs that process size-bounded slices, and collision-free temporary column names."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def working_name(purpose: str) -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def quoted(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def null_to_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def utf8(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def decoded(text: bytes) -> str:
    """Decode UTF-8, replacing invalid sequences with U+FFFD because Spark does not validate strings."""
    return text.decode(errors="replace")


def bounded_slices(sizes: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into contiguous slices whose ``sizes`` total about ``slice_bytes``, or more for an oversized row."""
    slice_ids = np.cumsum(np.asarray(sizes.fill_null(0), dtype=np.int64)) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def apply_batch_text_udf(
    func_factory: Callable[[], Callable[[list[bytes]], Sequence]],
    text: str | Column,
    ddl_type: str,
) -> Column:
    """Apply a batched Python function to whole texts, returning a column of type ``ddl_type``.

    Each task calls ``func_factory`` once to get a function that maps a list of texts to their results. Only a bounded
    slice of each batch is converted to Python objects at a time.
    """
    result_type = DataType.fromDDL(ddl_type)
    arrow_type = to_arrow_type(result_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = func_factory()
        for batch in batches:
            for rows in bounded_slices(pc.binary_length(batch)):
                yield pa.array(batch_func(batch[rows].to_pylist()), arrow_type)

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(compute, result_type).asNondeterministic()(utf8(text))


def apply_text_udf(
    func: Callable[[bytes], Any], text: str | Column, ddl_type: str
) -> Column:
    """Like ``apply_batch_text_udf``, for a function that takes a single text and needs no per-task setup."""
    return apply_batch_text_udf(
        lambda: lambda texts: [func(value) for value in texts], text, ddl_type
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of ``struct_col`` as a top-level column, replacing any input column of the same name."""
    name = working_name("record")
    with_struct = df.withColumn(name, struct_col)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in fields}
    ).drop(name)
