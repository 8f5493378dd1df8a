"""Run vectorised Python kernels over Arrow columns in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from lakewarden.session import ship_library

# Kernels use tens of bytes per character, so this keeps a worker's arrays close to CPU cache size.
DEFAULT_SLICE_SIZE = 2**19

# Each running task holds several off-heap copies of a batch, which Spark sizes at 64 MB by default.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

Batches = Iterable[pa.RecordBatch]


def sanitize_text(column: str | Column) -> Column:
    """Prepare text for kernels: convert nulls to empty strings and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(column, lit("")))


def split_ranges_by_size(
    sizes: np.ndarray, slice_size: int
) -> Iterator[tuple[int, int]]:
    """Split consecutive items into (start, stop) ranges that each total about ``slice_size``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // slice_size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the length of each string or list, plus one so that empty values count too."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy() + 1


def slice_batches(
    batches: Batches, column: str, slice_size: int = DEFAULT_SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the size of one column. A value is never split."""
    for batch in batches:
        for start, stop in split_ranges_by_size(value_sizes(batch[column]), slice_size):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Batches, column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so that no group is split, yielding each batch and its group offsets."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[column].to_numpy()
        offsets = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        if len(offsets) > 1:
            yield pending.slice(0, offsets[-1]), offsets
            pending = pending.slice(offsets[-1])
    if pending is not None and pending.num_rows:
        yield pending, np.array([0, pending.num_rows])


def make_arrow_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Wrap an array-to-array kernel as an Arrow UDF.

    The kernel and the bounded-size model it holds are broadcast, so each worker receives them once.
    """
    _prepare_workers(spark)
    broadcast_kernel = spark.sparkContext.broadcast(kernel)

    @arrow_udf(return_type)
    def apply_kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in arrays:
            for start, stop in split_ranges_by_size(value_sizes(values), slice_size):
                yield broadcast_kernel.value(values.slice(start, stop - start))
        # Python workers are reused across tasks, so release unused Arrow memory.
        pa.default_memory_pool().release_unused()

    # Kernels are pure. This flag only stops Catalyst from duplicating the call in later filters.
    return apply_kernel.asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers and apply a function from this library with ``mapInArrow``."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def record(**fields: object) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the library to workers and cap the Arrow batch size unless it is already configured."""
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
