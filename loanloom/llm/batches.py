"""Run NumPy and Arrow code over text columns in size-limited batches."""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loanloom.workspace import ship_package

SLICE_BYTES = 4 * 1024**2
MAX_VOCABULARY_BYTES = 128 * 1024**2

# 2**64 divided by the golden ratio. Multiplying by it mixes a value into the product's high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the size of Arrow batches sent to Python.

    By default a batch can grow to tens of megabytes, and each task holds several copies of it
    off-heap. A batch size already set on the session is not overridden.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 3 // 4)


def map_text_batches(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str = "text",
) -> Column:
    """Apply ``func`` to ``text_col`` as an Arrow UDF, in slices of about ``SLICE_BYTES``.

    Nulls are passed as empty strings and invalid UTF-8 as U+FFFD. The UDF is marked
    non-deterministic only to stop Spark from evaluating it twice when its result is filtered on.
    """
    prepare_tasks(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_by_size(pc.binary_length(batch).to_numpy(), SLICE_BYTES):
                yield func(batch[chunk])

    valid_text = F.make_valid_utf8(
        F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    )
    return F.arrow_udf(apply, return_type).asNondeterministic()(valid_text)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file so that executors do not need access to it."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the value of every integer in the given half-open ranges."""
    sizes = stops - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - sizes_to_offsets(sizes)[:-1])[range_idx],
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets in that buffer."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask marking the first byte of each UTF-8 character."""
    return (data & 0xC0) != 0x80


def group_into_lists(
    values: pa.Array, row_idx: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by ``row_idx``."""
    offsets = np.searchsorted(row_idx, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
