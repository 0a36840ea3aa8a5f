"""Helpers for processing Arrow text batches in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of up to ``max_size``. An oversized row gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def texts_to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous byte buffer plus offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = (texts.fill_null(b"") if texts.null_count else texts).buffers()
    start = 0 if texts.null_count else texts.offset
    offsets = np.frombuffer(offsets, np.int64)[start : start + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array as a zero-copy view of ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, texts: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, a few megabytes at a time.

    The UDF is marked non-deterministic only to stop Spark from evaluating it twice when its result
    is used in a filter.
    """

    def apply_in_slices(batch: pa.Array) -> pa.Array:
        ranges = split_ranges_by_size(byte_lengths(batch), SLICE_BYTES)
        return pa.concat_arrays([func(batch[start:stop]) for start, stop in ranges])

    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(texts)
