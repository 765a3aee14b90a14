"""Helpers for running Arrow UDFs on size-bounded slices, plus shared NumPy and Arrow utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import unused_column_name

# Fixed size added to every row, so that a slice of empty rows is still bounded.
_ROW_OVERHEAD = 256


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 and mapping null to the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def map_in_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    slice_size: int,
) -> Column:
    """Apply `func` to non-null strings or lists, about `slice_size` bytes or elements at a time.

    An oversized value is never split; it is processed as its own slice.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_func = (
                pc.list_value_length if batch.type.num_fields else pc.binary_length
            )
            offsets = lengths_to_offsets(length_func(batch).to_numpy() + _ROW_OVERHEAD)
            start = 0
            while start < len(batch):
                end = max(
                    start + 1, np.searchsorted(offsets, offsets[start] + slice_size) - 1
                )
                yield func(batch[start:end])
                start = end

    # The UDF is deterministic. Marking it otherwise stops Spark from re-evaluating it on every use.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(values)


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add the given struct fields as columns, overwriting existing columns with the same names."""
    temp_col = unused_column_name(df)
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at the given element offsets."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists_by_row(row_indices: np.ndarray, values: pa.Array, n_rows: int) -> pa.Array:
    """Group values into one list for each of `n_rows` rows. Input must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
