"""Matrix arithmetic on ``array<double>`` columns, one Arrow batch at a time."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long Arrow lists as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def to_arrow(values: np.ndarray | Mapping[str, np.ndarray]) -> pa.Array:
    """A vector as an Arrow array, a matrix as one list per row, and named arrays as a struct."""
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            [to_arrow(field) for field in values.values()], list(values)
        )
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def configure_malloc() -> None:
    """Make the C allocator keep freed arrays of a few megabytes, which saves a third of a task's time in page faults.

    glibc returns such blocks to the system at once, until it has seen a larger one of up to 32 MB being freed.
    """
    np.empty(31 << 20, np.uint8)


def matrix_udf(
    function: Callable, return_type: DataType | str
) -> Callable[[Column | str], Column]:
    """Turn a function of a matrix, with one result per row, into a function of a vector column."""

    def on_batch(vectors):
        configure_malloc()
        return to_arrow(function(to_matrix(vectors)))

    on_batch.__name__ = function.__name__
    return F.arrow_udf(on_batch, return_type)


def apply_in_tiles(
    function: Callable[[np.ndarray], np.ndarray], rows: np.ndarray, tile_rows: int = 384
) -> np.ndarray:
    """Apply a row-wise function in tiles of one size, so that a row gives the same bits whatever batch it is in.

    BLAS picks its kernel, and so its rounding, by the shape of the matrices. A tile also fits the processor's cache.
    """
    padded = np.zeros(
        (max(1, math.ceil(len(rows) / tile_rows)) * tile_rows, rows.shape[1]),
        rows.dtype,
    )
    padded[: len(rows)] = rows
    return np.concatenate(
        [function(tile) for tile in padded.reshape(-1, tile_rows, rows.shape[1])]
    )[: len(rows)]
