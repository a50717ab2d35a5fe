"""What the Arrow tasks of this package share: fitted values, and slices of text small enough to work on at once."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Working on a slice takes some thirty times its size, and an idle worker keeps much of that.
_SLICE_BYTES = 1 << 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that make a document, with a null text read as empty."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def broadcast_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size. The function returned gives it to a task, unpickled once per worker."""
    holder = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def load() -> T:
        slot = holder.value
        if "value" not in slot:
            slot["value"] = pickle.loads(slot["pickled"])
        return slot["value"]

    return load


def iter_slice_bounds(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of whole texts, each of about a megabyte plus at most one longer text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_nos = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_nos, prepend=-1)).tolist()
    _release_freed_memory()
    yield from (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Have Arrow's allocator and the C library give back what they hold in reserve. Workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut by the size of their ``text``."""
    return (
        batch[bounds]
        for batch in batches
        for bounds in iter_slice_bounds(batch["text"])
    )


def text_udf(
    function: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column | str], Column]:
    """A column function from one that maps a slice of texts, none of them null, to as many values."""
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def on_batch(texts: pa.Array) -> pa.Array:
        parts = [
            function(texts[bounds]).cast(arrow_type)
            for bounds in iter_slice_bounds(texts)
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    on_batch.__name__ = function.__name__
    udf = F.arrow_udf(on_batch, spark_type)
    return lambda text: udf(
        F.coalesce(
            (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
        )
    )


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
