"""Helpers for applying vectorised Python functions to a text column in size-bounded slices."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import DataType

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Sized so that a slice's intermediate arrays roughly fit in the CPU caches.
SLICE_BYTES = 2**20

_BYTES_PER_ROW = 256

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 2**26

# For operators whose output is as large as their input, since both must fit in memory.
SMALL_BATCH_BYTES = 2**22


def limit_arrow_batch_bytes(max_bytes: int = _DEFAULT_BATCH_BYTES) -> None:
    """Cap the session's Arrow batch size at ``max_bytes`` (Spark's default if omitted).

    Executors hold several off-heap copies of a batch, so ten thousand long documents must not end
    up in one. The setting is read at query execution time, so it has to remain set.
    """
    spark = SparkSession.active()
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > max_bytes:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, max_bytes)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``slice_bytes`` each, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = np.cumsum(sizes + _BYTES_PER_ROW, dtype=np.int64) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences, which Arrow would reject, with U+FFFD."""
    return make_valid_utf8(text)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF, producing one value per row."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                yield func(texts[row_slice])

    limit_arrow_batch_bytes()
    return arrow_udf(map_slices, return_type)(sanitize_utf8(text))


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
