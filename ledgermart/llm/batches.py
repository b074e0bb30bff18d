"""Helpers for applying vectorized functions to text columns in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from ledgermart.llm.arrays import MAX_COUNT_SEGMENTS

MEGABYTE = 1 << 20
SLICE_BYTES = MEGABYTE // 4

# Both the executor and its Python worker keep buffers a few times the batch size.
BATCH_BYTES = 4 * MEGABYTE
_BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD for vectorized processing.

    Also sets the active session's Arrow batch size to `BATCH_BYTES` if it is not configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SIZE_CONFIG_KEY, None) is None:
        conf.set(_BATCH_SIZE_CONFIG_KEY, BATCH_BYTES)
    return coalesce(make_valid_utf8(text), lit(""))


def map_text(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF after `sanitize_text`, passing it arrays of whole texts."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]) for row_slice in _slice_by_bytes(texts, slice_bytes)
        ]
        _release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, return_type)(sanitize_text(text))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each exceeds `slice_bytes` by at most one text."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch[column], slice_bytes):
            yield batch[row_slice]
        _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory, which would otherwise be unavailable to the executor.

    Also switches Arrow to the system allocator, so it and NumPy can reuse each other's freed memory.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    sizes += slice_bytes // MAX_COUNT_SEGMENTS + 1
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    boundaries = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    return [slice(start, end) for start, end in pairwise([0, *boundaries, len(texts)])]
